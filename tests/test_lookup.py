"""Left joins in which one key of the lookup table has most of its rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetkpi.operators import lookup, production
from handmade import DAY, handmade_tables


@pytest.fixture
def cut_early(spark, monkeypatch):
    """Treats keys with more than 50 rows as hot, and shuffles all joins as large tables would."""
    monkeypatch.setattr(lookup, "HOT_ROWS", 50)
    monkeypatch.setattr(lookup, "TASK_BYTES", 0)
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_a_hot_key_spreads_over_many_tasks(spark, cut_early):
    rows = spark.createDataFrame([(1, "a", 0), (7, "a", 1), (7, "b", 2), (7, "a", 3), (8, "a", 4), (None, "a", 5)],
                                 "id long, day string, row int")
    checks = spark.range(3000).select(F.when(F.col("id") < 2900, 7).otherwise(F.col("id") % 10).cast("long").alias("key"),
                                      F.lit("a").alias("own_day"), F.col("id").alias("value"))
    on = {"id": "key", "day": "own_day"}
    out = lookup.left_lookup(rows, checks, on)
    plain = rows.join(checks, (F.col("id") == F.col("key")) & (F.col("day") == F.col("own_day")), "left")
    assert out.columns == plain.columns
    assert sorted(map(str, out.collect())) == sorted(map(str, plain.collect()))
    spread = out.where("id = 7 and row = 1").groupBy(F.spark_partition_id()).count().collect()
    assert len(spread) > 10 and max(r["count"] for r in spread) < 2910 / 4


def test_order_facts_with_a_delivery_checked_very_often(spark, cut_early):
    t = handmade_tables(spark)
    many = spark.range(400).select(F.lit(21).cast("long"), F.lit(DAY), F.col("id").cast("double"), F.lit(1.0), F.lit(False), F.lit(False))
    facts = production.order_facts(t.fleet_orders, t.delivery_outliers.union(many)).groupBy("order_id").agg(
        F.count(F.lit(1)), F.sum("pickup_km")).collect()
    # Delivery 21 has one more check, whose flag is missing.
    assert sorted(map(tuple, facts)) == [(1, 1, 1.5), (2, 401, 79800.0), (3, 1, None), (4, 1, None)]
