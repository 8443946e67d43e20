"""Data-quality checks: structural problems of the nested orders and broken references.

These explain why KPIs move: copied rows, orders without a primary delivery,
late partitions, missing distance checks and simulator rows that point
nowhere all change results silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkpi.functions.expressions import MICROS_PER_HOUR, is_true, micros_between, utc_date
from fleetkpi.session import stored_table
from fleetkpi.sources.tables import Tables


def _whole_row_groups(orders: DataFrame) -> DataFrame:
    """Distinct whole rows (nested values compared in full, NULL equal to NULL) with their copy count."""
    return orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_copies"))


def repeated_id_rows(orders: DataFrame) -> DataFrame:
    """Rows that can have an exact copy: those whose order id occurs more than once.

    Finding the ids shuffles one column. The id set is stored, so the planner
    broadcasts it by its measured size or joins by shuffle, where it can split
    an order id that holds a large share of the rows. Only the rows that come
    through are compared whole.
    """
    ids = (orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") >= 2).select(F.col("order_id").alias("_rid")))
    ids = stored_table(ids, "repeated_order_ids")
    return orders.join(ids, orders["order_id"].eqNullSafe(ids["_rid"]), "left_semi")


def order_quality_report(orders: DataFrame) -> DataFrame:
    """Daily counts of structural problems in the nested orders.

    Every flag is a function of the row, so rows are counted where they are
    read; only copies need whole rows compared, and those are looked for
    among the rows of repeated order ids.
    """
    arr = F.col("deliveries")
    n_primary = F.size(F.filter(arr, lambda d: is_true(d["is_primary"])))

    def wait(d):
        return micros_between(d["rider_picked_up_at"], d["rider_near_restaurant_at"])

    flags = orders.select(
        "created_date", "order_id",
        arr.isNull().alias("_null"),
        (F.size(arr) == 0).alias("_empty"),
        ((F.size(arr) > 0) & (n_primary == 0)).alias("_no_primary"),
        (n_primary >= 2).alias("_multi"),
        (F.col("created_date") != utc_date("created_at")).alias("_late"),
        F.exists(arr, lambda d: F.coalesce(wait(d) < 0, F.lit(False))).alias("_early"),
        F.exists(arr, lambda d: F.coalesce(wait(d) >= F.lit(MICROS_PER_HOUR), F.lit(False))).alias("_long"),
    )

    def counted(flag: str):
        return F.count_if(F.coalesce(F.col(flag), F.lit(False))).cast("bigint")

    daily = flags.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        counted("_null").alias("null_deliveries"),
        counted("_empty").alias("empty_deliveries"),
        counted("_no_primary").alias("no_primary"),
        counted("_multi").alias("multi_primary"),
        counted("_late").alias("late_partition"),
        counted("_early").alias("early_pickups"),
        counted("_long").alias("long_waits"),
    )
    copies = _whole_row_groups(repeated_id_rows(orders)).groupBy(F.col("created_date").alias("_cdate")).agg(
        F.sum(F.col("_copies") - F.lit(1)).alias("_copy_rows"))
    out = daily.join(copies, daily["created_date"].eqNullSafe(copies["_cdate"]), "left")
    return out.select(
        "created_date", "rows", "distinct_orders",
        F.coalesce(F.col("_copy_rows"), F.lit(0)).cast("bigint").alias("copy_rows"),
        "null_deliveries", "empty_deliveries", "no_primary", "multi_primary", "late_partition", "early_pickups",
        "long_waits")


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order ids stored more than once: rows, distinct versions, fleets and creation span."""
    g = _whole_row_groups(repeated_id_rows(orders))
    agg = g.groupBy("order_id").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("fleet_id").alias("fleets"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    return agg.where(F.col("rows") >= 2)


def outlier_coverage(orders: DataFrame, outliers: DataFrame) -> DataFrame:
    """Per order day: deliveries without, with repeated, or only with off-day distance checks.

    A day whose orders have no deliveries has a row of zeros.
    """
    pairs = orders.select("created_date", F.explode_outer("deliveries.id").alias("delivery_id")).distinct()
    per_id = outliers.groupBy(F.col("delivery_id").alias("_oid")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.collect_set("created_date").alias("_days"),
        F.collect_set(F.when(F.col("is_outlier_pickup_distance_manhattan").isNull(), F.col("created_date")))
        .alias("_null_days"),
    )
    j = pairs.join(per_id, pairs["delivery_id"] == per_id["_oid"], "left")
    has = F.col("_n").isNotNull()
    on_day = F.coalesce(F.array_contains("_days", F.col("created_date")), F.lit(False))
    return j.groupBy("created_date").agg(
        F.count("delivery_id").alias("deliveries"),
        F.count_if(~has & F.col("delivery_id").isNotNull()).alias("missing"),
        F.count_if(F.coalesce(F.col("_n") >= 2, F.lit(False))).alias("repeated"),
        F.count_if(has & ~on_day).alias("off_day_only"),
        F.count_if(F.coalesce(F.array_contains("_null_days", F.col("created_date")), F.lit(False))).alias("flag_null"),
    )


ORPHAN_KINDS = (
    "outlier_without_delivery", "sim_delivery_without_delivery", "sim_delivery_without_run",
    "statistics_without_run", "run_without_experiment", "statistics_of_uncompleted_run",
)


def orphan_references(t: Tables) -> DataFrame:
    """Rows whose references between tables lead nowhere or contradict run status; one row per kind."""
    delivery_ids = t.fleet_orders.select(F.explode("deliveries.id").alias("_id")).where(F.col("_id").isNotNull())
    run_ids = t.sim_runs.select(F.col("id").alias("_id"))
    exp_ids = t.sim_experiments.select(F.col("id").alias("_id"))
    uncompleted = t.sim_runs.where(F.col("status_name") != F.lit("completed")).select(F.col("id").alias("_id"))

    def count_anti(df: DataFrame, col: str, ids: DataFrame, kind: str) -> DataFrame:
        return df.join(ids, df[col] == ids["_id"], "left_anti").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(kind).alias("kind"), "rows")

    def count_semi(df: DataFrame, col: str, ids: DataFrame, kind: str) -> DataFrame:
        return df.join(ids, df[col] == ids["_id"], "left_semi").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(kind).alias("kind"), "rows")

    parts = [
        count_anti(t.delivery_outliers, "delivery_id", delivery_ids, ORPHAN_KINDS[0]),
        count_anti(t.sim_deliveries, "delivery_id", delivery_ids, ORPHAN_KINDS[1]),
        count_anti(t.sim_deliveries, "simulation_run_id", run_ids, ORPHAN_KINDS[2]),
        count_anti(t.sim_statistics, "simulation_run_id", run_ids, ORPHAN_KINDS[3]),
        count_anti(t.sim_runs, "experiment_id", exp_ids, ORPHAN_KINDS[4]),
        count_semi(t.sim_statistics, "simulation_run_id", uncompleted, ORPHAN_KINDS[5]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
