"""Stored KPI table and streaming monitors: reruns, restarts and late rows change nothing."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from fleetkpi.operators import windows as win
from fleetkpi.plans import reports, store
from fleetkpi.sources.tables import SCHEMAS, Tables
from fleetkpi.streaming import corrections, live
from handmade import DAY, FLEET, at, handmade_tables

NEXT = DAY + dt.timedelta(days=1)


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_store_merges_days_and_reruns_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "kpis")
    extra = [(30, "fleet-1", NEXT, at(9, day=NEXT), False, None, (600, 0, 60), [])]
    t = handmade_tables(spark, extra_orders=extra)
    expected = _rows(reports.fleet_day_kpis(t), store.FLEET_DAY_COLUMNS)
    store.run_daily(t, path, [(DAY, DAY), (NEXT, NEXT)])
    store.run_daily(t, path, [(NEXT, NEXT)])
    assert_same_rows(_rows(store.read_store(spark, path), store.FLEET_DAY_COLUMNS), expected)
    # The next day's orders disappear upstream: rerunning that day removes its stored row only.
    t2 = handmade_tables(spark)
    store.run_daily(t2, path, [(NEXT, NEXT)])
    days = {r["created_date"] for r in store.read_store(spark, path).collect()}
    assert days == {DAY}


def test_live_volume_survives_restart_and_late_files(spark, tmp_path):
    src = tmp_path / "orders"
    t = handmade_tables(spark, extra_orders=[(40, FLEET, DAY, at(22), True, None, (1200, 0, 0), [])])
    orders = t.fleet_orders
    # The first file holds part of the day; a late file brings the rest and a copied row.
    orders.where(F.col("order_id") <= 2).write.parquet(str(src / "part1"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    live.run_fleet_day_volume(spark, str(src / "*"), out, ckpt)
    orders.where(F.col("order_id") > 2).unionByName(orders.where(F.col("order_id") == 1)) \
        .write.parquet(str(src / "part2"))
    live.run_fleet_day_volume(spark, str(src / "*"), out, ckpt)
    result = live.run_fleet_day_volume(spark, str(src / "*"), out, ckpt)
    all_rows = orders.unionByName(orders.where(F.col("order_id") == 1))
    expected = all_rows.groupBy("fleet_id", "created_date").agg(
        F.count(F.lit(1)), F.count_if(F.coalesce("is_preorder", F.lit(False))),
        F.sum(F.size(F.filter("deliveries", lambda d: d["delivery_status"] == "completed"))).cast("bigint"),
        F.avg(F.col("timings.actual_delivery_time") / 60))
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()])


def test_live_windows_equal_batch_windows(spark, tmp_path):
    t = handmade_tables(spark)
    src = tmp_path / "sims"
    sims = t.sim_deliveries
    sims.where(F.col("delivery_id") == 21).write.parquet(str(src / "a"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    live.run_live_windows(spark, str(src / "*"), t.fleet_orders, out, ckpt)
    # Remaining rows arrive later, one of them repeated.
    sims.where(F.col("delivery_id") != 21).unionByName(sims.where(F.col("delivery_id") == 11)) \
        .write.parquet(str(src / "b"))
    result = live.run_live_windows(spark, str(src / "*"), t.fleet_orders, out, ckpt)
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in win.run_windows(t).collect()])


def test_tables_load_reads_declared_schema(spark, data_dir):
    t = Tables.load(spark, str(data_dir / "sf0.001"))
    for name in SCHEMAS:
        assert getattr(t, name).count() >= 0
    assert t.fleet_orders.schema.simpleString() == spark.createDataFrame([], SCHEMAS["fleet_orders"]).schema.simpleString()


@pytest.mark.parametrize("stop", ["", "spark.stop()"])
def test_stored_tables_go_when_the_program_ends(tmp_path, stop):
    program = f"""
from fleetkpi.session import build_session, stored_table
spark = build_session("local[1]", shuffle_partitions=1, extra={{"spark.checkpoint.dir": "{tmp_path}"}})
assert stored_table(spark.range(3), "numbers").count() == 3
{stop}"""
    root = str(Path(__file__).resolve().parents[1])
    subprocess.run([sys.executable, "-c", program], check=True, cwd=root, env={**os.environ, "PYTHONPATH": root})
    deadline = time.monotonic() + 20  # the JVM ends shortly after the program
    while any(tmp_path.rglob("*.parquet")) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not any(tmp_path.rglob("*.parquet"))


def test_corrected_orders_replace_their_earlier_versions(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("orders", "table", "checkpoint"))
    order = lambda id_, fleet, day, time, delay: (id_, fleet, day, at(9, day=day), False, None, (time, delay, 60), [])

    def arrive(*rows):
        spark.createDataFrame(rows, SCHEMAS["fleet_orders"]).coalesce(1).write.mode("append").parquet(source)
        return sorted(map(tuple, corrections.run_corrected_kpis(spark, source, table, checkpoint, 1).collect()))

    first = [order(1, FLEET, DAY, 600, 0), order(1, FLEET, DAY, 600, 0), order(2, FLEET, DAY, None, 900), order(3, "fleet-1", DAY, 60, None)]
    assert arrive(*first) == [(FLEET, DAY, 2, 10, 7.5, 1, 50), ("fleet-1", DAY, 1, 1, None, 1, 0)]
    # Order 2 gets a delivery time, order 3 moves to another day, and an outdated version of order 1 arrives late.
    later = [(FLEET, DAY, 2, 15, 7.5, 1, 50), ("fleet-1", NEXT, 1, 2, -1, 1, 0)]
    assert arrive(order(2, FLEET, DAY, 1200, 900), order(3, "fleet-1", NEXT, 120, -60), order(1, FLEET, DAY, 300, 0)) == later
    assert arrive(*first) == later

    # A batch that runs again after a failure gives the same sums.
    changes = spark.createDataFrame([(DAY, FLEET, 60, None, None, 1)], "created_date date, fleet_id string, "
                                    "actual_delivery_time long, order_delay long, to_vendor_time long, sign int")
    for _ in range(2):
        corrections.apply_changes(changes, 1000, table)
    assert corrections.corrected_kpis(spark, table).where(F.col("fleet_id") == FLEET).first().orders == 3
