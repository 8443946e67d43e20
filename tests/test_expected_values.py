"""Reports on the hand-made operation against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetkpi.functions.expressions import json_scalar, regexp_first
from fleetkpi.operators import production, quality, simulation
from fleetkpi.operators.windows import collect_days
from fleetkpi.plans import reports, store
from fleetkpi.plans.peak_load import hourly_peak_load
from fleetkpi.sources.tables import SCHEMAS, Scope
from fleetkpi.streaming import live
from handmade import DAY, FLEET, at, delivery, handmade_tables

NEXT = DAY + dt.timedelta(days=1)


def test_pickup_punctuality(spark):
    # Order 1: picked up 10:17:30 for 10:20, early by 2 min 30 s, read as 2 + 30. Order 2: 12:10:30 for 11:15, late.
    row = reports.pickup_punctuality(handmade_tables(spark)).collect()[0]
    assert (row.pickup_late_as_source, row.late_pickups) == (32, 1)
    assert row.pickup_late_minutes == pytest.approx(55.5)


def test_clean_distance_kpis(spark):
    # Primary deliveries 11 (1.5 km, clean) and 21 (9 km, unflagged).
    row = reports.clean_distance_kpis(handmade_tables(spark)).collect()[0]
    assert (row.pickup_mtrs, row.dropoff_mtrs) == (1500, 1000)


def test_outlier_coverage_keeps_a_day_without_deliveries(spark):
    t = handmade_tables(spark, extra_orders=[(9, FLEET, NEXT, at(9, day=NEXT), False, None, None, [])])
    rows = {r[0]: tuple(r)[1:] for r in quality.outlier_coverage(t.fleet_orders, t.delivery_outliers).collect()}
    assert rows == {DAY: (4, 0, 0, 0, 1), NEXT: (0, 0, 0, 0, 0)}


def test_orphan_references(spark):
    day = dt.date(2024, 2, 12)
    t = handmade_tables(spark, sims=[(1, 11, day), (1, 999, day), (5, 21, day)], runs=[(1, 7, "failed"), (2, 8, "completed")])
    assert {r["kind"]: r["rows"] for r in quality.orphan_references(t).collect()} == {
        "outlier_without_delivery": 0, "sim_delivery_without_delivery": 1, "sim_delivery_without_run": 1,
        "statistics_without_run": 0, "run_without_experiment": 1, "statistics_of_uncompleted_run": 1}


def test_slices_against_their_day_and_the_simulator(spark):
    # Run 1 covers 10:00 to 11:00 (orders 1 and 2, both working rows), run 2 11:00 to 12:00 (orders 2 and 3, one row).
    t = handmade_tables(spark)
    row = reports.slice_coverage(t).collect()[0]
    assert (row.orders, row.day_orders, row.order_share, row.slice_hours, row.day_hours) == (3, 4, 0.75, 3, 2)
    row = reports.partial_prod_vs_sim(t).collect()[0]
    assert (row.orders, row.sim_runs, row.sim_orders_delivered) == (3, 2, 55)
    # Delays 600, 0 and -300 s, order 2 twice; offsets: 150 s early, 3330 s late twice, none for order 3.
    row = reports.slice_lateness(t).collect()[0]
    assert (row.order_rows, row.customer_late, row.pickup_late_as_source) == (4, 0.75, 32)
    assert row.pickup_late_minutes == pytest.approx(55.5)
    assert (row.sim_avg_pickup_late, row.sim_pct_customer_late) == (9, 11)


def test_experiment_catalog(spark):
    # Experiment 7 has a completed run with two rows of statistics, one without any, and a failed run; 8 has no run.
    stats = [(1, DAY, 50, *[1.0] * 12), (1, DAY, 51, *[1.0] * 12), (3, DAY, 5, *[1.0] * 12)]
    t = handmade_tables(
        spark, runs=[(1, 7, "completed"), (2, 7, "completed"), (3, 7, "failed")], stats=stats,
        experiments=[(7, "slice_hourly_80%_fleet-0", "completed", '{"fleet_id": "fleet-0", "date": "2024-01-03"}'),
                     (8, "trial", "running", None)])
    assert sorted(tuple(r) for r in simulation.experiment_catalog(t).collect()) == [
        (7, "slice_hourly_80%_fleet-0", "completed", FLEET, DAY, "80%", 3, 2, 3, 1),
        (8, "trial", "running", None, None, "100%", 0, 0, 0, 0)]


def test_calibration_line(spark):
    # Simulated and real deliveries: (50, 3) and (60, 3) on the first day, (20, 1) on the next.
    order = (9, FLEET, NEXT, at(9, day=NEXT), False, None, (900, 60, 60), [
        delivery(91, True, "completed", 1, at(9, day=NEXT), at(9, 5, day=NEXT), at(9, 9, day=NEXT), 300, 30)])
    tags = '{"fleet_id": "fleet-0", "date": "%s"}'
    t = handmade_tables(
        spark, extra_orders=[order], extra_working=[(FLEET, NEXT, at(9, day=NEXT), 60.0)],
        experiments=[(7, "a", "completed", tags % DAY), (8, "b", "completed", tags % NEXT)],
        runs=[(1, 7, "completed"), (2, 7, "completed"), (3, 8, "completed")],
        stats=[(run, DAY, delivered, *[1.0] * 12) for run, delivered in ((1, 50), (2, 60), (3, 20))])
    rows = {r.kpi: r for r in reports.sim_prod_calibration(t).collect()}
    line = rows["deliveries"]
    assert line.n == 3
    assert (line.slope, line.intercept, line.r2) == pytest.approx((7 / 130, 0, 49 / 52), abs=1e-12)
    # All simulated times are equal, so no line fits them.
    assert rows["avg_delivery_time"].slope is None


def test_partial_run_kpis_come_sorted_by_day(spark, data_dir):
    from fleetkpi import jobs
    days = [r.created_date for r in jobs.partial_run_kpis(spark, str(data_dir / "sf0.01")).collect()]
    assert len(set(days)) > 1 and days == sorted(days)


def test_replay_time_errors(spark):
    # Order 1 took 1800 s, order 2 5400 s; the simulator took 2000 and 5000 s. One row is stored twice.
    done = [(1, 11, DAY, at(10, 33, 20)), (1, 11, DAY, at(10, 33, 20)), (1, 21, DAY, at(12, 23, 20)), (1, 31, DAY, at(13)),
            (2, 21, DAY, at(12, 23, 20)), (2, 11, DAY, None), (3, 11, DAY, at(10, 33, 20)), (3, 12, DAY, at(10, 34, 20))]
    t = handmade_tables(spark, completions=done)
    rows = {r[0]: tuple(r)[2:] for r in reports.replay_time_errors(t).collect()}
    assert rows == {1: (2, -100, 300, pytest.approx(1)), 2: (1, -400, 400, None), 3: (2, 230, 230, None)}


def test_current_orders(spark, tmp_path):
    later = (1, FLEET, DAY, at(10), False, None, (2000, 0, 0), [delivery(11, True, "completed", 0, at(10), None, None, 1, 1)])
    orders = handmade_tables(spark, extra_orders=[later, later]).fleet_orders
    for _ in range(2):  # a repeated run replaces the table
        rows = {r.order_id: (r.actual_delivery_time, r.stored_rows) for r in store.write_current_orders(orders, str(tmp_path / "t")).collect()}
    assert rows == {1: (2000, 3), 2: (5400, 1), 3: (None, 1), 4: (None, 1)}
    kept = spark.read.parquet(str(tmp_path / "t")).filter("order_id = 1").first()
    assert [d.id for d in kept.deliveries] == [11]
    again = store.write_current_orders(spark.read.parquet(str(tmp_path / "t")), str(tmp_path / "again")).collect()
    assert {r.order_id: (r.actual_delivery_time, r.stored_rows) for r in again} == {i: (time, 1) for i, (time, _) in rows.items()}


def test_current_order_of_tied_versions_ignores_the_stored_order(spark, tmp_path):
    # The same order without deliveries, once as NULL and once as an empty array.
    tied = [(1, FLEET, DAY, at(10), False, None, (5, 0, 0), None), (1, FLEET, DAY, at(10), False, None, (5, 0, 0), [])]
    kept = []
    for i, rows in enumerate((tied, tied[::-1])):
        store.write_current_orders(spark.createDataFrame(rows, SCHEMAS["fleet_orders"]).coalesce(1), str(tmp_path / str(i)))
        kept.append(spark.read.parquet(str(tmp_path / str(i))).first().deliveries)
    assert kept[0] == kept[1]


def test_hourly_peak_load(spark):
    # Made-up orders of one fleet: 1 is open 10:00-10:30 and, in a later version, until 11:10; 2 opens as 3 closes.
    def order(id_, start, seconds, preorder=False):
        return (id_, "fleet-1", DAY, start, preorder, None, (seconds, 0, 0), None)

    orders = spark.createDataFrame([
        order(1, at(10), 1800), order(1, at(10), 4200), order(1, at(10), 4200), order(3, at(10, 10), 1200),
        order(2, at(10, 30), 1800), order(4, at(10, 45), 0), order(5, at(10, 45), 600, None), order(6, at(10, 45), 600, True),
        order(7, at(13), 7200)], SCHEMAS["fleet_orders"])
    working = spark.createDataFrame([("fleet-1", DAY, at(10, 5), 30.0), ("fleet-1", DAY, at(11, 20), None),
                                     ("fleet-1", DAY, at(14, 59), 60.0), ("fleet-1", DAY, at(15), 60.0)], SCHEMAS["working_minutes"])
    rows = {r.hour_start.hour: tuple(r)[2:] for r in hourly_peak_load(orders, working).collect()}
    # At 11:00 order 2 has just closed; order 7 is open from 13:00 until 15:00, that instant excluded.
    assert rows == {10: (3, 2, 0.5, 4.0), 11: (0, 1, None, None), 13: (1, 1, None, None), 14: (0, 1, 1.0, 1.0),
                    15: (0, 0, 1.0, 0.0)}


def test_slice_threshold_accuracy(spark):
    # Run 1 holds orders 1 and 2 and 2 rider hours, run 2 orders 2 and 3 and 1 hour; the simulator says 50 and 60
    # orders, 2 minutes of delivery, 4 minutes to pickup and 5 rider hours for both.
    rows = {r.kpi: tuple(r)[2:] for r in reports.slice_threshold_accuracy(handmade_tables(spark)).collect()}
    assert rows["orders"] == (2, pytest.approx((24 + 29) / 2), pytest.approx((24 + 29) / 2))
    assert rows["avg_delivery_time"] == (2, pytest.approx((2 / 60 + 2 / 90) / 2 - 1), pytest.approx(1 - (2 / 60 + 2 / 90) / 2))
    assert rows["avg_time_to_pickup"] == (2, pytest.approx((0 + 1 / 3) / 2), pytest.approx((0 + 1 / 3) / 2))
    assert rows["working_hours"] == (2, pytest.approx((1.5 + 4) / 2), pytest.approx((1.5 + 4) / 2))


def test_tags_with_text_behind_them_are_reported_as_malformed(spark):
    # Made-up tags: valid JSON followed by other text.
    tags = '{"fleet_id": "fleet-0", "date": "2024-01-03"} x'
    t = handmade_tables(spark, experiments=[(7, "slice_a", "completed", tags)])
    assert [r.reason for r in simulation.tag_parse_failures(t.sim_experiments).collect()] == ["malformed"]


def test_stored_kpis_include_days_with_working_time_only(spark, tmp_path):
    t = handmade_tables(spark, extra_working=[(FLEET, NEXT, at(8, day=NEXT), 30.0)])
    days = collect_days(t.fleet_orders.select("created_date").union(t.working_minutes.select("created_date")), "created_date")
    assert {r.created_date for r in store.run_daily(t, str(tmp_path / "kpis"), store.day_batches(days)).collect()} == {DAY, NEXT}


@pytest.mark.parametrize("partitioned", [True, False])
def test_live_volume_of_folders_keeps_one_row_per_key(spark, tmp_path, partitioned):
    orders = handmade_tables(spark).fleet_orders
    source, out, checkpoint = (str(tmp_path / name) for name in ("orders", "table", "checkpoint"))
    for rows in (2, 4):
        writer = orders.write.mode("append")
        (writer.partitionBy("created_date") if partitioned else writer).parquet(source)
        found = live.run_fleet_day_volume(spark, source, out, checkpoint, max_files_per_trigger=1).collect()
        assert [(r.created_date, r.order_rows) for r in found] == [(DAY, 2 * rows)]
    assert spark.read.parquet(out).count() == 1


def test_text_behind_a_json_value_is_malformed(spark):
    texts = ['{"a": 1}', '{"a": 1} x', '{"a": 1}}', '{"a": 1} {"a": 2}', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(json_scalar("t", "$.a")).collect()] == ["1", None, None, None, None]


def test_patterns_may_use_java_syntax(spark):
    df = spark.createDataFrame([("slice_abc1",)], "t string")
    assert df.select(regexp_first("t", r"slice_(\p{L}+)", group=1)).first()[0] == "abc"


def test_clean_distances_of_some_days(spark):
    t = handmade_tables(spark)
    assert production.clean_distances(t.delivery_outliers, Scope(d0=NEXT)).count() == 0


def test_approximate_orders_stay_near_the_exact_count(spark):
    from pyspark.sql import functions as F
    rows = spark.range(300, 1000, 50).selectExpr("id AS size", "explode(sequence(1, id)) AS n").withColumn(
        "order_id", F.col("n") * 7919 + F.col("size"))
    found = rows.groupBy("size").agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", 14)).alias("n")).collect()
    assert all(abs(r.n - r.size) <= 2 for r in found)
