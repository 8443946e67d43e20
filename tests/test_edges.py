"""Edge cases: window bounds, fleets, midnight, labels, tags, approximations and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetkpi.operators import simulation as sim
from fleetkpi.operators import windows as win
from fleetkpi.plans import reports
from fleetkpi.sources.tables import SCHEMAS, Tables
from handmade import DAY, FLEET, at, delivery, handmade_tables

NEXT = DAY + dt.timedelta(days=1)


def test_window_bounds_are_inclusive_to_the_microsecond(spark):
    # Order 5 sits exactly on the end of run 1's window, order 6 one microsecond after it.
    extra = [
        (5, FLEET, DAY, at(11), False, None, (60, 0, 60), []),
        (6, FLEET, DAY, at(11) + dt.timedelta(microseconds=1), False, None, (60, 0, 60), []),
    ]
    t = handmade_tables(spark, extra_orders=extra, runs=[(1, 7, "completed")],
                        stats=[(1, dt.date(2024, 2, 12), 50, *[1.0] * 12)],
                        sims=[(1, 11, dt.date(2024, 2, 12)), (1, 21, dt.date(2024, 2, 12))])
    ids = sorted(r["order_id"] for r in win.orders_in_windows(t).collect())
    assert ids == [1, 2, 5]


def test_windows_never_cross_fleets(spark):
    # A second fleet has an order inside fleet-0's window but no window of its own.
    extra = [(8, "fleet-1", DAY, at(10, 30), False, None, (60, 0, 60), [])]
    t = handmade_tables(spark, extra_orders=extra)
    fleets = {r["fleet_id"] for r in win.orders_in_windows(t).collect()}
    assert fleets == {FLEET}


def test_window_past_midnight_keeps_tail_only_with_full_span(spark):
    # Run 3 replays a delivery at 23:30 and one at 00:30 the next day; no run starts that next day.
    extra = [
        (9, FLEET, DAY, at(23, 30), False, None, (600, 0, 60), [
            delivery(91, True, "completed", 0, at(23, 30), None, None, None, None)]),
        (10, FLEET, NEXT, at(0, 30, day=NEXT), False, None, (1200, 0, 60), [
            delivery(101, True, "completed", 0, at(0, 30, day=NEXT), None, None, None, None)]),
    ]
    t = handmade_tables(
        spark, extra_orders=extra,
        runs=[(3, 7, "completed")], stats=[(3, dt.date(2024, 2, 12), 50, *[1.0] * 12)],
        sims=[(3, 91, dt.date(2024, 2, 12)), (3, 101, dt.date(2024, 2, 12))])
    start_only = {r["created_date"]: r["orders"] for r in reports.partial_run_kpis(t).collect()}
    full = {r["created_date"]: r["orders"] for r in reports.partial_run_kpis(t, full_span=True).collect()}
    assert start_only == {DAY: 1}
    assert full == {DAY: 1, NEXT: 1}
    crossing = win.windows_crossing_midnight(t).collect()
    assert len(crossing) == 1 and crossing[0]["days_spanned"] == 2 and crossing[0]["tail_orders"] == 1


@pytest.mark.parametrize("name, label", [
    ("slice_hourly_80%_xq-var", "80%"),
    ("slice_hourly_xq-var_80%", "xq-var"),
    ("slice_hourly_", "100%"),
    ("Slice_Hourly_80%_x", "100%"),
    ("slice_full_xq-var_2024-04-01", "100%"),
])
def test_threshold_label(spark, name, label):
    df = spark.createDataFrame([(1, name, "completed", None)], SCHEMAS["sim_experiments"])
    assert sim.experiment_threshold(df).collect()[0]["threshold"] == label


def test_source_character_class_pattern(spark):
    # The original suffix pattern is a character class, not a suffix: '-' survives because 'o-o' is a range.
    df = spark.createDataFrame([(1, "time_80%_xo-omni", "completed", None), (2, "time_xo-omni_80%", "completed", None)],
                               SCHEMAS["sim_experiments"])
    out = {r["id"]: r["threshold"] for r in sim.experiment_threshold(df, prefix="time_(.*)", token="[^_xo-omni]+")
           .collect()}
    assert out == {1: "80%", 2: "-"}


@pytest.mark.parametrize("tags, fleet, date, reason", [
    ('{"fleet_id": "a-b", "date": "2024-04-01"}', "a-b", dt.date(2024, 4, 1), None),
    ('{"date":"2024-04-01" ,  "fleet_id":"a-b"}', "a-b", dt.date(2024, 4, 1), None),
    (None, None, None, "tags_null"),
    ('{"fleet_id": "a-b", "date": "2024-04-01"', None, None, "malformed"),
    ('{"date": "2024-04-01"}', None, dt.date(2024, 4, 1), "no_fleet"),
    ('{"fleet_id": "a-b"}', "a-b", None, "no_date"),
    ('{"fleet_id": "a-b", "date": null}', "a-b", None, "no_date"),
    ('{"fleet_id": "a-b", "date": {"from": "2024-04-01"}}', "a-b", None, "date_not_scalar"),
    ('{"fleet_id": ["a"], "date": "2024-04-01"}', None, dt.date(2024, 4, 1), "fleet_not_scalar"),
    ('{"fleet_id": "a-b", "date": "soon"}', "a-b", None, "date_unparsable"),
])
def test_tags(spark, tags, fleet, date, reason):
    df = spark.createDataFrame([(1, "x", "completed", tags)], SCHEMAS["sim_experiments"])
    r = sim.experiment_tags(df).collect()[0]
    assert (r["fleet_id"], r["sim_date"]) == (fleet, date)
    failures = sim.tag_parse_failures(df).collect()
    assert (failures[0]["reason"] if failures else None) == reason


def test_percentiles_within_rank_error(spark):
    rows = [(i, "f", DAY, at(10), False, None, (v, 0, 0), []) for i, v in enumerate(
        [5] * 50 + list(range(1000, 1950)) + [None] * 7)]
    t = Tables(fleet_orders=spark.createDataFrame(rows, SCHEMAS["fleet_orders"]))
    r = reports.delivery_time_percentiles(t).collect()[0]
    values = sorted(v for v in [5] * 50 + list(range(1000, 1950)))
    n = len(values)
    assert r["n"] == n
    for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
        below = sum(v <= got for v in values)
        above = sum(v >= got for v in values)
        assert below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n


def test_approx_window_orders_close_to_exact(spark):
    t = handmade_tables(spark)
    approx = {(r["experiment_id"], r["created_date"]): r["orders_approx"] for r in reports.approx_window_orders(t).collect()}
    exact = {(r["experiment_id"], r["created_date"]): r["orders"] for r in reports.partial_run_kpis(t).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 2 for k in exact)


def test_keep_empty_keeps_fleet_day_without_stacking(spark):
    # A second day has one completed delivery, no stacking and no working rows.
    extra = [(20, FLEET, NEXT, at(9, day=NEXT), False, None, (600, 0, 60), [
        delivery(201, True, "completed", 0, at(9, day=NEXT), None, None, None, -5)])]
    t = handmade_tables(spark, extra_orders=extra)
    strict = {r["created_date"] for r in reports.delivery_kpis(t).collect()}
    kept = {r["created_date"]: r for r in reports.delivery_kpis(t, keep_empty=True).collect()}
    assert strict == {DAY}
    assert set(kept) == {DAY, NEXT}
    assert kept[NEXT]["stacked_deliveries_count"] == 0 and kept[NEXT]["working_hours"] is None


def test_working_rows_without_orders_give_null_ratios_over_orders(spark):
    t = handmade_tables(spark, extra_working=[(FLEET, NEXT, at(8, day=NEXT), 30.0)])
    rows = {r["created_date"]: r for r in reports.utilisation_kpis(t).collect()}
    assert rows[NEXT]["deliveries"] == 0 and rows[NEXT]["utr"] == 0.0 and rows[NEXT]["logistics_index"] is None


def test_calibration_has_a_row_per_kpi_even_without_pairs(spark):
    # Only one simulated fleet-day exists, so no KPI has two pairs to fit.
    t = handmade_tables(spark, runs=[(1, 7, "completed")], stats=[(1, dt.date(2024, 2, 12), 50, *[1.0] * 12)])
    rows = {r["kpi"]: r for r in reports.sim_prod_calibration(t).collect()}
    assert len(rows) == len(reports.CALIBRATION_PAIRS)
    assert all(r["slope"] is None and r["n"] <= 1 for r in rows.values())


def test_copies_of_orders(spark):
    # Besides the four base orders, order 101 is stored three times (two exact
    # copies and one later version) and order 102 once.
    from fleetkpi.operators import quality
    copy = (101, FLEET, DAY, at(10), False, None, (60, 0, 60), [])
    later = (101, FLEET, DAY, at(10, 5), False, None, (60, 0, 60), [])
    single = (102, FLEET, DAY, at(12), False, None, (60, 0, 60), [])
    t = handmade_tables(spark, extra_orders=[copy, copy, later, single])
    dup = quality.duplicate_orders(t.fleet_orders).collect()
    assert [(r["order_id"], r["rows"], r["versions"]) for r in dup] == [(101, 3, 2)]
    day = quality.order_quality_report(t.fleet_orders).collect()
    assert [(r["rows"], r["distinct_orders"], r["copy_rows"]) for r in day] == [(8, 6, 1)]


def test_completion_rate_by_hand(spark):
    # Run 1 replays deliveries 11 and 12 (order 1), 21 (order 2) and 31 (order 3), and was resumed until 12:00.
    # Order 1 is complete at 10:40, order 2 exactly at the end, order 3 was planned for later. Run 2 completes only
    # one of order 1's deliveries; run 3 has no recorded end. Delivery 999 belongs to no order.
    day = dt.date(2024, 2, 12)
    sims = [(1, 11, day), (1, 11, day), (1, 12, day), (1, 21, day), (1, 31, day), (1, 999, day), (2, 11, day), (2, 12, day),
            (3, 11, day)]
    done = [(1, 11, day, at(10, 30)), (1, 12, day, at(10, 40)), (1, 12, day, at(10, 40)), (1, 21, day, at(12)),
            (1, 31, day, at(12, 1)), (2, 11, day, at(10, 30)), (2, 12, day, None), (2, 21, day, at(10)), (3, 11, day, at(10, 30))]
    ends = [(1, day, at(11)), (1, day, at(12)), (2, day, at(12)), (3, day, None)]
    t = handmade_tables(spark, sims=sims, completions=done, run_ends=ends)
    got = {r["simulation_run_id"]: (r["orders"], r["completed_orders"], r["ended_at"], r["completion_rate"])
           for r in reports.completion_rate(t).collect()}
    assert got == {1: (3, 2, at(12), pytest.approx(2 / 3)), 2: (1, 0, at(12), 0.0), 3: (1, None, None, None)}
