"""Delivery, order and simulation reports against values worked out by hand.

The day of ``handmade`` gets a fifth order: a pre-order whose delivery 51 is
completed 15 minutes late, with three others on the same trip.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fleetkpi.operators import production, simulation, windows
from fleetkpi.plans import reports
from fleetkpi.sources.tables import Scope
from handmade import DAY, FLEET, at, delivery, handmade_tables

NEXT = DAY + dt.timedelta(days=1)
SIM_DAY = dt.date(2024, 2, 12)
PREORDER = (5, FLEET, DAY, at(14), True, at(14, 30), (1200, 900, 240), [
    delivery(51, True, "completed", 3, at(14), at(14, 5), at(14, 9), 900, 180)])
# Holds deliveries 12 and 21, but neither 11 nor 31.
AROUND_ELEVEN = Scope(t0="2024-01-03 10:01:00", t1="2024-01-03 11:00:00")


@pytest.fixture(scope="module")
def t(spark):
    return handmade_tables(spark, extra_orders=[PREORDER])


@pytest.fixture(scope="module")
def simulated(spark):
    """Run 1 counts, with two statistics rows; run 2 failed, 3 has no date, 4 belongs to a failed experiment, 99 to nothing."""
    tags = '{"fleet_id": "fleet-0", "date": "2024-01-03"}'
    kpis = [float(i) for i in range(1, 13)]
    return handmade_tables(
        spark,
        experiments=[(7, "slice_hourly_80%_fleet-0", "completed", tags), (8, "trial", "completed", '{"fleet_id": "fleet-0"}'),
                     (9, "slice_full_fleet-0", "failed", tags)],
        runs=[(1, 7, "completed"), (2, 7, "failed"), (3, 8, "completed"), (4, 9, "completed")],
        stats=[(run, SIM_DAY, delivered, *kpis) for run, delivered in ((1, 50), (1, 52), (2, 60), (3, 70), (4, 80), (99, 90))])


def values(df):
    return [tuple(row) for row in df.collect()]


def test_completed_deliveries_leave_out_preorders(t):
    # 11 and 12 took 1800 s, 21 took 5400 s; bag times are 600 and 300 s; 300, 300 and 180 s to the vendor.
    assert values(production.completed_delivery_kpis(t.fleet_orders)) == [(FLEET, DAY, 3, 3000, 450, 260)]
    assert values(production.completed_delivery_kpis(t.fleet_orders, AROUND_ELEVEN, "minutes")) == [(FLEET, DAY, 2, 60, 5, 4)]


def test_lateness_and_stacking_count_every_status(t):
    # Delays of 120, 0, 60 and 180 s; delivery 12 is early. Deliveries 11, 12, 31 and 51 share their trip.
    assert values(production.delivery_lateness(t.fleet_orders)) == [(FLEET, DAY, 90, 4)]
    assert values(production.stacked_delivery_counts(t.fleet_orders)) == [(FLEET, DAY, 4)]


def test_pickup_distance_takes_clean_checks_only(t):
    # 1.5 and 0.5 km are clean, 21 has no flag, 31 is an outlier, 51 was never checked.
    assert values(production.pickup_distance(t.fleet_orders, t.delivery_outliers)) == [(FLEET, DAY, 1000, 4)]
    assert values(production.pickup_distance(t.fleet_orders, t.delivery_outliers, AROUND_ELEVEN)) == [(FLEET, DAY, 500, 2)]


def test_windowed_day_report(t):
    # The window bounds volume, timings and distance. Waits: 330 s for delivery 12 and 3930 s for 21.
    assert values(reports.delivery_kpis_windowed_day(t, AROUND_ELEVEN)) == [(FLEET, DAY, 2, 60, 5, 2130, 4, 90, 4, 2, 500)]


def test_flat_deliveries(t):
    rows = {r.delivery_id: r for r in production.flatten_deliveries(t.fleet_orders).collect()}
    assert {i: r.order_id for i, r in rows.items()} == {11: 1, 12: 1, 21: 2, 31: 3, 51: 5}
    late = rows[51]
    assert (late.is_preorder, late.actual_delivery_time, late.bag_time, late.delivery_delay) == (True, 1200, 900, 180)
    assert (late.delivery_created_at, late.rider_picked_up_at) == (at(14), at(14, 9))


def test_late_orders(t):
    # Orders 1 and 5 are 10 and 15 minutes late; order 4 has no delay at all.
    assert values(reports.late_order_share(t)) == [(FLEET, DAY, 5, 2, 40)]
    assert values(reports.late_order_share(t, threshold_min=0, scale=1)) == [(FLEET, DAY, 5, 3, 0.6)]


def test_preorders_by_fleet(spark):
    other = (6, "fleet-1", DAY, at(9), False, None, None, [])
    t = handmade_tables(spark, extra_orders=[PREORDER, other])
    # Orders 3 and 5 of the four flagged ones; fleet-1 has none and is absent.
    assert values(reports.preorder_share_by_fleet(t)) == [(FLEET, DAY, 2, 4, 50)]


def test_completed_volume(t):
    # 11, 12, 21 and 51 are completed, in 2 rider hours; orders 1, 3 and 5 hold four stacked deliveries.
    assert values(reports.fleet_day_completed_volume(t)) == [(FLEET, DAY, 5, 4, 100, 2, 2)]


def test_simulation_results_need_completed_runs_and_experiments(simulated):
    rows = simulation.sim_results_view(simulated).collect()
    assert sorted((r.simulation_run_id, r.experiment_id, r.name) for r in rows) == [
        (1, 7, "slice_hourly_80%_fleet-0"), (1, 7, "slice_hourly_80%_fleet-0"), (3, 8, "trial")]
    everything = simulation.sim_results_view(simulated, completed_only=False).collect()
    assert sorted(r.simulation_run_id for r in everything) == [1, 1, 2, 3, 4]


def test_simulation_kpis(simulated):
    # Three durations turn from 2, 3 and 4 minutes into seconds.
    assert sorted(values(simulation.sim_kpis_seconds(simulated)), key=lambda r: r[3]) == [
        (1, FLEET, "2024-01-03", 50, 120, 180, 240, 5, 6, 7), (1, FLEET, "2024-01-03", 52, 120, 180, 240, 5, 6, 7),
        (3, FLEET, None, 70, 120, 180, 240, 5, 6, 7)]
    assert sorted(values(simulation.sim_kpis_by_name(simulated))) == [
        (7, "slice_hourly_80%_fleet-0", 1, SIM_DAY, delivered, *range(1, 13)) for delivered in (50, 52)]
    assert values(simulation.sim_fleet_day_summary(simulated)) == [(FLEET, DAY, 1, 2, 51, 1, 2, 3, 4, 5, 7, 11, 12)]


def test_replay_windows_and_their_days(spark):
    later = (9, FLEET, NEXT, at(0, 30, day=NEXT), False, None, None, [
        delivery(91, True, "completed", 0, at(0, 30, day=NEXT), None, None, 1, 1)])
    # Run 1 replays deliveries of 11:00 and of half past midnight, and an unknown one; run 2 only the second.
    t = handmade_tables(spark, extra_orders=[later], sims=[(1, 21, SIM_DAY), (1, 91, SIM_DAY), (1, 999, SIM_DAY), (2, 91, SIM_DAY)])
    assert sorted(values(windows.run_start_dates(t))) == [(DAY,), (NEXT,)]
    assert sorted(values(windows.experiment_windows(t))) == [
        (7, "80%", 1, FLEET, at(11), at(0, 30, day=NEXT), DAY),
        (7, "80%", 2, FLEET, at(0, 30, day=NEXT), at(0, 30, day=NEXT), NEXT)]


def test_gaps_between_simulation_and_production(spark):
    rows = {(r.simulation_run_id, r.kpi): (r.prod_value, r.sim_value, r.gap, r.rel_gap)
            for r in reports.prod_sim_kpi_gaps(handmade_tables(spark)).collect()}
    assert len(rows) == 22
    assert rows[1, "deliveries"] == (4, 50, 46, 11.5) and rows[2, "deliveries"] == (4, 60, 56, 14)
    assert rows[1, "avg_bag_time"] == (7.5, 3, -4.5, pytest.approx(-0.6)) and rows[1, "avg_time_to_pickup"] == (4, 4, 0, 0)


def test_dashboard_of_several_days(spark):
    order = (9, FLEET, NEXT, at(9, day=NEXT), False, None, (900, -60, 60), [])
    tags = '{"fleet_id": "fleet-0", "date": "%s"}'
    t = handmade_tables(
        spark, extra_orders=[order], extra_working=[(FLEET, NEXT, at(9, day=NEXT), 30.0)],
        experiments=[(7, "a", "completed", tags % DAY), (8, "b", "completed", tags % NEXT)],
        runs=[(1, 7, "completed"), (3, 8, "completed")],
        stats=[(run, SIM_DAY, delivered, *[1.0] * 12) for run, delivered in ((1, 50), (3, 20))])
    assert sorted(values(reports.multi_day_error_dashboard(t))) == [
        (FLEET, DAY, 1, 4, 60, 2, 2, 0.5, 50, 1, 1, 1, 1), (FLEET, NEXT, 3, 1, 15, 2, 0.5, 0, 20, 1, 1, 1, 1)]
