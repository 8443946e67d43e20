"""KPIs of the hand-made operation against values worked out by hand."""

from __future__ import annotations

import pytest

from fleetkpi.operators import production as prod
from fleetkpi.plans import reports
from fleetkpi.sources.tables import Scope
from handmade import DAY, FLEET, handmade_tables


@pytest.fixture(scope="module")
def t(spark):
    return handmade_tables(spark)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()


def test_preorder_share(t):
    r = one(reports.preorder_share(t))
    assert r["perc_preorders"] == pytest.approx(100 / 3)


def test_fleet_day_kpis(t):
    r = one(reports.fleet_day_kpis(t))
    assert r["deliveries"] == 4
    assert r["stack_rate"] == pytest.approx(75)
    assert r["avg_delivery_time"] == pytest.approx(60)
    assert r["avg_bag_time"] == pytest.approx(7.5)
    assert r["avg_del_late"] == pytest.approx(5 / 3)
    assert r["avg_pickup_waiting"] == pytest.approx(5)
    assert r["avg_time_to_pickup"] == pytest.approx(4)
    assert r["pickup_distance_manhattan_mtrs"] == pytest.approx(1500)
    assert r["working_hours"] == pytest.approx(2)
    assert r["order_delayed"] == pytest.approx(25)


def test_full_waiting_time(t):
    r = one(reports.pickup_waiting_profile(t))
    assert r["avg_waiting_as_source"] == pytest.approx(5)
    assert r["avg_waiting_minutes"] == pytest.approx(35)
    assert r["long_waits"] == 1 and r["negative_waits"] == 0 and r["waits"] == 2


def test_error_dashboard(t):
    rows = reports.error_dashboard(t).collect()
    assert sorted(r["simulation_run_id"] for r in rows) == [1, 2]
    r = rows[0].asDict()
    assert r["prod_deliveries"] == 4
    assert r["prod_order_delayed"] == pytest.approx(0.5)
    assert r["prod_utr"] == pytest.approx(2)
    assert r["prod_logistics_index"] == pytest.approx(30)
    assert r["prod_pickup_late"] == pytest.approx(32)
    assert r["sim_utr"] == pytest.approx(1.0)


def test_delivery_kpis(t):
    r = one(reports.delivery_kpis(t))
    assert r["working_hours"] == pytest.approx(2)
    assert r["deliveries"] == 3
    assert r["avg_delivery_time"] == pytest.approx(3000)
    assert r["avg_bag_time"] == pytest.approx(450)
    assert r["avg_time_to_pickup"] == pytest.approx(260)
    assert r["avg_del_late"] == pytest.approx(60)
    assert r["stacked_deliveries_count"] == 3


def test_prod_vs_sim(t):
    rows = reports.prod_vs_sim(t).collect()
    assert len(rows) == 2
    assert rows[0]["prod_stack_rate"] == pytest.approx(100)
    assert rows[0]["sim_avg_delivery_time"] == pytest.approx(2.0 * 60)


def test_windowed_product(t):
    rows = reports.delivery_kpis_windowed(t).collect()
    assert sum(r["product_rows"] for r in rows) == 9
    late = {}
    for r in rows:
        late[r["avg_del_late"]] = late.get(r["avg_del_late"], 0) + r["product_rows"]
    assert late == {120.0: 3, 0.0: 3, 60.0: 3}
    r = rows[0].asDict()
    assert r["deliveries"] == 3 and r["stacked_deliveries_count"] == 1
    assert r["avg_delivery_time"] == pytest.approx(50)
    assert r["avg_bag_time"] == pytest.approx(7.5)
    assert r["avg_time_to_pickup"] == pytest.approx(13 / 3)
    assert r["avg_pickup_waiting_s"] == pytest.approx(1510)
    assert r["avg_pickup_distance_mtrs"] == pytest.approx(1000)


def test_partial_run_kpis(t):
    r = one(reports.partial_run_kpis(t))
    assert r["threshold"] == "80%"
    assert r["orders"] == 3
    assert r["stack_rate"] == pytest.approx(75)
    assert r["avg_delivery_time"] == pytest.approx(70)
    assert r["working_hours"] == pytest.approx(3)


def test_run_level_partial_kpis_split_runs(t):
    rows = {r["simulation_run_id"]: r for r in reports.partial_run_kpis(t, per_run=True).collect()}
    assert rows[1]["orders"] == 2 and rows[2]["orders"] == 2
    assert rows[1]["working_hours"] == pytest.approx(2) and rows[2]["working_hours"] == pytest.approx(1)


def test_order_without_primary_keeps_one_row(t):
    facts = prod.order_facts(t.fleet_orders, t.delivery_outliers)
    by_order = {r["order_id"]: r for r in facts.collect()}
    assert by_order[4]["primary_delivery_id"] is None and by_order[4]["completed_n"] == 0
    assert by_order[3]["primary_delivery_id"] is None and by_order[3]["stack_del"] == 1


def test_window_scope_filters_orders_and_working_rows(t):
    scope = Scope(fleets=[FLEET], d0=DAY, d1=DAY, t0="2024-01-03 10:00:00", t1="2024-01-03 10:59:59")
    r = one(reports.fleet_day_kpis(t, scope))
    assert r["deliveries"] == 1 and r["working_hours"] == pytest.approx(1)
