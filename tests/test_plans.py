"""Physical plans: filters reach the scans, range joins are equi-joins, nothing runs in Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from fleetkpi import jobs
from fleetkpi.plans import reports
from fleetkpi.sources.tables import Scope, Tables


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables.load(spark, str(data_dir / "sf0.01"))


def test_scope_reaches_the_scans(t):
    scope = Scope(fleets=["vk-selgal"], d0="2024-03-05", d1="2024-03-06")
    text = plan_text(reports.fleet_day_kpis(t, scope))
    assert text.count("GreaterThanOrEqual(created_date,2024-03-05)") >= 3
    assert "EqualTo(fleet_id,vk-selgal)" in text


def test_unused_columns_are_not_read(t):
    text = plan_text(reports.preorder_share(t))
    assert "ReadSchema: struct<created_date:date,is_preorder:boolean>" in text


@pytest.mark.parametrize("name", ["partial_run_kpis", "orders_in_windows", "working_in_windows",
                                  "windows_crossing_midnight", "partial_run_kpis_full_span"])
def test_range_joins_are_equi_joins(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("name", ["order_facts", "fleet_day_kpis", "delivery_kpis", "error_dashboard",
                                  "experiment_tags", "experiment_threshold", "order_quality_report"])
def test_no_python_in_plans(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("name, schema", [
    ("run_windows", "deliveries:array<struct<id:bigint,created_at:timestamp>>"),
    ("delivery_lateness", "deliveries:array<struct<timings:struct<delivery_delay:bigint>>>"),
    ("stacked_delivery_counts", "deliveries:array<struct<id:bigint,stacked_deliveries:bigint>>"),
])
def test_only_used_nested_fields_are_read(spark, data_dir, name, schema):
    assert schema in plan_text(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))


def test_small_window_table_is_broadcast_into_the_range_join(spark, data_dir):
    # The stored hour table has a measured size, so order and working rows
    # are joined to it in place instead of being shuffled on (fleet, hour).
    df = jobs.partial_run_kpis(spark, str(data_dir / "sf0.01"))
    text = plan_text(df, "simple")
    range_joins = [line for line in text.splitlines() if "Join" in line and "_wfleet" in line]
    assert range_joins and all("BroadcastHashJoin" in line for line in range_joins)
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("name", ["error_dashboard", "prod_vs_sim"])
def test_production_is_cut_to_simulated_fleet_days_at_the_scans(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_dir / "sf0.01")), "simple")
    scans = [line for line in text.splitlines() if "FileScan" in line
             and ("fleet_orders" in line or "working_minutes" in line)]
    assert len(scans) >= 2 and all("PushedFilters: [In(created_date" in line for line in scans)


@pytest.mark.parametrize("name", ["error_dashboard", "prod_vs_sim"])
def test_simulated_fleet_days_are_cut_by_a_semi_join(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_dir / "sf0.01")), "simple")
    semi = [line for line in text.splitlines() if "LeftSemi" in line]
    assert len(semi) >= 2 and all("BroadcastHashJoin" in line for line in semi)


def order_schema(spark, job, root: str) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    lines = plan_text(job(spark, root), "simple").splitlines()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    return next(line for line in lines if "FileScan" in line and "fleet_orders" in line).split("ReadSchema")[1]


def test_order_reports_read_only_the_delivery_fields_they_use(spark, data_dir):
    root = str(data_dir / "sf0.01")
    assert "deliveries:array<struct<rider_picked_up_at:timestamp>>" in order_schema(spark, jobs.pickup_punctuality, root)
    facts = order_schema(spark, jobs.order_facts, root)
    assert "bag_time" in facts and not any(field in facts for field in ("city_id", "delivery_delay"))


def test_distance_checks_join_only_orders_inside_windows(spark, data_dir):
    lines = plan_text(jobs.partial_run_kpis(spark, str(data_dir / "sf0.01")), "simple").splitlines()
    checks = next(i for i, line in enumerate(lines) if "LeftOuter" in line)
    # Segments don't overlap, so this inner join keeps each order inside some window once.
    assert any("Join" in line and "Inner" in line and "_wfleet" in line for line in lines[checks:])
    text = plan_text(jobs.approx_window_orders(spark, str(data_dir / "sf0.01")), "simple")
    assert "delivery_outliers" not in text and "working_minutes" not in text


def test_tags_are_parsed_below_the_join_and_statistics_read_once(spark, data_dir):
    root = str(data_dir / "sf0.01")
    lines = plan_text(jobs.sim_kpis_seconds(spark, root), "simple").splitlines()
    parsed = [i for i, line in enumerate(lines) if "parsejson" in line.lower()]
    assert parsed and min(parsed) > max(i for i, line in enumerate(lines) if "Join" in line)
    # The stored simulator rows serve as the join's side and as the keys of the fleet-days to read.
    assert "sim_statistics" not in plan_text(jobs.error_dashboard(spark, root), "simple")
