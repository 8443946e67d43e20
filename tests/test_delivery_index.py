"""Reports on replays give the same with an index of deliveries, and leave the indexed side where it is."""

from __future__ import annotations

import uuid
from dataclasses import replace

import pytest

from conftest import assert_same_rows
from fleetkpi.operators import windows as win
from fleetkpi.plans import reports
from fleetkpi.plans.delivery_index import extend_index, open_index
from fleetkpi.sources.tables import Tables

REPORTS = [win.run_windows, reports.replay_time_errors, reports.completion_rate]


@pytest.fixture(scope="module")
def indexed(spark, data_dir, tmp_path_factory):
    t = Tables.load(spark, str(data_dir / "sf0.01"))
    name, path = f"deliveries_{uuid.uuid4().hex}", str(tmp_path_factory.mktemp("index") / "deliveries")
    open_index(spark, name, path, buckets=4)
    days = win.collect_days(t.fleet_orders, "created_date")
    extend_index(t.fleet_orders, name, days[:40])
    extend_index(t.fleet_orders, name, days[30:])  # some days again
    spark.sql(f"DROP TABLE {name}")  # of the catalog; the files stay, as for another session
    return t, replace(t, delivery_index=open_index(spark, name, path, buckets=4))


@pytest.mark.parametrize("report", REPORTS)
def test_reports_agree_with_those_from_orders(indexed, report):
    plain, quick = indexed
    assert_same_rows([tuple(r) for r in report(quick).collect()], [tuple(r) for r in report(plain).collect()])


@pytest.mark.parametrize("report", REPORTS)
def test_the_index_is_not_shuffled_to_the_join(spark, indexed, report):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = report(indexed[1])._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "delivery_created_at" in line or "Bucketed: true" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-*(0123456789)"))
    above, at = [], depth(lines[scan])
    for line in reversed(lines[:scan]):
        if depth(line) < at:
            above, at = [*above, line], depth(line)
    join = next(i for i, line in enumerate(above) if "Join" in line)
    assert not any("Exchange" in line for line in above[:join]), "\n".join(lines)
