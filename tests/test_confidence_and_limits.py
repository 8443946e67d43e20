"""Intervals of KPI gaps against plain resampling, and distance limits by hand."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetkpi.operators.distance_limits import missing_distance_checks
from fleetkpi.plans import confidence
from handmade import DAY, FLEET, at, delivery, handmade_tables


def plain_gaps(orders: dict[int, list[float]], simulated: float, draws: int = 40_000) -> np.ndarray:
    rng, rows = np.random.default_rng(9), list(orders.values())
    totals, counts = np.array([sum(own) for own in rows]), np.array([len(own) for own in rows])
    drawn = rng.integers(0, len(rows), (draws, len(rows)))
    return simulated - totals[drawn].sum(axis=1) / counts[drawn].sum(axis=1)


@pytest.mark.parametrize("groups", [confidence.GROUPS, 150])
def test_intervals_hold_what_plain_resampling_gives(spark, monkeypatch, groups):
    monkeypatch.setattr(confidence, "GROUPS", groups)
    draw = random.Random(4)
    times = {i: [draw.choice([600, 900, 1200, 7200])] * draw.choice([1, 1, 1, 3]) for i in range(100, 400)}
    extra = [(i, FLEET, DAY, at(15), False, None, (seconds, draw.randint(-900, 900), None), []) for i, own in times.items() for seconds in own]
    t = handmade_tables(spark, extra_orders=extra)
    found = {(r.simulation_run_id, r.kpi): r for r in confidence.kpi_gap_confidence(t).collect()}
    # Of the orders that all these tests share, the first two have a delivery time.
    minutes = {i: [s / 60 for s in own] for i, own in times.items()} | {1: [30.0], 2: [90.0]}
    row = found[1, "avg_delivery_time"]
    gaps = plain_gaps(minutes, row.gap + np.concatenate(list(minutes.values())).mean())
    assert row.orders == 302 and row.gap_low < row.gap < row.gap_high
    assert 0.005 <= (gaps < row.gap_low).mean() <= 0.05 and 0.95 <= (gaps < row.gap_high).mean() <= 0.995
    assert found[1, "order_delayed"].orders == 304
    few = found[1, "avg_bag_time"]
    assert few.orders < 10 and few.gap is not None and few.gap_low is None and few.gap_high is None
    again = {(r.simulation_run_id, r.kpi): r for r in confidence.kpi_gap_confidence(handmade_tables(spark, extra_orders=extra[::-1])).collect()}
    assert again[1, "avg_delivery_time"].gap_low == pytest.approx(row.gap_low)


def test_limit_contradicts_the_fewest_flags(spark):
    t = handmade_tables(spark, extra_orders=[
        (50, FLEET, DAY, at(15), False, None, None, [delivery(i, True, "completed", 0, at(15), None, None, None, None) for i in range(500, 510)]),
        (51, "fleet-1", DAY, at(15), False, None, None, [delivery(509, True, "completed", 0, at(15), None, None, None, None)])])
    flags = [(500, 1.0, False), (501, 2.0, True), (502, 3.0, False), (503, 4.0, True), (504, 5.0, True), (505, 3.9, None), (506, 4.0, None),
             (507, None, None), (508, float("nan"), None), (509, 99.0, None), (999, 99.0, None)]
    checks = spark.createDataFrame([(i, DAY, km, None, flag, None) for i, km, flag in flags], t.delivery_outliers.schema)
    out = missing_distance_checks(t.fleet_orders, checks).collect()
    assert sorted((r.fleet_id, r.delivery_id, r.leg, r.distance_km, r.limit_km, r.is_outlier) for r in out) == [
        (FLEET, 505, "pickup", 3.9, 4.0, False), (FLEET, 506, "pickup", 4.0, 4.0, True), (FLEET, 509, "pickup", 99.0, 4.0, True),
        ("fleet-1", 509, "pickup", 99.0, None, False)]
