"""A small hand-made operation whose KPIs were worked out by hand.

All rows are made up for the tests: one fleet on one day, four orders, two
replayed runs of one experiment.
"""

from __future__ import annotations

import datetime as dt

from fleetkpi.sources.tables import SCHEMAS, Tables

DAY = dt.date(2024, 1, 3)
FLEET = "fleet-0"


def at(h: int, m: int = 0, s: int = 0, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, h, m, s)


def delivery(id_, primary, status, stacked, created, near, picked, bag, delay):
    return (id_, primary, status, stacked, 0, created, near, picked, (bag, delay))


def handmade_tables(spark, extra_orders=(), extra_working=(), experiments=None, runs=None, stats=None,
                    sims=None, completions=(), run_ends=()) -> Tables:
    orders = [
        (1, FLEET, DAY, at(10), False, at(10, 20), (1800, 600, 300), [
            delivery(11, True, "completed", 1, at(10), at(10, 10), at(10, 14, 30), 600, 120),
            delivery(12, False, "completed", 1, at(10, 1), at(10, 12), at(10, 17, 30), 300, -60)]),
        (2, FLEET, DAY, at(11), False, at(11, 15), (5400, 0, 180), [
            delivery(21, True, "completed", 0, at(11), at(11, 5), at(12, 10, 30), None, 0)]),
        (3, FLEET, DAY, at(12), True, at(12, 30), (None, -300, None), [
            delivery(31, False, "cancelled", 2, at(12), None, None, None, 60)]),
        (4, FLEET, DAY, at(13), None, None, (None, None, None), []),
        *extra_orders,
    ]
    outliers = [
        (11, DAY, 1.5, 1.0, False, False),
        (12, DAY, 0.5, 1.0, False, False),
        (21, DAY, 9.0, 1.0, None, False),
        (31, DAY, 20.0, 1.0, True, False),
    ]
    working = [(FLEET, DAY, at(10), 60.0), (FLEET, DAY, at(11), 60.0), *extra_working]
    experiments = experiments if experiments is not None else [
        (7, "slice_hourly_80%_fleet-0", "completed", '{"fleet_id": "fleet-0", "date": "2024-01-03", "seed": 1}')]
    runs = runs if runs is not None else [(1, 7, "completed"), (2, 7, "completed")]
    stat_values = tuple(float(j) for j in range(1, 13))
    stats = stats if stats is not None else [
        (1, dt.date(2024, 2, 12), 50, *stat_values), (2, dt.date(2024, 2, 12), 60, *stat_values)]
    sims = sims if sims is not None else [
        (1, 11, dt.date(2024, 2, 12)), (1, 21, dt.date(2024, 2, 12)),
        (2, 21, dt.date(2024, 2, 12)), (2, 31, dt.date(2024, 2, 12))]
    frames = {
        "fleet_orders": orders, "delivery_outliers": outliers, "working_minutes": working,
        "sim_experiments": experiments, "sim_runs": runs, "sim_statistics": stats, "sim_deliveries": sims,
        "sim_completions": list(completions), "sim_run_ends": list(run_ends),
    }
    return Tables(**{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()})
