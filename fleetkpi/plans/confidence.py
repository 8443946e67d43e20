"""How far chance in a fleet-day's orders could move the gap between simulation and production."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkpi.operators import production as prod
from fleetkpi.operators import simulation as sim
from fleetkpi.plans.reports import KEYS, prod_sim_kpi_gaps, simulated_days_only
from fleetkpi.session import stored_table
from fleetkpi.sources.tables import ALL, Scope, Tables

# KPIs that are means over order rows -> what they average.
MEAN_KPIS = {"avg_delivery_time": "delivery_time", "avg_bag_time": "bag_time", "avg_time_to_pickup": "time_to_pickup",
             "avg_pickup_waiting": "pickup_waiting", "avg_del_late": "del_late", "order_delayed": "_delayed"}
# Draws per fleet-day and KPI, and the fewest orders that allow an interval.
DRAWS, LEAST_ORDERS = 2000, 10
# A fleet-day with more orders is drawn in this many groups of orders, which changes the interval by a few percent.
GROUPS = 4096
INTERVALS = "fleet_id STRING, created_date DATE, kpi STRING, orders LONG, low DOUBLE, high DOUBLE"


def mean_interval(totals: np.ndarray, counts: np.ndarray, seed: int, draws: int = DRAWS) -> tuple[float, float]:
    """Middle 95% of the mean when as many units are drawn with replacement as there are, each with all its rows."""
    rng, means = np.random.default_rng(seed), []
    step = max(1, 1_000_000 // len(totals))
    for start in range(0, draws, step):
        drawn = rng.integers(0, len(totals), (min(step, draws - start), len(totals)))
        means.append(totals[drawn].sum(axis=1) / counts[drawn].sum(axis=1))
    low, high = np.quantile(np.concatenate(means), [0.025, 0.975])
    return float(low), float(high)


def _intervals(units: pd.DataFrame) -> pd.DataFrame:
    units = units.sort_values("unit")
    fleet, day = units["fleet_id"].iloc[0], units["created_date"].iloc[0]
    out = []
    for kpi in MEAN_KPIS:
        own = units[units[f"{kpi}_rows"] > 0]
        orders, span = int(own[f"{kpi}_orders"].sum()), (None, None)
        if orders >= LEAST_ORDERS:
            span = mean_interval(own[kpi].to_numpy(), own[f"{kpi}_rows"].to_numpy(), zlib.crc32(f"{fleet}|{day}|{kpi}".encode()))
        out.append((fleet, day, kpi, orders, *span))
    return pd.DataFrame(out, columns=["fleet_id", "created_date", "kpi", "orders", "low", "high"])


def kpi_intervals(t: Tables, scope: Scope = ALL) -> DataFrame:
    """Orders with a value and the 95% interval of each mean KPI, per fleet-day."""
    rows = prod.order_rows(t.fleet_orders, t.delivery_outliers, scope.without_window(), same_day=True)
    rows = rows.withColumn("_delayed", F.coalesce(F.col("del_late") >= 0, F.lit(False)).cast("int"))
    orders = rows.groupBy(*KEYS, "order_id").agg(
        *[total for kpi, value in MEAN_KPIS.items()
          for total in (F.sum(value).cast("double").alias(kpi), F.count(value).alias(f"{kpi}_rows"))])
    orders = stored_table(orders, "order_values")
    sizes = orders.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_orders"))
    unit = F.when(F.col("_orders") <= GROUPS, F.col("order_id")).otherwise(F.pmod(F.xxhash64("order_id"), F.lit(GROUPS)))
    units = orders.join(sizes, list(KEYS)).groupBy(*KEYS, unit.alias("unit")).agg(
        *[total for kpi in MEAN_KPIS for total in (
            F.coalesce(F.sum(kpi), F.lit(0.0)).alias(kpi), F.sum(f"{kpi}_rows").alias(f"{kpi}_rows"),
            F.count_if(F.col(f"{kpi}_rows") > 0).alias(f"{kpi}_orders"))])
    return units.groupBy(*KEYS).applyInPandas(_intervals, INTERVALS)


def kpi_gap_confidence(t: Tables, scope: Scope = ALL, min_year: int = sim.DEFAULT_MIN_YEAR) -> DataFrame:
    """Each gap of a mean KPI between simulation and production with its 95% interval.

    The orders of the fleet-day are drawn anew many times, while the
    simulator's value stays. With fewer than ``LEAST_ORDERS`` orders there is no
    interval. The draws depend on the fleet, day and KPI only.
    """
    gaps = prod_sim_kpi_gaps(t, scope, min_year).where(F.col("gap").isNotNull() & F.col("kpi").isin(*MEAN_KPIS))
    gaps = stored_table(gaps, "kpi_gaps")
    intervals = kpi_intervals(simulated_days_only(t, gaps, "fleet_id", "created_date", outliers=True), scope)
    return gaps.join(intervals, [*KEYS, "kpi"]).select(
        *KEYS, "simulation_run_id", "kpi", "orders", "gap", (F.col("sim_value") - F.col("high")).alias("gap_low"),
        (F.col("sim_value") - F.col("low")).alias("gap_high"))
