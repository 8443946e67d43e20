"""Complete KPI reports composed from the operators.

Each function takes a ``Tables`` bundle and parameters and returns a lazy
DataFrame. Order rows and working-time rows are stacked with a union and
aggregated once, so rider hours and order measures share one shuffle
without multiplying each other.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkpi.functions.expressions import (MICROS_PER_HOUR, correlation, minutes_plus_seconds, safe_div,
                                            utc_date)
from fleetkpi.operators import production as prod
from fleetkpi.operators import segments as seg
from fleetkpi.operators import simulation as sim
from fleetkpi.operators import windows as win
from fleetkpi.session import stored_table
from fleetkpi.sources.tables import ALL, SIM_KPI_COLUMNS, DateLike, Scope, Tables

KEYS = ("fleet_id", "created_date")


# ---------------------------------------------------------------- pre-orders

def preorder_share(t: Tables, d0: Optional[DateLike] = None, d1: Optional[DateLike] = None) -> DataFrame:
    """Daily pre-order percentage over all fleets; days without a pre-order are absent."""
    rows = Scope(d0=d0, d1=d1).days(t.fleet_orders)
    daily = rows.groupBy("created_date").agg(
        F.count_if(F.col("is_preorder")).alias("_pre"),
        F.count("is_preorder").alias("_flagged"),
    )
    return (daily.where(F.col("_pre") > 0)
            .select("created_date", (F.col("_pre") / F.col("_flagged") * F.lit(100)).alias("perc_preorders"))
            .orderBy("created_date"))


def preorder_share_by_fleet(t: Tables, d0: Optional[DateLike] = None, d1: Optional[DateLike] = None,
                            fleets: Optional[Sequence[str]] = None) -> DataFrame:
    """Pre-order share per fleet and day; fleet-days without a pre-order are absent."""
    rows = Scope(fleets=fleets, d0=d0, d1=d1).apply(t.fleet_orders, ts_col=None)
    agg = rows.groupBy(*KEYS).agg(
        F.count_if(F.col("is_preorder")).alias("preorders"),
        F.count("is_preorder").alias("flagged"),
    )
    return agg.where(F.col("preorders") > 0).select(
        *KEYS, "preorders", "flagged", (F.col("preorders") / F.col("flagged") * F.lit(100)).alias("perc_preorders"))


# ---------------------------------------------------------------- order grain

def stacked_rows(order_rows: DataFrame, working: DataFrame) -> DataFrame:
    """Order rows and working rows in one relation, padded with NULLs."""
    orders = order_rows.withColumn("_is_order", F.lit(1))
    work = working.select(*[c for c in working.columns if c in ("fleet_id", "created_date", "created_at",
                                                               "working_hrs", "working_time")]
                          + [c for c in working.columns if c.startswith("_w")])
    return orders.unionByName(work, allowMissingColumns=True)


def order_measures(delayed_threshold: float = 10.0, delayed_scale: float = 100.0) -> dict[str, Column]:
    """The order-grain measures over stacked order and working rows."""
    n = F.count("_is_order")
    delayed = F.count(F.when(F.col("del_late") >= F.lit(delayed_threshold), F.col("order_id")))
    return {
        "deliveries": n,
        "stack_rate": safe_div(F.sum("stack_del"), n) * F.lit(100),
        "avg_delivery_time": F.avg("delivery_time"),
        "avg_bag_time": F.avg("bag_time"),
        "avg_del_late": F.avg("del_late"),
        "avg_pickup_waiting": F.avg("pickup_waiting"),
        "avg_time_to_pickup": F.avg("time_to_pickup"),
        "pickup_distance_manhattan_mtrs": F.avg("pickup_km") * F.lit(1000),
        "working_hours": F.sum("working_hrs"),
        "order_delayed": safe_div(delayed * F.lit(delayed_scale), n),
    }


FLEET_DAY_COLUMNS = (
    "fleet_id", "created_date", "deliveries", "stack_rate", "avg_delivery_time", "avg_bag_time", "avg_del_late",
    "avg_pickup_waiting", "avg_time_to_pickup", "pickup_distance_manhattan_mtrs", "working_hours", "order_delayed",
)


def fleet_day_kpis(t: Tables, scope: Scope = ALL, delayed_threshold: float = 10.0,
                   delayed_scale: float = 100.0) -> DataFrame:
    """Order-grain KPIs and rider hours per fleet and day inside the scope's window."""
    rows = prod.order_rows(t.fleet_orders, t.delivery_outliers, scope, same_day=True)
    work = prod.working_rows(t.working_minutes, scope)
    m = order_measures(delayed_threshold, delayed_scale)
    return stacked_rows(rows, work).groupBy(*KEYS).agg(*[v.alias(k) for k, v in m.items()])


def late_order_share(t: Tables, scope: Scope = ALL, threshold_min: float = 10.0, scale: float = 100.0) -> DataFrame:
    """Share of order rows whose delay reaches ``threshold_min`` minutes, per fleet and day."""
    rows = prod.order_rows(t.fleet_orders, t.delivery_outliers, scope, same_day=True)
    n = F.count(F.lit(1))
    delayed = F.count_if(F.coalesce(F.col("del_late") >= F.lit(threshold_min), F.lit(False)))
    return rows.groupBy(*KEYS).agg(n.alias("order_rows"), delayed.alias("delayed_rows")).select(
        *KEYS, "order_rows", "delayed_rows",
        safe_div(F.col("delayed_rows") * F.lit(scale), F.col("order_rows")).alias("order_delayed"))


def utilisation_kpis(t: Tables, scope: Scope = ALL) -> DataFrame:
    """Orders per rider hour and the logistics index per fleet and day."""
    k = fleet_day_kpis(t, scope)
    return k.select(
        *KEYS, "deliveries", "working_hours",
        safe_div(F.col("deliveries"), F.col("working_hours")).alias("utr"),
        safe_div(F.col("avg_delivery_time") * F.col("working_hours"), F.col("deliveries")).alias("logistics_index"),
    )


def fleet_day_completed_volume(t: Tables, scope: Scope = ALL) -> DataFrame:
    """Fleet-day KPIs whose volume counts completed deliveries instead of order rows."""
    rows = prod.order_rows(t.fleet_orders, t.delivery_outliers, scope, same_day=True)
    work = prod.working_rows(t.working_minutes, scope)
    agg = stacked_rows(rows, work).groupBy(*KEYS).agg(
        F.count("_is_order").alias("order_rows"),
        F.coalesce(F.sum("completed_n"), F.lit(0)).cast("bigint").alias("completed_deliveries"),
        F.sum("stack_del").alias("_stack"),
        F.sum("working_hrs").alias("working_hours"),
    )
    return agg.select(
        *KEYS, "order_rows", "completed_deliveries",
        (safe_div(F.col("_stack"), F.col("completed_deliveries")) * F.lit(100)).alias("stack_rate"),
        "working_hours",
        safe_div(F.col("completed_deliveries"), F.col("working_hours")).alias("utr"),
    )


def clean_distance_kpis(t: Tables, scope: Scope = ALL) -> DataFrame:
    """Clean primary pickup and dropoff metres and outlier counts per fleet and day."""
    rows = prod.order_rows(t.fleet_orders, t.delivery_outliers, scope, same_day=True)
    return rows.groupBy(*KEYS).agg(
        (F.avg("pickup_km") * F.lit(1000)).alias("pickup_mtrs"),
        (F.avg("dropoff_km") * F.lit(1000)).alias("dropoff_mtrs"),
        F.count_if(F.col("has_outlier")).alias("checked"),
        F.count_if(F.coalesce(F.col("pickup_flag"), F.lit(False))).alias("pickup_outliers"),
        F.count_if(F.coalesce(F.col("dropoff_flag"), F.lit(False))).alias("dropoff_outliers"),
        F.count_if(F.col("has_outlier") & F.col("pickup_flag").isNull()).alias("unflagged"),
    )


def pickup_punctuality(t: Tables, scope: Scope = ALL) -> DataFrame:
    """Pickup against the schedule: the dashboard's early-pickup figure and true lateness in minutes."""
    o = scope.apply(t.fleet_orders)
    latest = F.array_max("deliveries.rider_picked_up_at")
    offset = F.unix_micros(F.col("original_scheduled_pickup_at")) - F.unix_micros(latest)
    rows = o.select(*KEYS, offset.alias("_offset"))
    v = minutes_plus_seconds(F.col("_offset"))
    late = F.col("_offset") < 0
    return rows.groupBy(*KEYS).agg(
        F.avg(F.when(v > 0, v)).alias("pickup_late_as_source"),
        F.avg(F.when(late, -F.col("_offset") / F.lit(60e6))).alias("pickup_late_minutes"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_pickups"),
    )


def pickup_waiting_profile(t: Tables, scope: Scope = ALL) -> DataFrame:
    """Waiting at the vendor for primary deliveries: as reported, in full, and long or negative waits."""
    rows = prod.primary_rows(t.fleet_orders, scope)
    w = F.col("wait_us")
    waits = rows.where(w.isNotNull())
    return waits.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("waits"),
        F.avg("pickup_waiting").alias("avg_waiting_as_source"),
        F.avg(w / F.lit(60e6)).alias("avg_waiting_minutes"),
        F.count_if(w >= F.lit(MICROS_PER_HOUR)).alias("long_waits"),
        F.count_if(w < 0).alias("negative_waits"),
    )


# ---------------------------------------------------------------- delivery grain

DELIVERY_KPI_COLUMNS = (
    "fleet_id", "created_date", "deliveries", "avg_delivery_time", "avg_bag_time", "avg_time_to_pickup",
    "avg_del_late", "stacked_deliveries_count", "working_hours",
)


def delivery_kpis(t: Tables, scope: Scope = ALL, keep_empty: bool = False) -> DataFrame:
    """Delivery-grain KPIs per fleet and day from one scan of the orders.

    By default a fleet-day needs completed non-pre-order deliveries, a
    non-negative delay, a stacked delivery and working rows; ``keep_empty``
    keeps every fleet-day that has any of them.
    """
    comp = prod.delivery_components(t.fleet_orders, scope.without_window())
    hours = prod.working_hours(t.working_minutes, scope.without_window())
    if keep_empty:
        comp = comp.where((F.col("completed_rows") > 0) | (F.col("late_rows") > 0) | (F.col("stacked_rows") > 0))
        joined = comp.join(hours, list(KEYS), "full")
        return joined.select(
            *KEYS,
            F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
            "avg_delivery_time", "avg_bag_time", "avg_time_to_pickup", "avg_del_late",
            F.coalesce(F.col("stacked_deliveries_count"), F.lit(0)).cast("bigint").alias("stacked_deliveries_count"),
            "working_hours",
        )
    comp = comp.where((F.col("completed_rows") > 0) & (F.col("late_rows") > 0) & (F.col("stacked_rows") > 0))
    return comp.join(hours, list(KEYS)).select(*DELIVERY_KPI_COLUMNS)


def delivery_kpis_windowed_day(t: Tables, scope: Scope = ALL) -> DataFrame:
    """One keyed row per fleet-day of windowed delivery KPIs (minutes), with full waits and pickup metres.

    The window bounds the delivery's ``created_at`` for completed volume,
    timings and distance; lateness, stacking and rider hours cover the day.
    """
    comp = prod.delivery_components(t.fleet_orders, scope, unit="minutes")
    comp = comp.where((F.col("completed_rows") > 0) & (F.col("late_rows") > 0) & (F.col("stacked_rows") > 0))
    hours = prod.working_hours(t.working_minutes, scope.without_window())
    dist = prod.pickup_distance(t.fleet_orders, t.delivery_outliers, scope)
    joined = comp.join(hours, list(KEYS)).join(dist, list(KEYS))
    return joined.select(
        *KEYS, "deliveries", "avg_delivery_time", "avg_bag_time", "avg_pickup_waiting_s", "avg_time_to_pickup",
        "avg_del_late", "stacked_deliveries_count", "working_hours",
        "avg_pickup_distance_mtrs")


def delivery_kpis_windowed(t: Tables, scope: Scope = ALL) -> DataFrame:
    """Windowed delivery KPIs joined to per-timestamp lateness and stacking, as the original report does.

    The original joins lateness and stacking rows grouped by delivery
    timestamp on fleet and day only, so each fleet-day yields the product of
    the two row sets. Instead of materialising every pair, rows with equal
    values are grouped first and ``product_rows`` says how many rows of the
    original product each output row stands for.
    """
    day = delivery_kpis_windowed_day(t, scope).drop("avg_del_late", "stacked_deliveries_count")
    d = prod.delivery_rows(t.fleet_orders, scope.without_window(),
                           ("delivery_id", "delivery_created_at", "delivery_delay", "stacked_deliveries"))
    late, stacked = F.col("delivery_delay") >= 0, F.col("stacked_deliveries") >= 1
    moments = d.where(late | stacked).groupBy(*KEYS, "delivery_created_at").agg(
        F.avg(F.when(late, F.col("delivery_delay"))).alias("avg_del_late"),
        F.count(F.when(stacked, F.col("delivery_id"))).alias("stacked_deliveries_count"),
        F.max(F.coalesce(stacked, F.lit(False))).alias("_stacks"))
    # Both row sets come from one scan; only their distinct values are stored and joined.
    values = stored_table(moments.groupBy(*KEYS, "avg_del_late", "stacked_deliveries_count", "_stacks").agg(
        F.count(F.lit(1)).alias("_n")), "delivery_moments")
    late = (values.where(F.col("avg_del_late").isNotNull())
            .groupBy(*KEYS, "avg_del_late").agg(F.sum("_n").alias("_late_n")))
    stacked = (values.where("_stacks")
               .groupBy(*KEYS, "stacked_deliveries_count").agg(F.sum("_n").alias("_stack_n")))
    out = day.join(late, list(KEYS)).join(stacked, list(KEYS))
    return out.select(
        *KEYS, "deliveries", "avg_bag_time", "avg_delivery_time", "avg_pickup_waiting_s", "avg_time_to_pickup",
        "stacked_deliveries_count", "working_hours", "avg_pickup_distance_mtrs", "avg_del_late",
        (F.col("_late_n") * F.col("_stack_n")).alias("product_rows"))


def delivery_time_percentiles(t: Tables, scope: Scope = ALL, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of order delivery time (seconds) per fleet and day."""
    o = scope.apply(t.fleet_orders, ts_col=None).select(*KEYS, F.col("timings.actual_delivery_time").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    agg = o.where(F.col("v").isNotNull()).groupBy(*KEYS).agg(F.count("v").alias("n"), q.alias("_q"))
    return agg.select(*KEYS, "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in
                                    enumerate(("p50", "p90", "p99"))])


# ---------------------------------------------------------------- production beside simulation

PROD_VS_SIM_COLUMNS = (
    "fleet_id", "created_date", "simulation_run_id", "prod_deliveries", "prod_avg_delivery_time",
    "prod_avg_bag_time", "prod_avg_time_to_pickup", "prod_avg_del_late", "prod_stack_rate", "prod_working_hours",
    "sim_orders_delivered", "sim_avg_delivery_time", "sim_avg_bag_time", "sim_avg_time_to_pickup",
    "sim_rider_hours", "sim_avg_delivery_late", "sim_rate_stack",
)


def simulated_days_only(t: Tables, sims: DataFrame, fleet_col: str = "_sfleet", day_col: str = "_sim_day",
                        outliers: bool = False) -> Tables:
    """The tables with production rows cut to the fleet-days that some simulation covers.

    Every production measure beside the simulator is keyed by fleet and day
    and joined to the simulations on that key, so other fleet-days can be
    dropped before the unnest and the aggregation without changing a result.
    The list of days, which the calendar bounds, prunes date partitions; the
    exact pairs come from a semi-join. ``sims`` is a stored table, whose measured
    size tells the planner whether to broadcast the pairs. With ``outliers`` the
    distance checks, which are matched on the order's own day, are cut to the
    simulated days as well.
    """
    keys = (sims.select(F.col(fleet_col).alias("fleet_id"), F.col(day_col).alias("created_date"))
            .where(F.col("fleet_id").isNotNull() & F.col("created_date").isNotNull()).distinct())
    on_days = F.col("created_date").isin(win.collect_days(keys, "created_date"))

    def keep(df: DataFrame) -> DataFrame:
        return df.where(on_days).join(keys, list(KEYS), "left_semi")

    bundle = replace(t, fleet_orders=keep(t.fleet_orders), working_minutes=keep(t.working_minutes))
    if outliers:
        bundle = replace(bundle, delivery_outliers=t.delivery_outliers.where(on_days))
    return bundle


def prod_vs_sim(t: Tables, scope: Scope = ALL) -> DataFrame:
    """Delivery KPIs of each fleet-day beside every completed simulation run of it.

    Both sides are aggregated before the join, so the join sees one row per
    fleet-day and one per statistics row.
    """
    s = sim.sim_kpis_seconds(t)
    s = s.select(
        F.col("fleet_id").alias("_sfleet"),
        sim.parse_day("experiment_date").alias("_sim_day"),
        "simulation_run_id",
        *[F.col(c).alias(f"sim_{c}") for c in ("orders_delivered", "avg_delivery_time", "avg_bag_time",
                                                "avg_time_to_pickup", "rider_hours", "avg_delivery_late",
                                                "rate_stack")],
    )
    s = s.where(F.col("_sim_day").isNotNull() & scope.fleet_condition("_sfleet") & scope.date_condition("_sim_day"))
    s = stored_table(s, "simulated")
    p = delivery_kpis(simulated_days_only(t, s), scope)
    joined = p.join(s, (p["fleet_id"] == s["_sfleet"]) & (p["created_date"] == s["_sim_day"]))
    return joined.select(
        "fleet_id", "created_date", "simulation_run_id",
        F.col("deliveries").alias("prod_deliveries"),
        F.col("avg_delivery_time").alias("prod_avg_delivery_time"),
        F.col("avg_bag_time").alias("prod_avg_bag_time"),
        F.col("avg_time_to_pickup").alias("prod_avg_time_to_pickup"),
        F.col("avg_del_late").alias("prod_avg_del_late"),
        safe_div(F.col("stacked_deliveries_count") * F.lit(100), F.col("deliveries")).alias("prod_stack_rate"),
        F.col("working_hours").alias("prod_working_hours"),
        "sim_orders_delivered", "sim_avg_delivery_time", "sim_avg_bag_time", "sim_avg_time_to_pickup",
        "sim_rider_hours", "sim_avg_delivery_late", "sim_rate_stack",
    )


DASHBOARD_PROD = (
    "deliveries", "stack_rate", "avg_delivery_time", "utr", "logistics_index", "avg_bag_time", "avg_del_late",
    "avg_pickup_waiting", "pickup_late", "avg_time_to_pickup", "pickup_distance_manhattan_mtrs", "working_hours",
    "order_delayed",
)


def dashboard_production(t: Tables, scope: Scope = ALL) -> DataFrame:
    """The dashboard's production side: order-grain KPIs per fleet and day without a time window."""
    scope = scope.without_window()
    rows = prod.order_rows(t.fleet_orders, t.delivery_outliers, scope, same_day=True)
    rows = rows.withColumn("_pickup_late", F.when(F.col("pickup_late_v") > 0, F.col("pickup_late_v")))
    work = prod.working_rows(t.working_minutes, scope)
    m = order_measures(delayed_threshold=0.0, delayed_scale=1.0)
    n = F.count("_is_order")
    hours = F.sum("working_hrs")
    m["utr"] = safe_div(n, hours)
    m["logistics_index"] = safe_div(F.avg("delivery_time") * hours, n)
    m["pickup_late"] = F.avg("_pickup_late")
    return stacked_rows(rows, work).groupBy(*KEYS).agg(*[v.alias(k) for k, v in m.items()])


def error_dashboard(t: Tables, scope: Scope = ALL, min_year: int = sim.DEFAULT_MIN_YEAR) -> DataFrame:
    """Order-grain production KPIs of each day beside all thirteen KPIs of each completed simulation of it.

    A scope of one day gives the single-day dashboard; a range gives the
    union of the single days in one job, since every measure is keyed by
    fleet and day and outliers are matched on the order's own day.
    """
    s = sim.sim_dashboard_rows(t, min_year).select(
        F.col("fleet_id").alias("_sfleet"), sim.parse_day("experiment_date").alias("_sim_day"),
        "simulation_run_id", "experiment_date", *[F.col(c).alias(f"sim_{c}") for c in SIM_KPI_COLUMNS])
    s = stored_table(s.where(scope.fleet_condition("_sfleet") & scope.date_condition("_sim_day")), "simulated")
    p = dashboard_production(simulated_days_only(t, s, outliers=True), scope)
    p = p.select(*KEYS, *[F.col(c).alias(f"prod_{c}") for c in DASHBOARD_PROD])
    joined = p.join(s, (p["fleet_id"] == s["_sfleet"]) & (p["created_date"] == s["_sim_day"]))
    return joined.select(
        *KEYS, "simulation_run_id", "experiment_date",
        *[f"prod_{c}" for c in DASHBOARD_PROD],
        *[f"sim_{c}" for c in SIM_KPI_COLUMNS],
    )


MULTI_DAY_COLUMNS = (
    "fleet_id", "created_date", "simulation_run_id", "prod_deliveries", "prod_avg_delivery_time", "prod_utr",
    "prod_working_hours", "prod_order_delayed", "sim_orders_delivered", "sim_avg_delivery_time", "sim_utr",
    "sim_rider_hours", "sim_pct_customer_late",
)


def multi_day_error_dashboard(t: Tables, scope: Scope = ALL, min_year: int = sim.DEFAULT_MIN_YEAR) -> DataFrame:
    """The error dashboard for a range of days and fleets, each input scanned once."""
    return error_dashboard(t, scope, min_year).select(*MULTI_DAY_COLUMNS)


# (production column, simulator column) pairs compared by the gap and calibration reports.
DASHBOARD_PAIRS = (
    ("deliveries", "orders_delivered"), ("stack_rate", "rate_stack"), ("avg_delivery_time", "avg_delivery_time"),
    ("avg_bag_time", "avg_bag_time"), ("avg_time_to_pickup", "avg_time_to_pickup"),
    ("working_hours", "rider_hours"), ("utr", "utr"), ("logistics_index", "logistics_index"),
    ("avg_pickup_waiting", "avg_pickup_waiting"), ("avg_del_late", "avg_delivery_late"),
    ("order_delayed", "pct_customer_late"),
)
CALIBRATION_PAIRS = (
    ("deliveries", "orders_delivered"), ("avg_delivery_time", "avg_delivery_time"),
    ("avg_bag_time", "avg_bag_time"), ("avg_time_to_pickup", "avg_time_to_pickup"),
    ("working_hours", "rider_hours"), ("avg_del_late", "avg_delivery_late"), ("stack_rate", "rate_stack"),
)


def _unpivot_pairs(df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per input row and KPI pair: ``kpi``, ``prod_value``, ``sim_value``."""
    items = F.array(*[
        F.struct(F.lit(p).alias("kpi"), F.col(f"prod_{p}").cast("double").alias("prod_value"),
                 F.col(f"sim_{s}").cast("double").alias("sim_value"))
        for p, s in pairs])
    return df.select(*keys, F.inline(items))


def prod_sim_kpi_gaps(t: Tables, scope: Scope = ALL, min_year: int = sim.DEFAULT_MIN_YEAR) -> DataFrame:
    """Simulated minus production value for each dashboard row and KPI pair."""
    dash = error_dashboard(t, scope, min_year)
    long = _unpivot_pairs(dash, ("fleet_id", "created_date", "simulation_run_id"), DASHBOARD_PAIRS)
    gap = F.col("sim_value") - F.col("prod_value")
    return long.select(
        "fleet_id", "created_date", "simulation_run_id", "kpi", "prod_value", "sim_value",
        gap.alias("gap"),
        F.when(F.col("prod_value") != 0, gap / F.col("prod_value")).alias("rel_gap"),
    )


def sim_prod_calibration(t: Tables, scope: Scope = ALL) -> DataFrame:
    """Least-squares line predicting each production KPI from its simulated counterpart."""
    rows = prod_vs_sim(t, scope)
    long = _unpivot_pairs(rows, (), CALIBRATION_PAIRS)
    long = long.where(F.col("prod_value").isNotNull() & F.col("sim_value").isNotNull())
    y, x = F.col("prod_value"), F.col("sim_value")
    agg = long.groupBy("kpi").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        correlation(x, y).alias("_corr"),
        F.var_pop(x).alias("_varx"),
    )
    # Every KPI gets a row, with n = 0 when no fleet-day has both values.
    names = t.sim_runs.sparkSession.createDataFrame([(p,) for p, _ in CALIBRATION_PAIRS], "kpi STRING")
    agg = names.join(agg, "kpi", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    ok = (F.col("n") >= 2) & (F.col("_varx") > 0)
    return agg.select(
        "kpi", "n",
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_intercept")).alias("intercept"),
        F.when(ok, F.col("_corr") * F.col("_corr")).alias("r2"),
    )


# ---------------------------------------------------------------- replayed slices

# (production measure, simulator column) pairs by which slice thresholds are judged.
SLICE_ACCURACY_PAIRS = (
    ("orders", "orders_delivered"), ("avg_delivery_time", "avg_delivery_time"),
    ("avg_time_to_pickup", "avg_time_to_pickup"), ("working_hours", "rider_hours"),
)


def _time_line(t: Tables, sim_date, order_days: Scope, name_like, prefix, token, full_span: bool = False,
               per_run: bool = False) -> tuple[seg.TimeLine, list]:
    """Segments under the labelled windows, and the days to read for them."""
    windows = win.materialised_run_windows(t, sim_date, order_days)
    labelled = win.experiment_windows(t, sim_date, order_days, name_like, prefix, token, windows=windows)
    keys = ["experiment_id", "fleet_id", "threshold"]
    if per_run:
        labelled, keys = labelled.distinct(), ["experiment_id", "simulation_run_id", "fleet_id", "threshold"]
    spans = windows
    if full_span:
        spans = windows.select(F.explode(F.sequence(F.col("ord_date"), utc_date("end_ts"))).alias("ord_date"))
    return seg.time_line(labelled, keys), win.collect_days(spans)


def _slice_inputs(t: Tables, line: seg.TimeLine, days: list, fleets) -> tuple[DataFrame, DataFrame]:
    """Orders and working rows created inside some window, each once with its segment."""
    on_days = F.col("created_date").isin(days)
    orders = Scope(fleets=fleets).apply(t.fleet_orders, ts_col=None).where(on_days)
    work = Scope(fleets=fleets).apply(t.working_minutes, ts_col=None).where(on_days)
    work = work.select("fleet_id", "created_date", "created_at", (F.col("working_time") / F.lit(60)).alias("working_hrs"))
    return seg.in_segments(orders, line), seg.in_segments(work, line)


# Mean measures of the replayed slices -> what they average over order rows.
SLICE_MEANS = {"avg_delivery_time": "delivery_time", "avg_bag_time": "bag_time", "avg_del_late": "del_late",
               "avg_pickup_waiting": "pickup_waiting", "avg_time_to_pickup": "time_to_pickup",
               "pickup_distance_manhattan_mtrs": "pickup_km"}


def partial_run_kpis(t: Tables, sim_date: Optional[DateLike] = None, order_days: Scope = ALL,
                     name_like: Optional[str] = sim.DEFAULT_NAME_LIKE, fleets: Optional[Sequence[str]] = None,
                     prefix: str = sim.THRESHOLD_PREFIX, token: str = sim.THRESHOLD_TOKEN,
                     full_span: bool = False, per_run: bool = False) -> DataFrame:
    """Production KPIs inside each replayed window, per experiment, fleet, day and threshold.

    The days read are computed first (the start days of all windows, or
    with ``full_span`` every day a window touches) and prune the order and
    working-time scans. ``per_run`` keys the result by run as well and counts
    copied windows once. Production is summed up once per segment between
    window edges, so overlapping windows cost no further pass over the orders.
    """
    return _partial_run_kpis_and_days(t, sim_date, order_days, name_like, fleets, prefix, token, full_span,
                                      per_run)[0]


def _partial_run_kpis_and_days(t: Tables, sim_date, order_days: Scope, name_like, fleets, prefix, token,
                               full_span: bool, per_run: bool) -> tuple[DataFrame, list]:
    """The report and the days read, which bound every ``created_date`` of its rows."""
    line, days = _time_line(t, sim_date, order_days, name_like, prefix, token, full_span, per_run)
    orders, work = _slice_inputs(t, line, days, fleets)
    rows = prod.order_rows(orders, t.delivery_outliers, ALL, same_day=False, carry=("segment", "levels"))
    stacked = rows.withColumn("_is_order", F.lit(1)).unionByName(work, allowMissingColumns=True)
    parts = stacked.groupBy(*seg.PLACE, "created_date").agg(
        F.count("_is_order").alias("_rows"), F.sum("stack_del").alias("_stacked"), F.sum("working_hrs").alias("working_hours"),
        *[total for name, value in SLICE_MEANS.items()
          for total in (F.sum(value).alias(name), F.count(value).alias(f"_{name}"))])
    counts = seg.distinct_in_windows(orders, "order_id", line, name="orders")
    out = seg.with_counts(seg.window_sums(parts, line), counts, [*line.keys, "created_date"])
    means = {name: safe_div(F.col(name), F.col(f"_{name}")) for name in SLICE_MEANS}
    means["pickup_distance_manhattan_mtrs"] *= F.lit(1000)
    columns = ["experiment_id", *["simulation_run_id"] * per_run, "fleet_id", "created_date", "threshold"]
    return out.select(*columns, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                      (safe_div(F.col("_stacked"), F.col("_rows")) * F.lit(100)).alias("stack_rate"),
                      *[mean.alias(name) for name, mean in means.items()], "working_hours").orderBy("created_date"), days


def approx_window_orders(t: Tables, sim_date: Optional[DateLike] = None, order_days: Scope = ALL,
                         name_like: Optional[str] = sim.DEFAULT_NAME_LIKE, fleets: Optional[Sequence[str]] = None,
                         prefix: str = sim.THRESHOLD_PREFIX, token: str = sim.THRESHOLD_TOKEN,
                         log_size: int = 14) -> DataFrame:
    """Estimate of distinct orders per partial-run key from a sketch of at most ``2 ** log_size`` buckets.

    Groups of up to about a thousand orders are exact or off by one or two;
    larger ones are within a few percent.
    """
    rows = win.orders_in_windows(t, sim_date, order_days, name_like, fleets, prefix, token)
    return rows.groupBy("experiment_id", "fleet_id", "created_date", "threshold").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", log_size)).alias("orders_approx"))


def slice_lateness(t: Tables, sim_date: Optional[DateLike] = None, order_days: Scope = ALL,
                   name_like: Optional[str] = sim.DEFAULT_NAME_LIKE, fleets: Optional[Sequence[str]] = None,
                   prefix: str = sim.THRESHOLD_PREFIX, token: str = sim.THRESHOLD_TOKEN) -> DataFrame:
    """Pickup lateness and the share of late customers in each replayed slice, beside the simulator's values.

    An order row counts once for each labelled window that contains it. The
    simulator's values are means over all statistics rows of the experiment.
    """
    line, days = _time_line(t, sim_date, order_days, name_like, prefix, token)
    orders, work = _slice_inputs(t, line, days, fleets)
    offset = F.unix_micros("original_scheduled_pickup_at") - F.unix_micros(F.array_max("deliveries.rider_picked_up_at"))
    facts = orders.select(*seg.PLACE, "created_date", F.col("timings.order_delay").alias("_delay"), offset.alias("_offset"),
                          F.lit(1).alias("_is_order"))
    early, late = minutes_plus_seconds(F.col("_offset")), F.col("_offset") < 0
    parts = facts.unionByName(work.select(*seg.PLACE, "created_date"), allowMissingColumns=True).groupBy(
        *seg.PLACE, "created_date").agg(
        F.count("_is_order").alias("order_rows"), F.count_if(F.coalesce(F.col("_delay") >= 0, F.lit(False))).alias("_late"),
        F.sum(F.when(early > 0, early)).alias("_early"), F.count_if(F.coalesce(early > 0, F.lit(False))).alias("_early_n"),
        F.sum(F.when(late, -F.col("_offset") / F.lit(60e6))).alias("_behind"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("_behind_n"))
    out = seg.window_sums(parts, line).select(
        "experiment_id", "fleet_id", "created_date", "threshold", "order_rows",
        safe_div(F.col("_late"), F.col("order_rows")).alias("customer_late"),
        safe_div(F.col("_early"), F.col("_early_n")).alias("pickup_late_as_source"),
        safe_div(F.col("_behind"), F.col("_behind_n")).alias("pickup_late_minutes"))
    runs = t.sim_runs.select(F.col("id").alias("_rid"), F.col("experiment_id").alias("_sexp"))
    stats = win.sim_day_filter(t.sim_statistics, sim_date)
    means = stats.join(runs, stats["simulation_run_id"] == runs["_rid"]).groupBy("_sexp").agg(
        F.avg("avg_pickup_late").alias("sim_avg_pickup_late"), F.avg("pct_customer_late").alias("sim_pct_customer_late"))
    return out.join(means, out["experiment_id"] == means["_sexp"], "left").drop("_sexp")


def replay_time_errors(t: Tables) -> DataFrame:
    """Simulated minus real delivery time per run and fleet: bias, typical error and correlation.

    Pairs each completed delivery of an order that is not a pre-order with the
    simulator's completions of it; exact copies of completions count once.
    """
    columns = ("delivery_id", "fleet_id", "order_created_at", "actual_delivery_time", "is_preorder", "delivery_status")
    real = win.deliveries_of(t, ALL, *columns).where(
        F.col("is_preorder").eqNullSafe(F.lit(False)) & (F.col("delivery_status") == "completed")
        & F.col("actual_delivery_time").isNotNull()).select(
        F.col("delivery_id").alias("_did"), "fleet_id", "order_created_at", F.col("actual_delivery_time").cast("double").alias("real"))
    done = t.sim_completions.where(F.col("completed_at").isNotNull()).distinct()
    simulated = (F.unix_micros("completed_at") - F.unix_micros("order_created_at")) / F.lit(1e6)
    pairs = real.join(done, F.col("_did") == F.col("delivery_id")).select(
        "simulation_run_id", "fleet_id", "real", simulated.alias("simulated"))
    error = F.col("simulated") - F.col("real")
    return pairs.groupBy("simulation_run_id", "fleet_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.avg(error).alias("mean_error_s"),
        F.avg(F.abs(error)).alias("mean_abs_error_s"), correlation("simulated", "real").alias("correlation"))


def partial_prod_vs_sim(t: Tables, sim_date: Optional[DateLike] = None, order_days: Scope = ALL,
                        name_like: Optional[str] = sim.DEFAULT_NAME_LIKE, fleets: Optional[Sequence[str]] = None,
                        prefix: str = sim.THRESHOLD_PREFIX, token: str = sim.THRESHOLD_TOKEN) -> DataFrame:
    """Each replayed slice's production KPIs beside its experiment's mean simulator KPIs."""
    p = partial_run_kpis(t, sim_date, order_days, name_like, fleets, prefix, token)
    stats = win.sim_day_filter(t.sim_statistics, sim_date)
    runs = t.sim_runs.select(F.col("id").alias("_rid"), F.col("experiment_id").alias("_sexp"))
    cols = ("orders_delivered", "avg_delivery_time", "avg_bag_time", "avg_time_to_pickup", "rider_hours",
            "rate_stack", "avg_pickup_waiting")
    s = stats.join(runs, stats["simulation_run_id"] == runs["_rid"]).groupBy("_sexp").agg(
        F.count_distinct("simulation_run_id").alias("sim_runs"),
        *[F.avg(c).alias(f"sim_{c}") for c in cols])
    out = p.join(s, p["experiment_id"] == s["_sexp"], "left")
    return out.select(
        "experiment_id", "fleet_id", "created_date", "threshold", "orders", "avg_delivery_time", "avg_bag_time",
        "avg_time_to_pickup", "working_hours", "stack_rate", "avg_pickup_waiting",
        F.coalesce(F.col("sim_runs"), F.lit(0)).cast("bigint").alias("sim_runs"),
        *[f"sim_{c}" for c in cols])


def slice_coverage(t: Tables, sim_date: Optional[DateLike] = None, order_days: Scope = ALL,
                   name_like: Optional[str] = sim.DEFAULT_NAME_LIKE, fleets: Optional[Sequence[str]] = None,
                   prefix: str = sim.THRESHOLD_PREFIX, token: str = sim.THRESHOLD_TOKEN) -> DataFrame:
    """Share of each fleet-day's distinct orders and rider hours that a replayed slice covers.

    Slices only cover the days read for them, so the whole-day totals are
    computed for those days alone.
    """
    p, days = _partial_run_kpis_and_days(t, sim_date, order_days, name_like, fleets, prefix, token, False, False)
    day_scope = Scope(fleets=fleets)
    t = replace(t, fleet_orders=t.fleet_orders.where(F.col("created_date").isin(days)),
                working_minutes=t.working_minutes.where(F.col("created_date").isin(days)))
    day_orders = day_scope.apply(t.fleet_orders, ts_col=None).groupBy(
        F.col("fleet_id").alias("_f1"), F.col("created_date").alias("_d1")).agg(
        F.count_distinct("order_id").alias("day_orders"))
    day_hours = prod.working_hours(day_scope.apply(t.working_minutes, ts_col=None)).select(
        F.col("fleet_id").alias("_f2"), F.col("created_date").alias("_d2"), F.col("working_hours").alias("day_hours"))
    out = (p.join(day_orders, (p["fleet_id"] == F.col("_f1")) & (p["created_date"] == F.col("_d1")), "left")
           .join(day_hours, (p["fleet_id"] == F.col("_f2")) & (p["created_date"] == F.col("_d2")), "left"))
    return out.select(
        "experiment_id", "fleet_id", "created_date", "threshold", "orders",
        F.coalesce(F.col("day_orders"), F.lit(0)).cast("bigint").alias("day_orders"),
        safe_div(F.col("orders"), F.col("day_orders")).alias("order_share"),
        F.col("working_hours").alias("slice_hours"),
        "day_hours",
        safe_div(F.col("working_hours"), F.col("day_hours")).alias("hours_share"),
    )


def slice_threshold_accuracy(t: Tables, name_like: Optional[str] = sim.DEFAULT_NAME_LIKE,
                             prefix: str = sim.THRESHOLD_PREFIX, token: str = sim.THRESHOLD_TOKEN) -> DataFrame:
    """Relative error of the simulator against production, per slice threshold and KPI, over all replays.

    Each simulation day of a run counts as a replay with its own window. Many
    replays share a window, so production is measured once per distinct
    window of a fleet and then set beside every replay of it.
    """
    windows = win.run_windows(t, by_sim_day=True)
    exps = t.sim_experiments if name_like is None else t.sim_experiments.where(F.col("name").like(name_like))
    exps = exps.select(F.col("id").alias("experiment_id"), sim.threshold_label("name", prefix, token).alias("threshold"))
    runs = t.sim_runs.join(exps, "experiment_id").select(F.col("id").alias("simulation_run_id"), "threshold")
    simulated = t.sim_statistics.withColumnRenamed("created_date", "sim_date").groupBy("sim_date", "simulation_run_id").agg(
        *[F.avg(s).alias(f"sim_{p}") for p, s in SLICE_ACCURACY_PAIRS])
    replays = stored_table(windows.join(simulated, ["sim_date", "simulation_run_id"]).join(runs, "simulation_run_id"),
                           "replays")

    span = ["fleet_id", "start_ts", "end_ts"]
    line = seg.time_line(replays.select(*span).distinct(), span)
    orders = seg.in_segments(t.fleet_orders, line).select(
        *seg.PLACE, "order_id", F.col("timings.actual_delivery_time").alias("_delivery"), F.col("timings.to_vendor_time").alias("_pickup"))
    work = seg.in_segments(t.working_minutes, line).select(*seg.PLACE, (F.col("working_time") / F.lit(60)).alias("_hours"))
    parts = orders.unionByName(work, allowMissingColumns=True).groupBy(*seg.PLACE).agg(
        *[total for name in ("_delivery", "_pickup") for total in (F.sum(name).alias(name), F.count(name).alias(f"{name}_n"))],
        F.sum("_hours").alias("prod_working_hours"))
    counts = seg.distinct_in_windows(orders, "order_id", line, (), "prod_orders")
    produced = seg.with_counts(seg.window_sums(parts, line, ()), counts, span).select(
        *span, F.coalesce("prod_orders", F.lit(0)).alias("prod_orders"), "prod_working_hours",
        safe_div(F.col("_delivery"), F.col("_delivery_n") * 60).alias("prod_avg_delivery_time"),
        safe_div(F.col("_pickup"), F.col("_pickup_n") * 60).alias("prod_avg_time_to_pickup"))
    long = _unpivot_pairs(replays.join(produced, span), ("threshold",), [(p, p) for p, _ in SLICE_ACCURACY_PAIRS])
    error = (F.col("sim_value") - F.col("prod_value")) / F.col("prod_value")
    return long.where(F.col("sim_value").isNotNull() & (F.col("prod_value") != 0)).groupBy("threshold", "kpi").agg(
        F.count(F.lit(1)).alias("windows"), F.avg(error).alias("mean_rel_error"),
        F.avg(F.abs(error)).alias("mean_abs_rel_error"))


def completion_rate(t: Tables, sim_date: Optional[DateLike] = None, order_days: Scope = ALL) -> DataFrame:
    """Share of each run's replayed orders that were completed before the simulation ended.

    An order is completed once the simulator has completed every delivery of it
    that the run replayed, the last one no later than the run's end. A delivery
    without a completion time was not completed. A resumed run ends at its last
    end; a run without a recorded end has neither completed orders nor a rate.
    """
    replayed = win.sim_day_filter(t.sim_deliveries, sim_date).select(
        "simulation_run_id", "delivery_id", F.lit(True).alias("_replayed"))
    done = win.sim_day_filter(t.sim_completions, sim_date).select("simulation_run_id", "delivery_id", "completed_at")
    sims = replayed.unionByName(done, allowMissingColumns=True).groupBy("simulation_run_id", "delivery_id").agg(
        F.max("_replayed").alias("_replayed"), F.max("completed_at").alias("completed_at")).where("_replayed")
    ends = win.sim_day_filter(t.sim_run_ends, sim_date).groupBy(F.col("simulation_run_id").alias("_erun")).agg(
        F.max("ended_at").alias("ended_at"))
    sims = sims.join(ends, sims["simulation_run_id"] == ends["_erun"], "left")
    deliveries = win.deliveries_of(t, order_days, "order_id", "delivery_id").toDF("order_id", "_did")
    in_time = F.coalesce(F.col("completed_at") <= F.col("ended_at"), F.lit(False))
    per_order = sims.join(deliveries, sims["delivery_id"] == deliveries["_did"]).groupBy("simulation_run_id", "order_id").agg(
        F.min(in_time).alias("_completed"), F.max("ended_at").alias("ended_at"))
    agg = per_order.groupBy("simulation_run_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("_completed").alias("_n"), F.max("ended_at").alias("ended_at"))
    runs = t.sim_runs.select(F.col("id").alias("_rid"), F.col("status_name").alias("run_status"))
    completed = F.when(F.col("ended_at").isNotNull(), F.col("_n"))
    return agg.join(runs, agg["simulation_run_id"] == runs["_rid"], "left").select(
        "simulation_run_id", "run_status", "orders", completed.alias("completed_orders"), "ended_at",
        safe_div(completed, F.col("orders")).alias("completion_rate"))
