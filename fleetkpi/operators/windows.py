"""Replay windows of simulation runs and the range joins that slice production by them.

A run replays production deliveries; its window is the span of their
creation times. Rows are assigned to every window of their fleet that
contains their timestamp. Spark has no range-join operator and would plan a
nested loop, so each window is expanded to the whole hours it touches and the
join becomes an equi-join on ``(fleet_id, hour)`` plus a ``between`` test. A
row lies in exactly one hour, so no pair is produced twice, and a busy fleet
spreads over 24 keys per day instead of one.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkpi.functions.expressions import explode_fields, hour_bucket, utc_date
from fleetkpi.operators.simulation import (
    DEFAULT_NAME_LIKE, THRESHOLD_DEFAULT, THRESHOLD_PREFIX, THRESHOLD_TOKEN, threshold_label,
)
from fleetkpi.session import stored_table
from fleetkpi.sources.tables import DateLike, Scope, Tables, as_date

WINDOW_COLUMNS = ("experiment_id", "threshold", "simulation_run_id", "fleet_id", "start_ts", "end_ts", "ord_date")


def sim_day_filter(df: DataFrame, sim_date: Optional[DateLike], col: str = "created_date") -> DataFrame:
    """Rows of one simulation day, or of every day when ``sim_date`` is None."""
    if sim_date is None:
        return df
    return df.where(F.col(col) == F.lit(as_date(sim_date)))


# One row per stored delivery, with what reports on replays need of it and its order.
DELIVERY_COLUMNS = {"delivery_id": "BIGINT", "order_id": "BIGINT", "fleet_id": "STRING", "delivery_created_at": "TIMESTAMP",
                    "order_created_at": "TIMESTAMP", "delivery_status": "STRING", "is_preorder": "BOOLEAN",
                    "actual_delivery_time": "BIGINT", "created_date": "DATE"}


# Where those that belong to the delivery are found in it.
DELIVERY_FIELDS = {"delivery_id": "id", "delivery_created_at": "created_at", "delivery_status": "delivery_status"}


def replayable_deliveries(orders: DataFrame, columns: Sequence[str] = tuple(DELIVERY_COLUMNS)) -> DataFrame:
    """``columns`` of the deliveries unnested from orders; copies of orders repeat theirs, deliveries without an id drop out."""
    fields = {name: path for name, path in DELIVERY_FIELDS.items() if name in columns}
    rows = orders.select("order_id", "fleet_id", F.col("created_at").alias("order_created_at"), "is_preorder",
                         F.col("timings.actual_delivery_time").alias("actual_delivery_time"), "created_date",
                         explode_fields("deliveries", fields).alias("d"))
    return rows.select("*", "d.*").where(F.col("delivery_id").isNotNull()).select(*columns)


def deliveries_of(t: Tables, order_days: Scope, *columns: str) -> DataFrame:
    """``columns`` of the deliveries of some order days, from the index if the tables have one."""
    if t.delivery_index is not None:
        return order_days.days(t.delivery_index).select(*columns)
    return replayable_deliveries(order_days.days(t.fleet_orders), columns)


def run_windows(t: Tables, sim_date: Optional[DateLike] = None, order_days: Scope = Scope(),
                by_sim_day: bool = False) -> DataFrame:
    """First and last creation time of the production deliveries each run replayed, per fleet.

    With ``by_sim_day`` every simulation day of a run has its own window and
    the result starts with that day, ``sim_date``.

    Duplicated simulator rows and copied orders repeat pairs but cannot move
    a minimum or maximum, so no de-duplication shuffle is needed; partial
    aggregation absorbs the repeats before the shuffle.
    """
    keys = ["sim_date"] * by_sim_day + ["simulation_run_id", "fleet_id"]
    sims = sim_day_filter(t.sim_deliveries, sim_date).select(
        F.col("created_date").alias("sim_date"), "simulation_run_id", "delivery_id")
    deliveries = deliveries_of(t, order_days, "fleet_id", "delivery_id", "delivery_created_at").toDF("fleet_id", "_did", "_dts")
    matched = sims.join(deliveries, sims["delivery_id"] == deliveries["_did"])
    windows = matched.groupBy(*keys).agg(F.min("_dts").alias("start_ts"), F.max("_dts").alias("end_ts"))
    return windows.select(*keys, "start_ts", "end_ts", utc_date("start_ts").alias("ord_date"))


def materialised_run_windows(t: Tables, sim_date: Optional[DateLike] = None,
                             order_days: Scope = Scope()) -> DataFrame:
    """``run_windows`` written once as a table in the shared folder.

    The window table (one row per run and fleet) feeds the read-day list and
    every range join of a report; storing it avoids recomputing the
    simulator-to-delivery join, and its measured file size lets the planner
    broadcast it into the range joins, so order and working rows need no
    shuffle there, while a window table too large for that is shuffled.
    """
    return stored_table(run_windows(t, sim_date, order_days), "run_windows")


def run_start_dates(t: Tables, sim_date: Optional[DateLike] = None, order_days: Scope = Scope()) -> DataFrame:
    """Distinct days on which a replay window starts."""
    return run_windows(t, sim_date, order_days).select("ord_date").distinct()


def collect_days(days: DataFrame, col: str = "ord_date") -> list[dt.date]:
    """Bring a list of distinct days to the driver; its size is bounded by the calendar."""
    return sorted(r[0] for r in days.select(col).distinct().collect() if r[0] is not None)


def experiment_windows(t: Tables, sim_date: Optional[DateLike] = None, order_days: Scope = Scope(),
                       name_like: Optional[str] = DEFAULT_NAME_LIKE, prefix: str = THRESHOLD_PREFIX,
                       token: str = THRESHOLD_TOKEN, windows: Optional[DataFrame] = None) -> DataFrame:
    """Windows labelled with their experiment and slice threshold, one per statistics row of the run."""
    if windows is None:
        windows = run_windows(t, sim_date, order_days)
    stats = sim_day_filter(t.sim_statistics, sim_date).select(F.col("simulation_run_id").alias("_srun"))
    runs = t.sim_runs.select(F.col("id").alias("_rid"), "experiment_id")
    exps = t.sim_experiments
    if name_like is not None:
        exps = exps.where(F.col("name").like(name_like))
    exps = exps.select(F.col("id").alias("_eid"), threshold_label("name", prefix, token, THRESHOLD_DEFAULT)
                       .alias("threshold"))
    labels = (
        stats.join(runs, stats["_srun"] == runs["_rid"])
        .join(exps, F.col("experiment_id") == exps["_eid"])
        .select(F.col("_srun").alias("_lrun"), "experiment_id", "threshold")
    )
    out = windows.join(labels, windows["simulation_run_id"] == labels["_lrun"])
    return out.select(*WINDOW_COLUMNS)


def window_hours(windows: DataFrame, window_cols: Sequence[str] = WINDOW_COLUMNS) -> DataFrame:
    """One row per window and whole hour it touches: the build side of the range join.

    The hour table is written to the shared folder and read back, so the
    planner sees its real size: a table under the broadcast threshold is
    broadcast and the rows it is joined with are not shuffled; a larger one
    is shuffled with them on ``(fleet_id, hour)``.
    """
    hours = windows.select(*window_cols).withColumnRenamed("fleet_id", "_wfleet").withColumn(
        "_hour", F.explode(F.sequence(hour_bucket("start_ts"), hour_bucket("end_ts"))))
    return stored_table(hours, "window_hours")


def in_window_hours(rows: DataFrame, hours: DataFrame, ts_col: str = "created_at", how: str = "inner") -> DataFrame:
    """Pair each row with every window of its fleet with ``start_ts <= ts <= end_ts``.

    ``hours`` comes from :func:`window_hours`; window columns keep their
    names and ``fleet_id`` is taken from the rows.
    """
    r = rows.withColumn("_rhour", hour_bucket(ts_col))
    cond = (
        (r["fleet_id"] == hours["_wfleet"]) & (r["_rhour"] == hours["_hour"])
        & (r[ts_col] >= hours["start_ts"]) & (r[ts_col] <= hours["end_ts"])
    )
    return r.join(hours, cond, how).drop("_rhour", "_hour", "_wfleet")


def in_windows(rows: DataFrame, windows: DataFrame, ts_col: str = "created_at",
               how: str = "inner", window_cols: Sequence[str] = WINDOW_COLUMNS) -> DataFrame:
    """Pair each row with every window of its fleet that contains its timestamp (see :func:`in_window_hours`)."""
    return in_window_hours(rows, window_hours(windows, window_cols), ts_col, how)


def orders_in_windows(t: Tables, sim_date: Optional[DateLike] = None, order_days: Scope = Scope(),
                      name_like: Optional[str] = DEFAULT_NAME_LIKE, fleets: Optional[Sequence[str]] = None,
                      prefix: str = THRESHOLD_PREFIX, token: str = THRESHOLD_TOKEN) -> DataFrame:
    """Order rows (on window start days) paired with each labelled window of their fleet containing them."""
    windows = materialised_run_windows(t, sim_date, order_days)
    days = collect_days(windows)
    labelled = experiment_windows(t, sim_date, order_days, name_like, prefix, token, windows=windows)
    orders = Scope(fleets=fleets).apply(t.fleet_orders, ts_col=None).where(F.col("created_date").isin(days))
    rows = orders.select("order_id", "fleet_id", "created_date", "created_at")
    paired = in_windows(rows, labelled)
    return paired.select("experiment_id", "threshold", "simulation_run_id", "order_id", "fleet_id",
                         "created_date", "created_at")


def working_in_windows(t: Tables, sim_date: Optional[DateLike] = None, order_days: Scope = Scope(),
                       name_like: Optional[str] = DEFAULT_NAME_LIKE, fleets: Optional[Sequence[str]] = None,
                       prefix: str = THRESHOLD_PREFIX, token: str = THRESHOLD_TOKEN) -> DataFrame:
    """Rider hours inside each labelled window, one row per window row that contains working rows.

    Identical window rows (from copied statistics rows) are joined once with
    a multiplicity and fanned out again at the end, so copies cost no extra
    join work.
    """
    windows = materialised_run_windows(t, sim_date, order_days)
    days = collect_days(windows)
    labelled = experiment_windows(t, sim_date, order_days, name_like, prefix, token, windows=windows)
    distinct_windows = labelled.groupBy(*WINDOW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    work = Scope(fleets=fleets).apply(t.working_minutes, ts_col=None).where(F.col("created_date").isin(days))
    work = work.select("fleet_id", "created_at", "working_time")
    paired = in_windows(work, distinct_windows, window_cols=(*WINDOW_COLUMNS, "_copies"))
    keys = ["experiment_id", "threshold", "simulation_run_id", "fleet_id", "start_ts", "end_ts", "_copies"]
    per_window = paired.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("working_time") / F.lit(60)).alias("working_hours"),
    )
    fanned = per_window.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return fanned.select("experiment_id", "threshold", "simulation_run_id", "fleet_id", "start_ts", "end_ts",
                         "rows", "working_hours")


def windows_crossing_midnight(t: Tables, sim_date: Optional[DateLike] = None,
                              order_days: Scope = Scope()) -> DataFrame:
    """Windows that end on a later UTC day than they start, with the orders a start-day-only read loses."""
    windows = materialised_run_windows(t, sim_date, order_days)
    days = collect_days(windows)
    crossing = windows.where(utc_date("end_ts") > F.col("ord_date")).select(
        "simulation_run_id", "fleet_id", "start_ts", "end_ts",
        (F.datediff(utc_date("end_ts"), F.col("ord_date")) + F.lit(1)).alias("days_spanned"))
    orders = t.fleet_orders
    if days:
        orders = orders.where(~F.col("created_date").isin(days))
    rows = orders.select("fleet_id", "created_at")
    cols = ("simulation_run_id", "fleet_id", "start_ts", "end_ts")
    tails = in_windows(rows, crossing, window_cols=cols).groupBy("simulation_run_id", "fleet_id").agg(
        F.count(F.lit(1)).alias("tail_orders"))
    tails = tails.withColumnRenamed("simulation_run_id", "_trun").withColumnRenamed("fleet_id", "_tfleet")
    out = crossing.join(tails, (crossing["simulation_run_id"] == tails["_trun"])
                        & (crossing["fleet_id"] == tails["_tfleet"]), "left")
    return out.select("simulation_run_id", "fleet_id", "start_ts", "end_ts",
                      F.col("days_spanned").cast("int").alias("days_spanned"),
                      F.coalesce(F.col("tail_orders"), F.lit(0)).cast("bigint").alias("tail_orders"))
