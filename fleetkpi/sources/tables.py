"""The input tables, how to load them, and the scope every report filters by."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields
from typing import Iterable, Optional, Sequence, Union

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout of each table (Spark DDL). Timestamps are UTC instants;
# every column may be NULL unless a job says otherwise.
SCHEMAS = {
    "fleet_orders": (
        "order_id BIGINT, fleet_id STRING, created_date DATE, created_at TIMESTAMP, "
        "is_preorder BOOLEAN, original_scheduled_pickup_at TIMESTAMP, "
        "timings STRUCT<actual_delivery_time: BIGINT, order_delay: BIGINT, to_vendor_time: BIGINT>, "
        "deliveries ARRAY<STRUCT<id: BIGINT, is_primary: BOOLEAN, delivery_status: STRING, "
        "stacked_deliveries: BIGINT, city_id: BIGINT, created_at: TIMESTAMP, "
        "rider_near_restaurant_at: TIMESTAMP, rider_picked_up_at: TIMESTAMP, "
        "timings: STRUCT<bag_time: BIGINT, delivery_delay: BIGINT>>>"
    ),
    "delivery_outliers": (
        "delivery_id BIGINT, created_date DATE, pickup_distance_manhattan DOUBLE, "
        "dropoff_distance_manhattan DOUBLE, is_outlier_pickup_distance_manhattan BOOLEAN, "
        "is_outlier_dropoff_distance_manhattan BOOLEAN"
    ),
    "working_minutes": "fleet_id STRING, created_date DATE, created_at TIMESTAMP, working_time DOUBLE",
    "sim_experiments": "id BIGINT, name STRING, status_name STRING, tags STRING",
    "sim_runs": "id BIGINT, experiment_id BIGINT, status_name STRING",
    "sim_statistics": (
        "simulation_run_id BIGINT, created_date DATE, orders_delivered BIGINT, utr DOUBLE, "
        "avg_delivery_time DOUBLE, avg_bag_time DOUBLE, avg_time_to_pickup DOUBLE, rider_hours DOUBLE, "
        "avg_delivery_late DOUBLE, rate_stack DOUBLE, avg_distance_to_pickup DOUBLE, "
        "avg_pickup_late DOUBLE, avg_pickup_waiting DOUBLE, pct_customer_late DOUBLE, logistics_index DOUBLE"
    ),
    "sim_deliveries": "simulation_run_id BIGINT, delivery_id BIGINT, created_date DATE",
    "sim_completions": "simulation_run_id BIGINT, delivery_id BIGINT, created_date DATE, completed_at TIMESTAMP",
    "sim_run_ends": "simulation_run_id BIGINT, created_date DATE, ended_at TIMESTAMP",
}

# The KPI columns of sim_statistics, in stored order.
SIM_KPI_COLUMNS = (
    "orders_delivered", "utr", "avg_delivery_time", "avg_bag_time", "avg_time_to_pickup",
    "rider_hours", "avg_delivery_late", "rate_stack", "avg_distance_to_pickup", "avg_pickup_late",
    "avg_pickup_waiting", "pct_customer_late", "logistics_index",
)


@dataclass
class Tables:
    """Lazy DataFrames of the inputs; any may be left out when unused."""

    fleet_orders: Optional[DataFrame] = None
    delivery_outliers: Optional[DataFrame] = None
    working_minutes: Optional[DataFrame] = None
    sim_experiments: Optional[DataFrame] = None
    sim_runs: Optional[DataFrame] = None
    sim_statistics: Optional[DataFrame] = None
    sim_deliveries: Optional[DataFrame] = None
    sim_completions: Optional[DataFrame] = None
    sim_run_ends: Optional[DataFrame] = None
    # Deliveries by id (see fleetkpi.plans.delivery_index); without it they are unnested from the orders.
    delivery_index: Optional[DataFrame] = None

    @classmethod
    def load(cls, spark: SparkSession, root: str, layout: str = "{root}/{name}.parquet",
             names: Iterable[str] | None = None) -> "Tables":
        """Read the tables as Parquet from ``layout`` with their declared schemas.

        Declaring the schema spares a footer scan over every file of a large
        table; a table stored as a folder partitioned by ``created_date`` gets
        its partitions pruned by the date filters of each report.
        """
        wanted = set(names) if names is not None else set(SCHEMAS)
        frames = {
            name: spark.read.schema(SCHEMAS[name]).parquet(layout.format(root=root.rstrip("/"), name=name))
            for name in SCHEMAS if name in wanted
        }
        return cls(**frames)

    def names(self) -> list[str]:
        return [f.name for f in fields(self) if getattr(self, f.name) is not None]


DateLike = Union[dt.date, str]
TimeLike = Union[dt.datetime, str]


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def as_micros(value: TimeLike) -> int:
    """Microseconds since the epoch of a UTC instant; naive values are UTC."""
    if isinstance(value, str):
        text = value.strip().replace(" UTC", "+00:00").replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(value: TimeLike) -> Column:
    """A timestamp literal that means the same instant in any session time zone."""
    return F.timestamp_micros(F.lit(as_micros(value)))


@dataclass(frozen=True)
class Scope:
    """Which fleets, days and instants a report covers; ``None`` means no limit.

    ``d0``/``d1`` bound the ``created_date`` partition column, so they prune
    partitions. ``t0``/``t1`` bound a timestamp column, both ends included.
    """

    fleets: Optional[Sequence[str]] = None
    d0: Optional[DateLike] = None
    d1: Optional[DateLike] = None
    t0: Optional[TimeLike] = None
    t1: Optional[TimeLike] = None

    def day(self, day: DateLike) -> "Scope":
        return Scope(self.fleets, day, day, self.t0, self.t1)

    def without_window(self) -> "Scope":
        return Scope(self.fleets, self.d0, self.d1)

    def date_condition(self, col: str = "created_date") -> Column:
        cond = F.lit(True)
        if self.d0 is not None:
            cond = cond & (F.col(col) >= F.lit(as_date(self.d0)))
        if self.d1 is not None:
            cond = cond & (F.col(col) <= F.lit(as_date(self.d1)))
        return cond

    def fleet_condition(self, col: str = "fleet_id") -> Column:
        if self.fleets is None:
            return F.lit(True)
        return F.col(col).isin(list(self.fleets))

    def window_condition(self, ts: Column | str) -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        cond = F.lit(True)
        if self.t0 is not None:
            cond = cond & (ts >= ts_literal(self.t0))
        if self.t1 is not None:
            cond = cond & (ts <= ts_literal(self.t1))
        return cond

    def has_window(self) -> bool:
        return self.t0 is not None or self.t1 is not None

    def days(self, df: DataFrame, col: str = "created_date") -> DataFrame:
        """Keep rows of the scope's days only (partition pruning)."""
        if self.d0 is None and self.d1 is None:
            return df
        return df.where(self.date_condition(col))

    def apply(self, df: DataFrame, ts_col: str | None = "created_at") -> DataFrame:
        """Days, fleets and, when ``ts_col`` is given, the time window."""
        df = self.days(df)
        if self.fleets is not None:
            df = df.where(self.fleet_condition())
        if ts_col is not None and self.has_window():
            df = df.where(self.window_condition(ts_col))
        return df


ALL = Scope()
