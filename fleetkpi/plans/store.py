"""Daily upkeep of a stored fleet-day KPI table.

The table is Parquet partitioned by ``created_date``. A run recomputes the
KPIs of its days and overwrites exactly those day partitions (dynamic
partition overwrite), which inserts new fleet-days, updates existing ones
and removes fleet-days no longer produced, leaving other days untouched.
Every processed day also gets one marker row with a NULL ``fleet_id``, so a
day whose KPIs vanished still has its partition replaced. Rerunning a day,
or restarting a run stopped midway, writes the same partitions again and
cannot duplicate or lose rows.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetkpi.plans.reports import FLEET_DAY_COLUMNS, fleet_day_kpis
from fleetkpi.sources.tables import Scope, Tables, as_date


def _days(d0: dt.date, d1: dt.date) -> list[dt.date]:
    return [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]


def merge_fleet_day_kpis(t: Tables, store_path: str, d0, d1) -> None:
    """Recompute the KPIs of days ``d0..d1`` and replace those days in the store."""
    spark = t.fleet_orders.sparkSession
    d0, d1 = as_date(d0), as_date(d1)
    kpis = fleet_day_kpis(t, Scope(d0=d0, d1=d1)).select(*FLEET_DAY_COLUMNS)
    markers = spark.createDataFrame([(d,) for d in _days(d0, d1)], T.StructType([
        T.StructField("created_date", T.DateType())]))
    out = kpis.unionByName(markers, allowMissingColumns=True)
    # One output partition per stored day keeps the file count at one per day.
    (out.repartition("created_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("created_date")
        .parquet(store_path))


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored KPI rows, markers removed, in the report's column order."""
    return spark.read.parquet(store_path).where(F.col("fleet_id").isNotNull()).select(*FLEET_DAY_COLUMNS)


def run_daily(t: Tables, store_path: str, batches: Iterable[Sequence]) -> DataFrame:
    """Process each ``(d0, d1)`` batch of days in turn and return the stored table."""
    for d0, d1 in batches:
        merge_fleet_day_kpis(t, store_path, d0, d1)
    return read_store(t.fleet_orders.sparkSession, store_path)


def day_batches(days: Sequence[dt.date], size: int = 7) -> list[tuple[dt.date, dt.date]]:
    """Consecutive runs of at most ``size`` days covering ``days`` (sorted)."""
    days = sorted(days)
    return [(days[i], days[min(i + size, len(days)) - 1]) for i in range(0, len(days), size)]


def write_current_orders(orders: DataFrame, path: str) -> DataFrame:
    """Store each order once, in its current version, partitioned by day, and return its key figures.

    An order's current row has the latest stored day, then the latest creation
    time, then the longest delivery time; rows that still tie are compared field
    by field, so the order of storage doesn't matter. A repeated run
    replaces the table. The stored table may itself serve as ``orders``.
    """
    columns = [c for c in orders.columns if c != "stored_rows"]
    ranked = F.struct("created_date", "created_at", F.coalesce("timings.actual_delivery_time", F.lit(-2 ** 63)).alias("time"),
                      F.struct(*columns).alias("row"))
    current = orders.groupBy("order_id").agg(F.max(ranked).alias("newest"), F.count(F.lit(1)).alias("stored_rows"))
    # A large day is written by several tasks, and small days aren't scattered over many files.
    (current.select("newest.row.*", "stored_rows").hint("rebalance", "created_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("created_date").parquet(path))
    return orders.sparkSession.read.parquet(path).select(
        "order_id", "fleet_id", "created_date", "created_at",
        F.col("timings.actual_delivery_time").alias("actual_delivery_time"), "stored_rows")
