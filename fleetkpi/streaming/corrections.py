"""Fleet-day KPIs that stay right while orders arrive and get corrected.

The state store keeps the versions of each order and when they arrived. When a
later version arrives, the one that was current before is withdrawn from the
sums of its fleet-day and the new one is added to those of its own, so no order
is read again. The sums are whole numbers, so withdrawing leaves no rounding
errors behind.

Every micro-batch writes the new sums of the fleet-days that it touched to a
folder of its own, computed from those of earlier batches. A batch that runs
again after a failure replaces its folder, and readers take the latest row of
each fleet-day.
"""

from __future__ import annotations

from typing import Optional

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkpi.functions.expressions import safe_div
from fleetkpi.streaming.live import VOLUME_KEYS, _run, _stream_reader

SECONDS = ("actual_delivery_time", "order_delay", "to_vendor_time")
SUMS = ("orders", "delayed", *[name for value in SECONDS for name in (value, f"{value}_n")])
STORE = f"fleet_id STRING, {', '.join(f'{name} LONG' for name in SUMS)}, start LONG, batch LONG, created_date DATE"


def order_versions(orders_stream: DataFrame, start: int = 0) -> DataFrame:
    """A stream of orders that new rows touch, each with all versions ``seen`` and when they arrived.

    Of two versions the greater one counts: the fields stand in the order in
    which they decide, and NULL is lowest. ``start`` grows with every start of
    the query, so that a clock that was set back meanwhile does no harm.
    """
    version = F.struct("created_date", "created_at", F.col("timings.actual_delivery_time").alias("actual_delivery_time"),
                       "fleet_id", F.col("timings.order_delay").alias("order_delay"),
                       F.col("timings.to_vendor_time").alias("to_vendor_time"))
    # The same instant for all rows of a micro-batch, also when it runs again.
    arrived = F.struct(F.lit(start).alias("start"), F.current_timestamp().alias("at"))
    return (orders_stream.select("order_id", F.struct(version.alias("version"), arrived.alias("arrived")).alias("one"))
            .groupBy("order_id").agg(F.collect_set("one").alias("seen")))


def version_changes(versions: DataFrame) -> DataFrame:
    """The versions that the last arrivals withdraw (``sign`` -1) and add (1)."""
    earlier = F.filter("seen", lambda one: one["arrived"] < F.array_max("seen.arrived"))
    both = versions.select(F.array_max(F.transform(earlier, lambda one: one["version"])).alias("old"),
                           F.array_max("seen.version").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    change = lambda name, sign: F.struct(F.col(name).alias("version"), F.lit(sign).alias("sign"))
    return (both.select(F.inline(F.array(change("old", -1), change("new", 1)))).where(F.col("version").isNotNull())
            .select("version.*", "sign"))


def stored_sums(spark: SparkSession, path: str) -> DataFrame:
    """All sums that batches have written; empty before the first."""
    try:
        return spark.read.schema(STORE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORE)


def latest(sums: DataFrame) -> DataFrame:
    """The sums of each fleet-day after the last batch that touched it."""
    return sums.groupBy(*VOLUME_KEYS).agg(F.max_by(F.struct(*SUMS), "batch").alias("own")).select(*VOLUME_KEYS, "own.*")


def apply_changes(changes: DataFrame, batch_id: int, path: str, start: int = 0, delayed_seconds: int = 600) -> None:
    """Write the new sums of all fleet-days that ``changes`` touch."""
    count = lambda test: F.sum(F.when(test, F.col("sign")).otherwise(0))
    own = changes.groupBy(*VOLUME_KEYS).agg(
        F.sum("sign").alias("orders"), count(F.col("order_delay") >= delayed_seconds).alias("delayed"),
        *[total for name in SECONDS for total in (F.coalesce(F.sum(F.col(name) * F.col("sign")), F.lit(0)).alias(name),
                                                  count(F.col(name).isNotNull()).alias(f"{name}_n"))])
    own = own.persist()  # read for the days and for the sums
    days = [row[0] for row in own.select("created_date").distinct().collect()]
    before = latest(stored_sums(changes.sparkSession, path).where((F.col("batch") < batch_id) & F.col("created_date").isin(days)))
    (before.join(own, VOLUME_KEYS, "left_semi").unionByName(own).groupBy(*VOLUME_KEYS)
     .agg(*[F.sum(name).alias(name) for name in SUMS], F.lit(start).cast("long").alias("start"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("created_date").parquet(f"{path}/batch={batch_id}"))
    own.unpersist()


def corrected_kpis(spark: SparkSession, path: str) -> DataFrame:
    """KPIs of each fleet-day over the current versions of its orders, in minutes and percent."""
    sums = latest(stored_sums(spark, path)).where(F.col("orders") > 0)

    def minutes(name: str) -> Column:
        return safe_div(F.col(name), F.col(f"{name}_n") * F.lit(60))

    return sums.select(
        *VOLUME_KEYS, "orders", minutes("actual_delivery_time").alias("avg_delivery_time"),
        minutes("order_delay").alias("avg_del_late"), minutes("to_vendor_time").alias("avg_time_to_pickup"),
        (F.col("delayed") / F.col("orders") * F.lit(100)).alias("order_delayed"))


def run_corrected_kpis(spark: SparkSession, source_path: str, path: str, checkpoint: str,
                       max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Process every file of order versions that has arrived under ``source_path`` and return the current KPIs."""
    start = (stored_sums(spark, path).agg(F.max("start")).first()[0] or 0) + 1
    versions = order_versions(_stream_reader(spark, "fleet_orders", source_path, max_files_per_trigger), start)
    _run(versions.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, batch_id: apply_changes(version_changes(batch), batch_id, path, start))
         .trigger(availableNow=True).start())
    return corrected_kpis(spark, path)
