"""Incremental monitors with Structured Streaming.

Both monitors keep running aggregates in Spark's state store and write the
whole result of every micro-batch to an output table with one row per key,
which a replayed batch replaces with identical content. With the checkpoint
folder kept, a restarted query resumes after the last committed batch, so no
input row is lost or counted twice. No watermark is set: late rows still
update their fleet-day, however late they arrive.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from fleetkpi.functions.expressions import explode_fields, utc_date
from fleetkpi.operators.windows import sim_day_filter
from fleetkpi.session import stored_table
from fleetkpi.sources.tables import SCHEMAS, DateLike, Scope


def _table_writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)
    return write


def read_table(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """The output table; empty while no batch has produced output."""
    try:
        return spark.read.schema(schema).parquet(out_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _is_file(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(at).isFile()


def _stream_reader(spark: SparkSession, table: str, path: str, max_files_per_trigger: Optional[int]):
    """A file-stream reader for a table stored as one file or as a folder, partitioned or not."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if not any(ch in path for ch in "*?[{") and _is_file(spark, path):
        # The file source treats a plain path as a folder, which fails for a
        # table stored as one file. A one-character class turns the path into
        # a glob matching exactly the same name.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- order volume per fleet-day

VOLUME_KEYS = ["fleet_id", "created_date"]
VOLUME_SCHEMA = ("fleet_id STRING, created_date DATE, order_rows BIGINT, preorders BIGINT, "
                 "completed_deliveries BIGINT, avg_delivery_time DOUBLE")


def fleet_day_volume_stream(orders_stream: DataFrame) -> DataFrame:
    """Running order volume, pre-orders, completed deliveries and mean delivery minutes per fleet-day."""
    return orders_stream.groupBy(*VOLUME_KEYS).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(F.coalesce(F.col("is_preorder"), F.lit(False))).alias("preorders"),
        F.sum(F.size(F.filter(F.coalesce("deliveries.delivery_status", F.array().cast("array<string>")),
                              lambda status: status == F.lit("completed"))).cast("bigint")).alias("_done_any"),
        F.avg(F.col("timings.actual_delivery_time") / F.lit(60)).alias("avg_delivery_time"),
    )


def run_fleet_day_volume(spark: SparkSession, source_path: str, out_path: str, checkpoint: str,
                         max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Process every file that has arrived under ``source_path`` and return the current table."""
    agg = fleet_day_volume_stream(_stream_reader(spark, "fleet_orders", source_path, max_files_per_trigger))
    agg = agg.select(*VOLUME_KEYS, "order_rows", "preorders",
                     F.coalesce(F.col("_done_any"), F.lit(0)).cast("bigint").alias("completed_deliveries"),
                     "avg_delivery_time")
    query = (agg.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_table_writer(out_path))
             .trigger(availableNow=True)
             .start())
    _run(query)
    return read_table(spark, out_path, VOLUME_SCHEMA)


# ---------------------------------------------------------------- replay windows

WINDOW_KEYS = ["simulation_run_id", "fleet_id"]
WINDOW_SCHEMA = "simulation_run_id BIGINT, fleet_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP"


def run_windows_stream(sim_stream: DataFrame, orders: DataFrame, sim_date: Optional[DateLike] = None,
                       order_days: Scope = Scope()) -> DataFrame:
    """Running first and last replayed delivery time per run and fleet, from a stream of simulator rows.

    Every micro-batch reads the deliveries again, so they are stored once as a
    flat table of id, fleet and creation time.
    """
    sims = sim_day_filter(sim_stream, sim_date).select("simulation_run_id", "delivery_id")
    deliveries = order_days.days(orders).select(
        "fleet_id", explode_fields("deliveries", {"id": "id", "created_at": "created_at"}).alias("d")
    ).select("fleet_id", F.col("d.id").alias("_did"), F.col("d.created_at").alias("_dts"))
    deliveries = stored_table(deliveries.where(F.col("_did").isNotNull()), "delivery_times")
    matched = sims.join(deliveries, sims["delivery_id"] == deliveries["_did"])
    return matched.groupBy(*WINDOW_KEYS).agg(F.min("_dts").alias("start_ts"), F.max("_dts").alias("end_ts"))


def run_live_windows(spark: SparkSession, sim_source_path: str, orders: DataFrame, out_path: str,
                     checkpoint: str, sim_date: Optional[DateLike] = None, order_days: Scope = Scope(),
                     max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Process every simulator file that has arrived and return the current windows."""
    sims = _stream_reader(spark, "sim_deliveries", sim_source_path, max_files_per_trigger)
    agg = run_windows_stream(sims, orders, sim_date, order_days)
    query = (agg.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_table_writer(out_path))
             .trigger(availableNow=True)
             .start())
    _run(query)
    current = read_table(spark, out_path, WINDOW_SCHEMA)
    return current.select(*WINDOW_KEYS, "start_ts", "end_ts", utc_date("start_ts").alias("ord_date"))
