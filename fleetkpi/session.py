"""Spark session settings and the shared folder for checkpoints and stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with
# skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Partition sizing for cluster runs over large tables, used where neither the
# caller nor the cluster sets these: many initial shuffle partitions that
# adaptive execution merges up to the advisory size, and scan splits of the
# same size, so no task holds more than a few hundred megabytes.
CLUSTER_SIZING = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(master: str | None = None, app_name: str = "fleetkpi",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the reports expect.

    Without ``shuffle_partitions`` the session gets ``CLUSTER_SIZING`` for
    every key the cluster's own configuration leaves unset; with it (small
    local runs) the given number of shuffle partitions is used as is.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not shuffle_partitions:
        configured = spark.sparkContext.getConf()
        for key, value in CLUSTER_SIZING.items():
            if key not in conf and not configured.contains(key):
                spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    The cluster names this folder. Only a local session without the setting
    gets a fresh folder of its own, which is then also registered as the
    checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir names a per-application subfolder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="fleetkpi-")
    sc.setCheckpointDir(local)
    return local


def _remove_at_end(spark: SparkSession, path: str) -> None:
    """Have the JVM remove a folder that ``stored_table`` made when the program ends, whether or not the session still runs."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(at)


def stored_table(df, label: str):
    """Write ``df`` as Parquet to a fresh folder under the shared folder and read it back.

    Unlike a checkpoint, the stored files carry their size, so the planner can
    decide from measured bytes whether the table is small enough to broadcast
    into the joins that use it; the lineage is cut either way, and the files
    outlive lost executors. They are removed when the program ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{label}/{uuid.uuid4().hex}"
    try:
        df.write.parquet(path)
    finally:
        _remove_at_end(spark, path)
    return spark.read.schema(df.schema).parquet(path)
