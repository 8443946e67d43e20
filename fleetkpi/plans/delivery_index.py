"""A stored index of deliveries by id, for reports that look up what simulations replayed.

Simulator tables name deliveries by id only, while orders hold them in nested
arrays, so each such report unnests and shuffles all orders. The index does
that once: it is a table bucketed by delivery id that grows by a day at a time.
A report that joins it shuffles the simulator rows alone.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkpi.operators.windows import DELIVERY_COLUMNS, replayable_deliveries
from fleetkpi.sources.tables import DateLike, as_date

BUCKETS = 1024


def open_index(spark: SparkSession, name: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """The index stored under ``path``, known to the catalog as ``name``; it is created if there is none.

    An index keeps the number of buckets that it was created with.
    """
    columns = ", ".join(f"{column} {kind}" for column, kind in DELIVERY_COLUMNS.items())
    place = path.replace("'", "\\'")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (created_date) "
              f"CLUSTERED BY (delivery_id) SORTED BY (delivery_id) INTO {buckets} BUCKETS LOCATION '{place}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def extend_index(orders: DataFrame, name: str, days: Iterable[DateLike]) -> DataFrame:
    """Index the deliveries of ``days``, replacing what the index held of these days, and return it.

    Other days stay as they are, so a day can be indexed again after corrections
    or a failure.
    """
    spark, days = orders.sparkSession, [as_date(day) for day in days]
    buckets = int(next(row.data_type for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect() if row.col_name == "Num Buckets"))
    rows = replayable_deliveries(orders.where(F.col("created_date").isin(days)))
    # One task per bucket writes one file for each day.
    (rows.repartition(buckets, "delivery_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(name))
    return spark.table(name)
