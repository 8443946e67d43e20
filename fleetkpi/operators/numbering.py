"""Consecutive numbers within groups of any size."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetkpi.session import stored_table


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str], number: str = "number",
             size: str | None = None) -> DataFrame:
    """``rows`` with a column ``number`` that counts from 0 within each group, in ascending ``order``.

    ``size`` names a further column for the number of rows of the group. Group
    columns must not be NULL. NULL comes first in the order, and rows that tie
    are numbered in any order.

    A row_number window sorts a whole group in one task. Here the sorted rows
    are dealt out by ranges, so a group may fill many tasks, and each task
    starts from the number of rows that the tasks before it hold of the group.
    """
    keys = [*group, "_part"]
    dealt = stored_table(
        rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
        .withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    runs = dealt.groupBy(*keys).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    own = Window.partitionBy(*group)
    earlier = own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(*keys, (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                         *([F.sum("_rows").over(own).alias(size)] if size else []))
    return (dealt.join(starts, keys)
            .select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(number), *([size] if size else [])))
