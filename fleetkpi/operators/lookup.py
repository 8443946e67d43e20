"""Left joins to a lookup table in which single keys may have very many rows."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Mapping, Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkpi.session import stored_table

# Rows of one key that one task should handle.
HOT_ROWS = 500_000
# A lookup table of no more bytes than this fits into a task, whatever its keys.
TASK_BYTES = 256 << 20
# Keys that are looked at, and those that the search for them keeps count of.
HEAVIEST, TRACKED = 10_000, 100_000


def hot_keys(lookup: DataFrame, columns: list[str]) -> Optional[DataFrame]:
    """Keys with more than ``HOT_ROWS`` rows and the number of parts to split each into; None if there are none.

    A sketch of frequent values finds the candidates for the first column in one
    pass without a shuffle, and only their rows are counted exactly. It misses no
    value that has one in some 30,000 of all rows.
    """
    if int(str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= TASK_BYTES:
        return None
    first = columns[0]
    top = lookup.where(F.col(first).isNotNull()).select(F.expr(f"approx_top_k({first}, {HEAVIEST}, {TRACKED})").alias("top")).first()
    heavy = [item["item"] for item in top["top"] or [] if item["count"] > HOT_ROWS]
    if not heavy:
        return None
    counts = lookup.where(F.col(first).isin(heavy)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return stored_table(counts.where(F.col("_n") > HOT_ROWS)
                        .select(*columns, F.ceil(F.col("_n") / HOT_ROWS).alias("_parts")), "hot_keys")


def left_lookup(rows: DataFrame, lookup: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Left join of ``rows`` to ``lookup`` where all columns ``on`` (of the rows -> of the lookup) are equal.

    Adaptive execution splits a key with many ``rows``, but in a left join it
    can't split the rows of the lookup. Those of a hot key are dealt out over
    several parts, and the few rows that look for them are copied to each part.
    """
    equal = lambda left, right: reduce(and_, [F.col(a) == F.col(b) for a, b in zip(left, right)])
    hot = hot_keys(lookup, list(on.values()))
    if hot is None:
        return rows.join(lookup, equal(on, on.values()), "left")
    names = [f"_hot_{i}" for i in range(len(on))]
    parts = hot.toDF(*names, "_parts")
    copied = rows.join(parts, equal(on, names), "left").drop(*names).withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1)))
    dealt = (lookup.withColumn("_at", F.monotonically_increasing_id())
             .join(parts.withColumnRenamed("_parts", "_own_parts"), equal(on.values(), names), "left").drop(*names)
             .withColumn("_own_part", F.pmod("_at", F.coalesce("_own_parts", F.lit(1)))))
    joined = copied.join(dealt, equal([*on, "_part"], [*on.values(), "_own_part"]), "left")
    # A hot key has a match in some part, so a copy without one says nothing.
    found = F.col("_parts").isNull() | F.col("_at").isNotNull()
    return joined.where(found).select(*rows.columns, *lookup.columns)
