"""Helpers shared by the corpus operators: text batches, row identity and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkpi.session import stored_table


def text_bytes(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [value or b"" for value in batch.column(name).cast(pa.binary()).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of the incoming batches that hold about ``most_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * most_bytes // max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_hash(text: str = "text") -> Column:
    """Hash of a text as stored; with ``doc_id`` it tells rows apart where an id repeats."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text hash are listed in ``dropped(doc_id, text_hash)``.

    Columns of ``docs`` stay as they are, whatever their names. A null id
    matches a null id.
    """
    gone = dropped.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), text_hash().alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("gone_id")) & (F.col("own_hash") == F.col("gone_hash"))
    return rows.join(gone, same, "left_anti").select("row.*")


def one_of_each(docs: DataFrame, spare: DataFrame) -> DataFrame:
    """``docs`` without the rows that others stand for, as listed in ``spare(doc_id, text_hash, shared)``.

    Where ``shared`` is true, the row that stays has the same id and text as
    the spare one, so exactly one whole row of these is kept.
    """
    spare = stored_table(spare.select("doc_id", "text_hash", "shared"), "spare-rows")
    rest = without_rows(docs, spare.filter("not shared"))
    shared = spare.filter("shared").select("doc_id", "text_hash").distinct()
    if shared.isEmpty():
        return rest
    keys = shared.select(F.col("doc_id").alias("shared_id"), F.col("text_hash").alias("shared_hash"))
    rows = rest.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), text_hash().alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("shared_id")) & (F.col("own_hash") == F.col("shared_hash"))
    single = rows.join(keys, same, "left_semi").groupBy("own_id", "own_hash").agg(F.first("row").alias("row"))
    return without_rows(rest, shared).union(single.select("row.*"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph, as ``(node, root)`` for every linked node.

    ``links(a, b)`` holds pairs of longs. ``root`` is the smallest node of the
    component; a root itself has no row. Alternates the large-star and
    small-star steps: each rewires nodes to the smallest neighbour known, so
    the number of passes grows with the logarithm of the longest chain. Every
    pass is stored in the shared folder, which cuts the lineage.
    """
    a, b = F.col("a"), F.col("b")
    stars = stored_table(links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                         "links")
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or not state[0]:
            return stars.select(a.alias("node"), b.alias("root"))
        seen = state
        both = stars.unionByName(stars.select(b.alias("a"), a.alias("b")))
        nearest = both.groupBy("a").agg(F.least(a, F.min("b")).alias("low"))
        large = both.join(nearest, "a").filter(b > a).select(b.alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        stars = stored_table(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
