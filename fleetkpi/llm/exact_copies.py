"""Exact duplicates found by counting quotient filters and confirmed on whole texts."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkpi.llm.common import one_of_each, small_batches, text_bytes, text_hash
from fleetkpi.session import stored_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Fingerprints that one merging task holds, and that a filter gathers before it is sent.
REGION_ROWS = 500_000
FILTER_ROWS = 1_000_000

MARKS = "doc_id long, text_hash long, fingerprint long, text_sha256 string"
SLOTS = "region long, quotients binary, remainders binary, counts binary"


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = [text.lower() for text in text_bytes(batch)]  # of bytes: A-Z only
        prints = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64)),
             pa.array([hashlib.sha256(text).hexdigest() for text in texts])],
            ["doc_id", "text_hash", "fingerprint", "text_sha256"])


def _slots(prints: np.ndarray, region_bits: int) -> Iterator[dict]:
    """A counting quotient filter of the fingerprints, one row per region of its quotients.

    The upper half of a fingerprint is its quotient, the lower half the
    remainder. Slots are sorted by both, and equal fingerprints share a slot
    with their count.
    """
    values, counts = np.unique(prints, return_counts=True)
    regions = values >> np.uint64(64 - region_bits) if region_bits else np.zeros(len(values), np.uint64)
    starts = np.flatnonzero(np.r_[True, regions[1:] != regions[:-1]])
    for start, end in zip(starts, [*starts[1:], len(values)]):
        own = values[start:end]
        yield {"region": int(regions[start]), "quotients": (own >> np.uint64(32)).astype("<u4").tobytes(),
               "remainders": own.astype("<u4").tobytes(), "counts": counts[start:end].astype("<u4").tobytes()}


def _filters(region_bits: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            rows += batch.num_rows
            if rows >= FILTER_ROWS:
                yield pa.RecordBatch.from_pylist(list(_slots(np.concatenate(waiting), region_bits)))
                waiting, rows = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(list(_slots(np.concatenate(waiting), region_bits)))
    return build


def _merge(filters: pd.DataFrame) -> pd.DataFrame:
    """Fingerprints of one region that occur more than once in all its filters together."""
    joined = [np.frombuffer(b"".join(filters[name]), "<u4").astype(np.uint64)
              for name in ("quotients", "remainders", "counts")]
    values, slot = np.unique(joined[0] << np.uint64(32) | joined[1], return_inverse=True)
    total = np.bincount(slot, weights=joined[2])
    return pd.DataFrame({"fingerprint": values[total > 1].view(np.int64)})


def folded(text: str = "text") -> Column:
    """The text with A-Z, and no other letters, in lower case; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def exact_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are identical after lower-casing A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept``, true for exactly one row of the group,
    ``text_sha256`` of the lower-cased text, ``text_hash`` of the stored text, and
    ``keep_hash``, that of the row that stays.

    A null text is an empty text, so null and empty texts form one group. Rows
    that repeat an id count towards ``group_size`` like any other. A null id stays
    only where its whole group has null ids. Other columns of ``docs`` are not
    read. An empty table gives an empty result.

    Each task counts its fingerprints in a quotient filter; filters are merged
    region by region, so a text that makes up a third of all rows is one slot
    per filter. Only texts whose fingerprint repeats are compared in full.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_hash().alias("text_hash"))
    # Rows with the same id and text differ only in their place.
    marks = stored_table(rows.mapInArrow(_marks, MARKS).withColumn("place", F.monotonically_increasing_id()), "exact-marks")
    region_bits = max(0, math.ceil(math.log2(max(1, marks.count()) / REGION_ROWS)))
    filters = marks.select("fingerprint").mapInArrow(_filters(region_bits), SLOTS)
    repeated = filters.groupBy("region").applyInPandas(_merge, "fingerprint long")

    marked = marks.join(repeated, "fingerprint", "left_semi")
    suspects = marked.select(F.col("doc_id").alias("suspect_id"), F.col("text_hash").alias("suspect_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("suspect_id")) & (F.col("text_hash") == F.col("suspect_hash"))
    groups = (rows.join(suspects, same, "left_semi")
              .groupBy(folded().alias("folded"))
              .agg(F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1")
              .select(F.sha2(F.col("folded").cast("binary"), 256).alias("text_sha256"), "copies"))
    stays = marked.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "text_hash", "place")).alias("stays"))
    own = lambda name: F.when(F.col("copies").isNull(), F.col(name)).otherwise(F.col(f"stays.{name}"))
    return (marks.join(groups.join(stays, "text_sha256"), "text_sha256", "left")
            .select("doc_id", own("doc_id").alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
                    (F.col("place") == own("place")).alias("kept"), "text_sha256", "text_hash",
                    own("text_hash").alias("keep_hash")))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one with the largest id, of each group of equal texts."""
    shared = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_hash") == F.col("keep_hash"))
    return one_of_each(docs, exact_copies(docs).filter("not kept").withColumn("shared", shared))
