"""Draws the documents that look most like a target collection: importance resampling over hashed word features."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkpi.llm.common import small_batches, text_bytes
from fleetkpi.operators.numbering import numbered
from fleetkpi.session import stored_table

BUCKETS = 10_000
# Words are runs of ASCII letters and digits and of any other characters beyond ASCII.
WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
PIVOTS = 16


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of each word and of each pair of neighbours, A-Z lower-cased."""
    words = text.lower().translate(WORDS).split()
    single = list(map(crc32, words))
    # A checksum goes on from that of the first word.
    pairs = map(crc32, [b" " + word for word in words[1:]], single)
    return len(words), np.array([*single, *pairs], np.int64) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            for text in text_bytes(batch):
                seen += np.bincount(feature_buckets(text)[1], minlength=BUCKETS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "seen"])

    out = np.zeros(BUCKETS, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, seen long").groupBy("bucket").agg(F.sum("seen")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the raw texts."""
    raw_all, target_all = float(raw.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * raw_all / ((s + 1.0) * target_all)))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def _key(score: Column, doc_id: Column, place: Column) -> Column:
    """What rows are ranked by: the highest score, then the smallest id. The place in the table makes keys unique."""
    return F.struct(*[value.cast("long").alias(name) for name, value in (("below", -score), ("doc_id", doc_id), ("place", place))])


def among_best(rows: DataFrame, k: int) -> Column:
    """Condition that holds for the ``k`` best of ``rows(score, doc_id, place)``, found without a sort.

    Each pass draws a few random rows as pivots and counts, for each, the rows
    before it and those equal to it. The rank ``k`` then lies at a pivot or
    between two of them, and the next pass looks only there.
    """
    key, rest, before, turn = _key(F.col("score"), F.col("doc_id"), F.col("place")), rows, 0, 0
    while k > 0:
        drawn = rest.select("score", "doc_id", "place").orderBy(F.xxhash64("place", F.lit(turn)), "place").limit(PIVOTS).collect()
        if not drawn:  # there are no more than k rows
            return F.lit(True)
        pivots = [_key(F.lit(row.score), F.lit(row.doc_id), F.lit(row.place)) for row in drawn]
        counts = rest.agg(*[F.count_if(test) for pivot in pivots for test in (key < pivot, key == pivot)]).first()
        reached = [(before + less, before + less + equal, pivot) for less, equal, pivot in zip(counts[::2], counts[1::2], pivots)]
        for less, up_to, pivot in reached:
            if less < k <= up_to:
                return key <= pivot
        for less, up_to, pivot in reached:
            rest, before = (rest.where(key > pivot), max(before, up_to)) if up_to < k else (rest.where(key < pivot), before)
        turn += 1
    return F.lit(False)


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Documents drawn in proportion to how much likelier their words are in the texts of ``target``.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight``, the mean
    log ratio of its features in thousandths, ``score``, the weight with random
    noise that makes the highest scores a draw by weight without replacement, and
    ``rank`` among the drawn, null for others. ``percent`` of the documents with
    at least ``least_words`` words are drawn.

    A null text has no words, like an empty one, and weight 0. Rows that repeat
    an id share its noise. A null id counts as an empty one and goes first among
    equals. Without texts in ``target`` all its buckets count as equally
    frequent. Other columns are not read, and an empty table gives an empty
    result.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [(words, len(own), int(gains[own].sum()) // max(1, len(own)))
                     for words, own in map(feature_buckets, text_bytes(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(own, pa.int64()) for own in zip(*found)]],
                                             ["doc_id", "words", "n_features", "weight"])

    said = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(said.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    weighed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .mapInArrow(weigh, "doc_id long, words long, n_features long, weight long"))
    scored = stored_table(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
                          .withColumn("place", F.monotonically_increasing_id()), "importance-scores")
    enough = F.col("words") >= least_words
    candidates = scored.where(enough)
    drawn = enough & among_best(candidates, candidates.count() * percent // 100)
    ranked = numbered(scored.where(drawn).withColumn("below", -F.col("score")), [], ["below", "doc_id", "place"], "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, (F.col("rank") + 1).alias("rank")).union(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
