"""Document quality by ordinal regression on graded ratings."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkpi.llm.common import small_batches, text_bytes, text_hash, without_rows

BUCKETS = 4096
FIRST_WORD = 2600  # words are hashed into the buckets from here on
# Bytes by the part they play: letters by case, digits, white space, and each mark for itself.
SHAPE = np.arange(256, dtype=np.uint32)
SHAPE[ord("a"):ord("z") + 1] = SHAPE[128:] = ord("a")
SHAPE[ord("A"):ord("Z") + 1] = ord("A")
SHAPE[ord("0"):ord("9") + 1] = ord("0")
SHAPE[9:14] = ord(" ")


def features(text: bytes) -> np.ndarray:
    """Hashed features of a text: its words, shapes of its characters, repetition of its words, and its length.

    Square roots of shares, so that long and short texts compare.
    """
    out = np.zeros(BUCKETS, np.float32)
    shape = SHAPE[np.frombuffer(text, np.uint8)]
    if len(shape) >= 4:
        grams = shape[:-3] + shape[1:-2] * np.uint32(0x9E3779B1)
        grams = (grams + shape[2:-1] * np.uint32(0x85EBCA77) + shape[3:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
        out[:2048] = np.sqrt(np.bincount(grams, minlength=2048) / len(grams))
    words = text.split()
    if words:
        again = sum(map(bytes.__eq__, words, words[1:])) / len(words)
        counts = Counter(words)
        fresh = len(counts) / len(words)
        hashed = np.fromiter(map(zlib.crc32, map(bytes.lower, counts)), np.int64, len(counts)) % (BUCKETS - FIRST_WORD)
        share = np.bincount(hashed, np.fromiter(counts.values(), float, len(counts)), BUCKETS - FIRST_WORD) / len(words)
        out[FIRST_WORD:] = np.sqrt(share)
        size = min(24, int(np.log2(len(words)) * 1.5))
        out[2048] = np.sqrt(again)
        # New words get rarer with length, so their share is read against texts of the same size.
        out[2100 + 20 * size + int(19 * fresh)] = 1
        out[2060 + size] = 1
    else:
        out[2049] = 1
    return out


class OrdinalModel:
    """Cumulative-link regression: one weight vector for all grades and ordered thresholds between them.

    P(grade > k) = sigmoid(w . x - threshold[k]). A model without grades knows
    nothing about any text.
    """

    def __init__(self, grades: list[int], weights: np.ndarray, thresholds: np.ndarray):
        self.grades, self.weights, self.thresholds = grades, weights, thresholds

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, passes: int = 200, rate: float = 0.05, decay: float = 1e-5):
        """Maximum likelihood by Adam over all rows; thresholds keep their order through positive steps."""
        grades = sorted(set(y.tolist()))
        if len(grades) < 2:
            return cls(grades, np.zeros(x.shape[1]), np.zeros(0))
        at = np.searchsorted(grades, y)
        above = np.array([(at > k).mean() for k in range(len(grades) - 1)])
        start = -np.log(above / (1 - above))
        params = np.r_[np.zeros(x.shape[1]), start[0], np.log(np.maximum(np.diff(start), 1e-3))]
        n, first, second = x.shape[1], np.zeros(len(params)), np.zeros(len(params))
        rows, x = np.arange(len(y)), x.astype(np.float32, copy=False)
        for step in range(1, passes + 1):
            cuts = params[n] + np.r_[0, np.cumsum(np.exp(params[n + 1:]))]
            passed = 1 / (1 + np.exp(np.clip(cuts[None, :] - (x @ params[:n].astype(np.float32)).astype(float)[:, None], -40, 40)))
            upper = np.c_[np.ones(len(y)), passed]  # P(grade >= k)
            lower = np.c_[passed, np.zeros(len(y))]  # P(grade > k)
            chance = np.maximum(upper[rows, at] - lower[rows, at], 1e-12)
            slope = np.zeros((len(y), len(grades) + 1))  # of the loss by (w . x - cut), for the two cuts around a grade
            slope[rows, at] -= upper[rows, at] * (1 - upper[rows, at]) / chance
            slope[rows, at + 1] += lower[rows, at] * (1 - lower[rows, at]) / chance
            slope = slope[:, 1:-1]
            by_cut = -slope.mean(axis=0)
            tails = np.cumsum(by_cut[::-1])[::-1]
            gradient = np.r_[slope.sum(axis=1).astype(np.float32) @ x / len(y) + decay * params[:n],
                             tails[0], tails[1:] * np.exp(params[n + 1:])]
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient ** 2
            params -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        return cls(grades, params[:n], params[n] + np.r_[0, np.cumsum(np.exp(params[n + 1:]))])

    def above(self, x: np.ndarray) -> np.ndarray:
        """P(grade > k) for each row and each grade but the last."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - (x @ self.weights)[:, None], -40, 40)))


def fit_quality(docs: DataFrame, ratings: DataFrame, most_rows: int = 4000) -> OrdinalModel:
    """Fit the model on at most ``most_rows`` rated documents, chosen by a hash of their ids.

    ``ratings`` holds ``doc_id`` and an integer ``grade``; rows with a null in
    either, and those of documents that aren't in ``docs``, don't count. Features
    are made where the documents are read, and only they reach the driver.
    """
    present = docs.select(F.col("doc_id").alias("rated_id"))
    chosen = (ratings.select(F.col("doc_id").alias("rated_id"), F.col("grade").cast("int").alias("grade"))
              .dropna().join(present, "rated_id", "left_semi").orderBy(F.xxhash64("rated_id"), "grade").limit(most_rows))
    rated = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("rated_id")).select("text", "grade")

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = [features(text).astype(np.float16).tobytes() for text in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()), batch.column("grade")], ["x", "grade"])

    table = rated.mapInArrow(make, "x binary, grade int").toPandas().sort_values(["x", "grade"])
    x = np.frombuffer(b"".join(table["x"]), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return OrdinalModel.fit(x, table["grade"].to_numpy())


def graded(docs: DataFrame, model: OrdinalModel, least_grade: int = 1, least_chance: float = 0.5) -> DataFrame:
    """Expected grade and acceptance of every document.

    Returns one row per input row: ``doc_id``, ``text_hash`` of the stored text,
    ``expected_grade``, ``chance``, the probability of ``least_grade`` or more,
    and ``accepted``, whether that reaches ``least_chance``.

    A model without grades accepts every document, and its grades and chances
    are null. Null and empty texts are rated by the feature for having no words. Whole
    texts count, however long. Repeated rows get equal results, other columns
    are not read, and an empty table gives an empty result.
    """
    steps = np.diff(model.grades)
    at = [k for k, grade in enumerate(model.grades[1:]) if grade >= least_grade]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most_bytes=2_000_000):
            above = model.above(np.array([features(text) for text in text_bytes(batch)]))
            if not model.grades:
                unknown = pa.nulls(len(above), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_hash"), unknown, unknown, pa.array([True] * len(above))],
                    ["doc_id", "text_hash", "expected_grade", "chance", "accepted"])
                continue
            expected = model.grades[0] + above @ steps
            if model.grades[0] >= least_grade:
                chance = np.ones(len(above))
            else:
                chance = above[:, at[0]] if at else np.zeros(len(above))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(expected), pa.array(chance),
                 pa.array(chance >= least_chance)],
                ["doc_id", "text_hash", "expected_grade", "chance", "accepted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_hash().alias("text_hash"))
    return rows.mapInArrow(rate, "doc_id long, text_hash long, expected_grade double, chance double, accepted boolean")


def accepted(docs: DataFrame, model: OrdinalModel, least_grade: int = 1, least_chance: float = 0.5) -> DataFrame:
    """``docs`` without the documents that the model rejects."""
    return without_rows(docs, graded(docs, model, least_grade, least_chance).filter("not accepted"))
