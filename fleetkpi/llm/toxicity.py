"""Toxicity scores from subword embeddings trained together with a softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkpi.llm.common import small_batches, text_bytes

BUCKETS = 1 << 17
SIZES = (3, 4, 5, 6)
SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def subwords(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of a text and the word each belongs to.

    ``text`` starts and ends with a space; the spaces around a word are part of
    its n-grams, so a word's start and end differ from its middle.
    """
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    spaces = np.flatnonzero(codes == 32)
    word = np.zeros(len(codes), np.int64)
    word[spaces[:-1]] = 1
    word = np.cumsum(word) - 1
    room = np.repeat(spaces[1:], np.diff(spaces)) - np.arange(spaces[-1]) + 1  # bytes up to the space after the word
    value, grams, owners = codes, [], []
    for size in range(2, SIZES[-1] + 1):
        value = value[:-1] * np.uint32(0x01000193) + codes[size - 1:]
        if size in SIZES:
            fits = np.flatnonzero(room[:len(value)] >= size)
            mixed = value[fits] * np.uint32(0x9E3779B1)
            grams.append((mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1))
            owners.append(word[fits])
    return np.concatenate(grams), np.concatenate(owners)


def padded(text: bytes) -> bytes:
    """Lower-cased (A-Z) text between two spaces, white space as spaces."""
    return b" " + text.lower().translate(SPACES) + b" "


class ToxicityModel:
    """Subword vectors averaged over a word, a linear softmax on top, and the document's most toxic word.

    With both layers linear, the difference of the two softmax inputs is a mean
    of one number per subword, which is what scoring looks up.
    """

    def __init__(self, vectors: np.ndarray, layer: np.ndarray, bias: float):
        self.vectors, self.layer, self.bias = vectors, layer, bias
        self.weight = (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32)

    def word_scores(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Softmax input for the toxic class of each word that has subwords, and the words' numbers."""
        grams, owners = subwords(text)
        total = np.bincount(owners, weights=self.weight[grams])
        count = np.bincount(owners)
        words = np.flatnonzero(count)
        return total[words] / count[words] + self.bias, words

    def document_scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of being toxic for each text; one without words has that of a harmless word."""
        ready = [padded(text) for text in texts]
        scores, words = self.word_scores(b"".join(ready))
        ends = np.cumsum([text.count(b" ") for text in ready])
        out = np.full(len(texts), -np.inf)
        np.maximum.at(out, np.searchsorted(ends, words, side="right"), scores)
        out = np.where(np.isfinite(out), out, self.bias)
        return 1 / (1 + np.exp(-np.clip(out, -40, 40)))

    @classmethod
    def fit(cls, texts: list[bytes], toxic: np.ndarray, width: int = 8, visits: int = 12_000, group: int = 32,
            rate: float = 0.1, seed: int = 0):
        """Train vectors and softmax together from document labels.

        A document counts as toxic if any of its words is, so its probability
        is one minus the product of its words' harmless probabilities. The
        gradient then reaches the words in proportion to their own part. Every
        document is visited three times, and more often if there are few.
        """
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
        layer, bias = np.c_[-np.ones(width), np.ones(width)].astype(np.float32), -5.0
        vector_size = np.full(BUCKETS, 1e-8, np.float32)
        layer_size = 1e-8
        for _ in range(max(3, -(-visits // max(1, len(texts))))):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), group):
                batch = order[start:start + group]
                own = [sorted(set(padded(texts[i]).split())) for i in batch]
                words = [word for some in own for word in some]
                if not words:
                    continue
                doc = np.repeat(np.arange(len(batch)), [len(some) for some in own])
                grams, owners = subwords(b" " + b" ".join(words) + b" ")
                count = np.maximum(1, np.bincount(owners, minlength=len(words)))
                side = layer[:, 1] - layer[:, 0]
                worth = vectors[grams] @ side
                logit = np.bincount(owners, weights=worth, minlength=len(words)) / count + bias
                chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
                harmless = np.exp(np.bincount(doc, weights=np.log1p(-np.minimum(chance, 1 - 1e-7)),
                                              minlength=len(batch)))
                any_toxic = np.maximum(1 - harmless, 1e-7)
                # d loss / d logit: p for harmless documents, -p (1 - P) / P for toxic ones
                factor = np.where(toxic[batch] == 1, -harmless / any_toxic, 1.0)
                slope = (chance * factor[doc]).astype(np.float32)
                by_gram = (slope / count)[owners].astype(np.float32)
                touched, at = np.unique(grams, return_inverse=True)
                summed = np.bincount(at, weights=by_gram).astype(np.float32)
                pooled = vectors[touched].T @ summed
                vector_size[touched] += (summed ** 2) * float(side @ side) / width
                vectors[touched] -= rate * summed[:, None] * side / np.sqrt(vector_size[touched])[:, None]
                layer_size += float(pooled @ pooled) / width
                change = rate * pooled / np.sqrt(layer_size)
                layer[:, 1] -= change
                layer[:, 0] += change
        return cls(vectors, layer, bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 1500, most_harmless: int = 3000) -> ToxicityModel:
    """Fit on labelled documents: at most so many of each label, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``toxic`` (1 or 0); rows with a null in
    either, and those of documents that aren't in ``docs``, don't count. Without toxic examples every score stays near 0.
    """
    known = labels.select(F.col("doc_id").alias("known_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    known = known.join(docs.select(F.col("doc_id").alias("known_id")), "known_id", "left_semi")
    some = lambda label, most: known.filter(F.col("toxic") == label).orderBy(F.xxhash64("known_id")).limit(most)
    chosen = some(1, most_toxic).unionByName(some(0, most_harmless))
    rows = (docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("known_id"))
            .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "toxic"]))
    return ToxicityModel.fit([(text or "").encode() for text in rows["text"]], rows["toxic"].to_numpy())


def toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on) for every document.

    Whole texts are scored, however long. Null and empty texts score as low as
    a harmless word. Repeated rows get equal scores, other columns are not
    read, and an empty table gives an empty result.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most_bytes=1_000_000):
            scores = model.document_scores(text_bytes(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id long, score double, predicted int"))
