"""Log-probabilities of texts under a smoothed n-gram model of the whole corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkpi.llm.common import small_batches, text_bytes
from fleetkpi.session import stored_table

# Tokens of the documents that are counted and scored together, and n-grams that one counting task holds.
BLOCK_TOKENS = 1_000_000
SHARD_KEYS = 4_000_000
# The end of a text is a token that no word can equal, as it is white space.
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))

# Bytes of a key and form of a count that travel for each n-gram size. The part of a pair's key that its shard doesn't
# tell may be short: it is one of a few million there. Counts of pairs may be rounded to seven digits.
KEY_BYTES, COUNT_FORM = {1: 8, 2: 6}, {1: "<u8", 2: "<f4"}

BLOCKS = ("block long, doc_ids array<long>, training array<boolean>, lengths array<int>, vocabulary binary, "
          "tokens binary")
REQUESTS = "size int, shard long, block long, keys binary, counts binary"
ANSWERS = "size int, shard long, block long, counts binary, total long, types long, once long, twice long"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks, their words as numbers into the block's sorted vocabulary of hashes."""
    task = TaskContext.get()
    number = task.partitionId() << 32 if task else 0
    ids, training, hashes = [], [], []

    def block() -> pa.RecordBatch:
        vocabulary, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        return pa.RecordBatch.from_pylist([{
            "block": number, "doc_ids": ids, "training": training, "lengths": [len(own) for own in hashes],
            "vocabulary": vocabulary.tobytes(), "tokens": tokens.astype("<u4").tobytes()}],
            schema=pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                              ("training", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())),
                              ("vocabulary", pa.binary()), ("tokens", pa.binary())]))

    held = 0
    for batch in small_batches(batches):
        for doc_id, train, text in zip(batch.column("doc_id").to_pylist(), batch.column("training").to_pylist(),
                                       text_bytes(batch)):
            words = text.lower().split()
            own = np.full(len(words) + 1, END)
            own[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            if held and held + len(own) > BLOCK_TOKENS:
                yield block()
                number, held, ids, training, hashes = number + 1, 0, [], [], []
            ids.append(doc_id)
            training.append(bool(train))
            hashes.append(own)
            held += len(own)
    if held:
        yield block()


class Block:
    """The n-grams of a block: single tokens, and pairs of a token with the one before it.

    Texts begin in the state that follows an end token.
    """

    def __init__(self, row):
        self.lengths = np.asarray(row["lengths"], np.int64)
        self.vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        self.tokens = np.frombuffer(row["tokens"], "<u4").astype(np.int64)
        self.training = np.repeat(np.asarray(row["training"], bool), self.lengths)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.before = np.roll(self.tokens, 1)
        self.before[self.firsts] = np.searchsorted(self.vocabulary, END)
        one, two = self.vocabulary[self.before], self.vocabulary[self.tokens]
        mixed = (one * np.uint64(0x9E3779B97F4A7C15) ^ (two >> np.uint64(29))) + two * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.pairs, self.pair = np.unique(mixed ^ (mixed >> np.uint64(32)), return_inverse=True)

    def requests(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """N-gram size, sorted keys, and how often each occurs in the block's training documents."""
        for size, keys, at in ((1, self.vocabulary, self.tokens), (2, self.pairs, self.pair)):
            yield size, keys, np.bincount(at[self.training], minlength=len(keys)).astype("<u4")


def _requests(shard_bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (one for i in range(batch.num_rows) for one in batch.slice(i, 1).to_pylist()):
                out = []
                for size, keys, counts in Block(row).requests():
                    bounds = np.searchsorted(keys, np.arange(1, 1 << shard_bits, dtype=np.uint64)
                                             << np.uint64(64 - shard_bits)) if shard_bits else np.zeros(0, np.int64)
                    for shard, (some, own) in enumerate(zip(np.split(keys, bounds), np.split(counts, bounds))):
                        if len(some):
                            short = some.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES[size]]
                            out.append({"size": size, "shard": shard, "block": row["block"], "keys": short.tobytes(),
                                        "counts": own.tobytes()})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("size", pa.int32()), ("shard", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()),
                    ("counts", pa.binary())]))
    return ask


def _count(asked: pd.DataFrame) -> pd.DataFrame:
    """Add up one shard's n-grams over all blocks and answer each block with the corpus counts of its own."""
    size = int(asked["size"].iloc[0])
    short = np.frombuffer(b"".join(asked["keys"]), np.uint8).reshape(-1, KEY_BYTES[size])
    keys = np.zeros((len(short), 8), np.uint8)
    keys[:, :KEY_BYTES[size]] = short
    _, at = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
    totals = np.bincount(at, weights=np.frombuffer(b"".join(asked["counts"]), "<u4")).astype(np.int64)
    ends = np.cumsum([len(own) // KEY_BYTES[size] for own in asked["keys"]])[:-1]
    out = asked[["size", "shard", "block"]].copy()
    out["counts"] = [own.astype(COUNT_FORM[size]).tobytes() for own in np.split(totals[at], ends)]
    for name, value in (("total", totals.sum()), ("types", (totals > 0).sum()), ("once", (totals == 1).sum()),
                        ("twice", (totals == 2).sum())):
        out[name] = [int(value), *[0] * (len(out) - 1)]
    return out


def language_scores(docs: DataFrame, training: Column, belief: float = 500.0) -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``training`` holds.

    Tokens are words between ASCII white space, A-Z lower-cased, and one end
    token. Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens
    that occur in training texts), ``train_tokens``, ``base_score``, the sum of
    ``log10((c + 0.5) / (N + 0.5 (V + 1)))`` over the tokens' counts, and
    ``score``, that of the model.

    The model is an automaton whose states are the tokens last read. A pair
    seen in training is an arc of weight ``(c(ab) + belief p(b)) / (c(a) +
    belief)``. From any other token a failure arc of weight ``belief / (c(a) +
    belief)`` leads to the root, whose arcs have the discounted frequencies
    ``p(b)``; what the discount frees is the chance of an unknown word. The
    state after a token is known from that token alone, so a block's texts are
    followed as arrays.

    Counts cover all training texts and grow with them, so the model is never
    in one place: each block of documents asks for the n-grams it contains, and
    each shard of n-grams answers all blocks. Null and empty texts are the end
    token alone; a null ``training`` is false. Repeated rows are counted and
    scored each. Other columns are not read, and an empty table gives an empty
    result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(training, F.lit(False)).alias("training"))
    blocks = stored_table(rows.mapInArrow(_blocks, BLOCKS), "lm-blocks")
    tokens = blocks.agg(F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)"))).first()[0] or 0
    shard_bits = max(0, math.ceil(math.log2(max(1, tokens) / SHARD_KEYS)))
    answers = stored_table(blocks.mapInArrow(_requests(shard_bits), REQUESTS)
                           .groupBy("size", "shard").applyInPandas(_count, ANSWERS), "lm-counts")
    totals = answers.filter("size = 1").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                              for c in ("total", "types", "once", "twice")]).first()
    total, types = totals["total"], totals["types"]
    discount = min(0.95, max(0.05, totals["once"] / max(1, totals["once"] + 2 * totals["twice"])))

    def score(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        out = []
        counts = counts.sort_values(["size", "shard"])
        known = [np.frombuffer(b"".join(counts["counts"][counts["size"] == size]), COUNT_FORM[size]).astype(float)
                 for size in (1, 2)]
        for row in block.to_dict("records"):
            own = Block(row)
            count = known[0][own.tokens]
            after = known[0][own.before]
            root = np.where(count > 0, count - discount, discount * types if types else 1) / max(1, total)
            arc = (known[1][own.pair] + belief * root) / (after + belief)
            base = (count + 0.5) / (total + 0.5 * (types + 1))
            add = lambda values: np.add.reduceat(values, own.firsts)
            out.append(pd.DataFrame({
                "doc_id": pd.array(row["doc_ids"], "Int64"), "training": row["training"], "n_tokens": own.lengths,
                "n_known": add((count > 0).astype(np.int64)), "train_tokens": total,
                "base_score": add(np.log10(base)), "score": add(np.log10(arc))}))
        return pd.concat(out)

    return blocks.groupBy("block").cogroup(answers.select("size", "shard", "block", "counts").groupBy("block")).applyInPandas(
        score, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double")
