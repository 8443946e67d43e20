"""Packing tokenised documents into sequences of fixed length with little padding."""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetkpi.llm.common import small_batches
from fleetkpi.session import stored_table

# Cuts a text where a byte-level tokenizer always does: before a word with its leading space, and in runs of
# white space before the last character. White space is that of Unicode.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Chunks whose ids a worker remembers before it starts anew.
REMEMBERED = 150_000
# How byte-level vocabularies cut text, and the characters by which they write bytes that can't be seen.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
END_ID = 1
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def vocabulary(tokenizer_path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of a byte-level tokenizer file: those of its pieces as bytes, and those of its special tokens as texts."""
    tokenizer = json.loads(Tokenizer.from_file(tokenizer_path).to_str())
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    hidden = [byte for byte in range(256) if byte not in VISIBLE]
    byte = {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(byte.__getitem__, token)): number for token, number in tokenizer["model"]["vocab"].items()
            if token not in special}, special


class ChunkEncoder:
    """Token ids of texts, with the ids of chunks seen before kept at hand.

    Most words are new to any memory of bounded size, so their merging is left
    to the faster of two equal encoders of such vocabularies.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(longest_first)})") if special else None
        self.special_ids = {text: array("I", [number]).tobytes() for text, number in special.items()}
        self.merge = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known = dict(self.special_ids)

    def chunks(self, text: str) -> list[str]:
        """The text cut into chunks; a special token is one wherever it is written, and each side of it is cut on its own."""
        if not self.special or not self.special.search(text):
            return CHUNKS.findall(text)
        return [chunk for part in self.special.split(text) for chunk in ([part] if part in self.special_ids else CHUNKS.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        out = []
        for text in texts:
            chunks = self.chunks(text)
            if len(self.known) > REMEMBERED:
                self.known = dict(self.special_ids)
            for chunk in set(chunks).difference(self.known):
                self.known[chunk] = array("I", self.merge(chunk)).tobytes()
            out.append(b"".join(map(self.known.__getitem__, chunks)))
        return out


def pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, tail: int = 512) -> DataFrame:
    """Token ids of every document and an end id, cut into pieces of at most ``length``.

    Pieces have the full length as long as the document lasts; what remains is
    cut into pieces of at most ``tail`` tokens. Short tails leave less padding,
    long ones keep more of a document together.

    Returns ``doc_id, start, length, ids, doc_tokens``: ``ids`` are the piece's
    ids as little-endian unsigned 32-bit numbers, ``start`` the number of the
    document's ids before it. A null or empty text is the end id alone. Very
    long texts are cut into as many pieces as they need. Rows that repeat an id
    are cut one by one.
    """
    ranks, special = vocabulary(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(ranks, special)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in small_batches(batches, most_bytes=2_000_000):
            out: list[list] = [[], [], [], [], []]
            coded = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coded):
                ids += end
                total = len(ids) // 4
                whole = total - total % length
                for start in [*range(0, whole, length), *range(whole, total, tail)]:
                    own = ids[4 * start:4 * (start + (length if start < whole else tail))]
                    for column, value in zip(out, (doc_id, start, len(own) // 4, own, total)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[3], pa.binary()) if i == 3 else pa.array(out[i], pa.int64()) for i in range(5)],
                ["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


Pattern = tuple[tuple[int, int], ...]


def packing_patterns(histogram: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """How many sequences to fill by which pattern, a tuple of ``(length, times)``.

    Shortest pack first: lengths are placed from the longest down, each into
    the packs that hold the least so far. It starts with as many empty packs as
    the tokens need at least, and opens more where a length fits into none.
    Packs with equal contents are counted, not listed, so the work depends on
    the number of lengths and not on that of documents.
    """
    by_space: dict[int, dict[Pattern, int]] = defaultdict(lambda: defaultdict(int))
    total = sum(size * count for size, count in histogram.items())
    if total:
        by_space[capacity][()] = -(-total // capacity)
    for size in sorted(histogram, reverse=True):
        left, space = histogram[size], capacity
        while left:
            while space >= size and not by_space.get(space):
                space -= 1
            if space < size:
                by_space[capacity][()] += -(-left // (capacity // size))
                space = capacity
            pattern, count = by_space[space].popitem()
            if count > left:
                by_space[space][pattern] += count - left
            used = min(count, left)
            left -= used
            times = pattern[-1][1] if pattern and pattern[-1][0] == size else 0
            by_space[space - size][(pattern[:-1] if times else pattern) + ((size, times + 1),)] += used
    found: dict[Pattern, int] = defaultdict(int)
    for patterns in by_space.values():
        for pattern, count in patterns.items():
            if pattern and count:
                found[pattern] += count
    return dict(found)


def slots(patterns: Mapping[Pattern, int]) -> np.ndarray:
    """Places for pieces, sorted by length and rank.

    Rows are ``(length, first rank, first sequence, times per sequence,
    offset)``: the pieces of that length from the first rank on fill these
    places, sequence by sequence, until the next row's first rank.
    """
    ranks: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, count in patterns.items():
        offset = 0
        for size, times in pattern:
            rows.append((size, ranks[size], sequence, times, offset))
            ranks[size] += count * times
            offset += size * times
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(cut: DataFrame, capacity: int = 2048, rows_per_rank_group: int = 500_000) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset`` in a sequence of ``capacity`` tokens.

    ``cut`` holds ``doc_id, start, length`` with ``1 <= length <= capacity`` and
    any other columns, which are kept. Sequences are filled without gaps from
    offset 0. Equal rows each get a place. An empty table gives an empty result.

    Only the length histogram, at most ``capacity`` rows, reaches the driver.
    The patterns go back to the tasks as a table of places, of which there are
    few per length, and pieces find theirs by their rank among equal lengths.
    Ranks are counted in salted groups, so a length that most pieces have
    spreads over many tasks.
    """
    rows = stored_table(cut.select(F.struct("*").alias("piece"), "length",
                                   F.xxhash64("doc_id", "start").alias("salt")), "pieces")
    groups = 1 + rows.count() // rows_per_rank_group
    salted = rows.withColumn("salt", F.pmod("salt", F.lit(groups)))
    counts = salted.groupBy("length", "salt").count()
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}
    places = slots(packing_patterns(histogram, capacity))

    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "salt", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "salt").orderBy("piece.doc_id", "piece.start")
    ranked = (salted.withColumn("rank", F.row_number().over(own) - 1).join(firsts, ["length", "salt"])
              .select("piece", "length", (F.col("rank") + F.col("first")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            size = batch.column("length").to_numpy().astype(np.int64)
            rank = batch.column("rank").to_numpy().astype(np.int64)
            found = places[np.searchsorted(keys, (size << 48) + rank, side="right") - 1]
            nth = rank - found[:, 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece"), pa.array(found[:, 2] + nth // found[:, 3]),
                 pa.array(found[:, 4] + size * (nth % found[:, 3]))], ["piece", "sequence_id", "offset"])

    kind = rows.schema["piece"].dataType.simpleString()
    others = [F.col("piece")[name].alias(name) for name in cut.columns if name not in ("sequence_id", "offset")]
    return (ranked.mapInArrow(place, f"piece {kind}, sequence_id long, offset long")
            .select(*others, "sequence_id", "offset"))
