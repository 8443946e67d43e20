"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkpi.llm.common import components, one_of_each, small_batches, text_bytes, text_hash
from fleetkpi.session import stored_table

# A posting list longer than this is split into chunks, and each pair of chunks compared in its own row.
LIST_ROWS = 20_000
# Up to this length, lists are compared many at a time.
SHORT_LIST = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text: each bit is the majority of that bit over the shingles' XXH64.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased.
    Repeated shingles count each time. A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[shingle_words - 1:] - 1 if len(words) > shingle_words else ends[-1:] - 1
    first = np.r_[0, ends][:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(first.tolist(), last.tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` of every row; a null text counts as empty."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = np.array([fingerprint(text, shingle_words) for text in text_bytes(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"),
                                              pa.array(prints.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_hash().alias("text_hash"))
    return rows.mapInArrow(of, "doc_id long, text_hash long, fingerprint long")


def indexed_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that fingerprints within ``max_bits`` agree on all bytes of at least one set.

    They share ``8 - max_bits`` bytes or more, and every choice of that many
    positions contains one of the sets. Sets have three positions where so many
    are shared: a posting list then holds one in 16 million fingerprints.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    shared = 8 - max_bits
    missing, chosen = {frozenset(own) for own in combinations(range(8), shared)}, []
    while missing:
        best = max(combinations(range(8), min(3, shared)), key=lambda own: sum(some.issuperset(own) for some in missing))
        missing = {some for some in missing if not some.issuperset(best)}
        chosen.append(best)
    return chosen


def close(some: np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints (uint64) share the guaranteed minimum of bytes by position and differ in few enough bits."""
    apart = some ^ others
    shared = (apart.view(np.uint8).reshape(*apart.shape, 8) == 0).sum(axis=-1)
    return (shared >= 8 - max_bits) & (np.bitwise_count(apart) <= max_bits)


def lists_with_links(prints: np.ndarray, lengths: np.ndarray, max_bits: int) -> np.ndarray:
    """Numbers of the posting lists, laid end to end in ``prints``, that may hold a close pair.

    Most lists are short and hold none; they are compared together, each
    fingerprint with the one so many places further on. Long lists all count.
    """
    own, found = np.repeat(np.arange(len(lengths)), lengths), lengths > SHORT_LIST
    for step in range(1, min(SHORT_LIST, lengths.max(initial=0))):
        at = np.flatnonzero(own[step:] == own[:-step])
        found[own[at][close(prints[at], prints[at + step], max_bits)]] = True
    return np.flatnonzero(found)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a posting list that are joined by close pairs.

    Each fingerprint is compared with those not reached yet. At most one link
    per fingerprint comes out.
    """
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = close(one, rest, max_bits)
            if near.any():
                links += [(int(one), int(other)) for other in rest[near]]
                reached.extend(rest[near])
                rest = rest[~near]
    return links


def close_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints within ``max_bits`` of each other.

    An inverted index lists fingerprints by their bytes at the indexed
    positions. Lists with more than ``LIST_ROWS`` entries are cut into chunks,
    and every pair of chunks becomes a list of its own, so no list outgrows a
    task.
    """
    if max_bits == 0:
        return prints.sparkSession.createDataFrame([], "a long, b long")
    byte = lambda at: F.shiftrightunsigned("fingerprint", 8 * at).bitwiseAND(255)
    keys = F.array(*[reduce(lambda key, at: key * 256 + byte(at), own, F.lit(slot)).cast("int")
                     for slot, own in enumerate(indexed_positions(max_bits))])
    entries = prints.select("fingerprint", F.explode(keys).alias("posting"))
    long_lists = stored_table(entries.groupBy("posting").count().filter(F.col("count") > LIST_ROWS)
                              .select("posting", F.ceil(F.col("count") / LIST_ROWS).alias("chunks")), "simhash-long-lists")
    chunks = F.coalesce("chunks", F.lit(1))
    chunk = F.pmod(F.xxhash64("fingerprint"), chunks)
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), chunks - 1),
                        lambda i: F.least(i, chunk) * chunks + F.greatest(i, chunk))
    lists = (entries.join(long_lists, "posting", "left")
             .select("posting", "fingerprint", F.explode(tiles).alias("tile"))
             .groupBy("posting", "tile").agg(F.collect_list("fingerprint").alias("prints"))
             .filter(F.size("prints") > 1).select("prints"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values = column.flatten().to_numpy().astype(np.int64).view(np.uint64)
            lengths = column.value_lengths().to_numpy()
            ends = np.cumsum(lengths)
            found = [pair for i in lists_with_links(values, lengths, max_bits)
                     for pair in spanning_links(values[ends[i] - lengths[i]:ends[i]], max_bits)]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return lists.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``text_hash`` of the stored text,
    ``fingerprint`` as a long, ``component_id``, the smallest id that can be
    reached over links, the row's own included, and ``root``, which tells groups
    apart where ids repeat or are null.

    Null and empty texts have fingerprint 0 and link like any other. Rows that
    repeat an id stay separate rows. Null ids never name a component unless all
    its ids are null. Other columns of ``docs`` are not read, and an empty
    table gives an empty result. Equal fingerprints are merged before any
    comparison, so large groups of copies cost no more than one document.
    """
    prints = stored_table(fingerprints(docs, shingle_words), "simhash")
    distinct = stored_table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "simhash-classes")
    roots = components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    classes = stored_table(rooted.join(smallest, "root").select("fingerprint", "component_id", "root"), "simhash-components")
    return prints.join(classes, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each near-duplicate group."""
    found = near_duplicates(docs, shingle_words, max_bits)
    smallest = F.col("doc_id").eqNullSafe(F.col("component_id"))
    # Several rows of a group can have its smallest id; one of them stays.
    tied = (found.filter(smallest).groupBy("root").agg(F.min("text_hash").alias("keep_hash"), F.count(F.lit(1)).alias("rows"))
            .filter("rows > 1").select("root", "keep_hash"))
    shared = found.filter(smallest).join(tied, "root").withColumn("shared", F.col("text_hash") == F.col("keep_hash"))
    others = found.filter(~smallest).withColumn("shared", F.lit(False))
    return one_of_each(docs, others.select("doc_id", "text_hash", "shared").union(shared.select("doc_id", "text_hash", "shared")))
