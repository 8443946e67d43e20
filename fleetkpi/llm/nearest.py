"""Nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetkpi.session import stored_table

BITS, PARTS = 64, 8
# Rows of an index block and queries of a query block; one task compares one pair of blocks at a time.
INDEX_ROWS, QUERY_ROWS = 32_768, 1_024
# Bits by which the codes of two vectors may differ beyond what their angle suggests.
SPARE_BITS = 4
# Bits in which two bytes differ, by their exclusive or.
BYTE_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8))


def learn_rotation(sample: np.ndarray, passes: int = 30, seed: int = 0) -> np.ndarray:
    """Projection of unit vectors to 64 values whose signs lose little: iterative quantisation.

    Vectors with fewer than 64 dimensions are first spread over 64 by a random
    orthonormal map; longer ones are reduced to their main components.
    """
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    if width >= BITS:
        _, _, axes = np.linalg.svd(sample.T @ sample)
        base = axes[:BITS].T
    else:
        base = np.linalg.qr(rng.normal(size=(BITS, width)))[0].T
    flat = sample @ base
    turn = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0]
    for _ in range(passes):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return base @ turn


def codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Binary codes, eight bytes a row."""
    return np.packbits(vectors @ rotation >= 0, axis=1)


def within_radius(queries: np.ndarray, rows: np.ndarray, radius: int | np.ndarray) -> np.ndarray:
    """Which row codes lie within ``radius`` bits of each query code; it can differ by query and row.

    Codes are indexed by each of their eight bytes. If two codes differ in at
    most ``radius`` bits, some byte differs in at most an eighth of that, so the
    buckets within that distance of the query's byte hold every such row.
    """
    found = np.zeros((len(queries), len(rows)), bool)
    widest = np.broadcast_to(radius, found.shape).max(axis=1, keepdims=True)
    for part in range(PARTS):
        buckets = BYTE_BITS[queries[:, part, None] ^ np.arange(256, dtype=np.uint8)] <= widest // PARTS
        found |= buckets[:, rows[:, part]]
    apart = np.bitwise_count(queries.view(np.uint64) ^ rows.view(np.uint64).T)
    return found & (apart <= radius)


def best_in_block(query_vectors: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  rotation: np.ndarray, radius: int, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query, up to ``k`` rows of a block: ``(query ids, row ids, scores)``, never the query itself.

    Rows whose code lies within ``radius`` are ranked by inner product. For a
    query with fewer than ``k`` such rows the radius widens until there are
    enough, at last to the whole block. Codes show only direction, so the radius
    then widens for each row by its length: to the angle at which a row that long
    still reaches the ``k``-th score found, and ``SPARE_BITS`` more. Inner
    products are computed for the rows found in these ways only.
    """
    query_codes, row_codes = codes(query_vectors, rotation), codes(vectors, rotation)
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(query_vectors, axis=1)
    out = []
    for start in range(0, len(query_ids), 64):
        own = slice(start, start + 64)
        other = query_ids[own, None] != ids[None, :]
        near, reach = within_radius(query_codes[own], row_codes, radius) & other, radius
        while reach < BITS and (few := (near.sum(axis=1) < np.minimum(k, other.sum(axis=1)))).any():
            reach = min(BITS, reach + PARTS)
            near[few] = within_radius(query_codes[own][few], row_codes, reach) & other[few]
        rows = [np.flatnonzero(line) for line in near]
        scores = [vectors[at] @ query for at, query in zip(rows, query_vectors[own])]
        least = np.array([np.partition(line, -k)[-k] if len(line) >= k else -np.inf for line in scores])
        cosine = np.clip((least / query_lengths[own])[:, None] / lengths, -1, 1)
        wide = np.floor(np.arccos(cosine) * (BITS / np.pi)).astype(np.uint8) + np.uint8(SPARE_BITS)
        more = within_radius(query_codes[own], row_codes, wide) & other & ~near
        # A row too short to reach the score at any angle is left out.
        more &= cosine < 1
        for query, query_id, at, line, added in zip(query_vectors[own], query_ids[own], rows, scores, more):
            added = np.flatnonzero(added)
            at, line = np.r_[at, added], np.r_[line, vectors[added] @ query]
            if len(line) > k:
                top = line >= np.partition(line, -k)[-k]
                at, line = at[top], line[top]
            order = np.lexsort((ids[at], -line))[:k]
            out.append((np.full(len(order), query_id), ids[at[order]], line[order]))
    return out


def usable(vector: str, width: int) -> Column:
    """True for vectors of ``width`` finite components that are not all zero."""
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce((F.size(vector) == width) & fine & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, radius: int = 28, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows found for each query row, by inner product of ``vec_id, embedding``.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the
    smaller id. Every row but the query's own is a candidate; with fewer than
    ``k`` candidates all are returned. The rotation is learned on at most
    ``sample_rows`` rows; every row is indexed.

    Null and zero vectors, those with null or non-finite components, and those
    whose width is not the most frequent one take no part. Other columns are
    not read, and an empty table gives an empty result. Rows that repeat an id
    are candidates each for themselves, but never for their own id.

    Rows and queries are dealt into blocks of bounded size, and each pair of
    blocks is one group, so memory does not grow with the table.
    """
    doubles = F.transform("embedding", lambda v: v.cast("double"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), doubles.alias("embedding"),
                          is_query.alias("is_query"))
    widths = rows.filter(F.size("embedding") > 0).groupBy(F.size("embedding").alias("width")).count()
    common = widths.orderBy(F.desc("count"), "width").first()
    rows = stored_table(rows.filter(usable("embedding", common["width"] if common else 0)), "vectors")
    sample = rows.select("embedding").orderBy(F.xxhash64("vec_id")).limit(sample_rows).toPandas()["embedding"]
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.stack(sample)
    rotation = learn_rotation(sample / np.linalg.norm(sample, axis=1, keepdims=True))

    blocks = math.ceil(rows.count() / INDEX_ROWS)
    query_blocks = math.ceil(max(1, rows.filter("is_query").count()) / QUERY_ROWS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    index = rows.select("vec_id", "embedding", dealt(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.filter("is_query").select("vec_id", "embedding", dealt(query_blocks).alias("query_block"),
                                             every(blocks).alias("block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = best_in_block(np.stack(asked["embedding"]), asked["vec_id"].to_numpy(), np.stack(held["embedding"]),
                              held["vec_id"].to_numpy(), rotation, radius, k)
        return pd.DataFrame({name: np.concatenate(column) for name, column in
                             zip(("query_id", "vec_id", "score"), zip(*found))})

    found = queries.groupBy("query_block", "block").cogroup(index.groupBy("query_block", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
