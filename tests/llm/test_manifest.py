"""The dataset manifest against a tree that is built node by node."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetkpi.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, place int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def way_up(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """Texts to the left and right of node ``at``, and of each node above it."""
    out = []
    for nodes in levels[:-1]:
        first = at - at % 16
        out.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 16])))
        at //= 16
    return out


def plain_manifest(rows: list[tuple], found: dict) -> dict:
    trees: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))):
        trees.setdefault(row[1], []).append(row)
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: tree([leaf(*r[:5]) for r in trees[s]]) for s in sources}
    subroots = [leaves[s][-1][0] for s in sources]
    top = tree(subroots)
    out = []
    for i, source in enumerate(sources):
        for at, row in enumerate(trees[source]):
            way = way_up(leaves[source], at) + way_up(top, i)
            node = leaf(*row[:4], found.get(row[0], row[4]))
            for left, right in way:
                node = digest(left + node + right)
            out.append((row[0], leaves[source][0][at], subroots[i], top[-1][0], digest("".join(a + b for a, b in way)), node,
                        node == top[-1][0]))
    return out


def key(row):
    return tuple(str(v) for v in row)


@pytest.mark.parametrize("levels", range(1, 5))
def test_addresses_fill_a_layout_once_with_low_parts_together(levels):
    places = [m.address(levels, level, np.arange(16 ** (levels - 1 - level))) for level in range(levels)]
    assert sorted(np.concatenate(places).tolist()) == list(range(m.nodes_in(levels)))
    assert places[-1].tolist() == [0]
    if levels % 2 == 0:  # a lowest parent is followed by its own leaves
        assert (places[0].reshape(-1, 16) - places[1][:, None] == np.arange(1, 17)).all()


# Texts and sources are made up for the test.
ODD = [(1, "a", "en", 3, "One"), (2, "a", None, None, None), (3, "a", "en", 0, ""), (4, None, "en", 4, "Null"),
       (5, "", "en", 5, "Empty"), (6, "é", "fr", 2, "É"), (7, "a", "en", 60_000, "Long " * 12_000), (8, "b", "en", 1, "x"),
       (9, "a", "en", 6, "Repeat"), (9, "a", "en", 6, "Repeat"), (9, "a", "en", 5, "Other"), (None, "b", "en", 1, "y")]


@pytest.mark.parametrize("rows", [300, m.WIDTH + 1])  # the latter needs a second subtree for one leaf
def test_manifest_matches_a_plain_tree(spark, rows):
    rows = ODD + [(i, "many", "en", i, f"Text {i}") for i in range(1000, 1000 + rows)] + [
        (i, f"s{i}", "en", i, "T") for i in range(100, 140)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    found = {r[0]: r[4].lower() for r in rows if r[0] and r[0] % 7 == 0 and r[4]}
    later = F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text"))
    expected = plain_manifest(rows, found)
    assert sorted(map(tuple, m.manifest(docs, {"text": later}).collect()), key=key) == sorted(expected, key=key)
    assert 0 < sum(not row[-1] for row in expected) < len(expected)


def test_unchanged_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(*ODD[0], "x", 1)], SCHEMA)
    only = m.manifest(docs).first()
    assert only.verified and only.leaf == only.subroot == only.root and only.proof_sha256 == digest("")
    assert m.manifest(docs.limit(0)).collect() == []
