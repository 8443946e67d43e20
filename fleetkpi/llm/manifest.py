"""Dataset manifest: a hash tree over all rows, by which any row can be checked on its own.

The tree of each group has ``FANOUT`` children a node. It is stored in aligned
subtrees of ``LEVELS`` levels. A subtree is one array in van Emde Boas order:
split at half height, the top part comes first, then the parts below it from
left to right, each laid out in the same way. The nodes on the way from a leaf
to its root so lie in few places, whatever the size of a page or cache line.
The roots of the subtrees are the leaves of further subtrees, and so on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkpi.operators.numbering import numbered
from fleetkpi.session import stored_table

FANOUT = 16
LEVELS = 4
WIDTH = FANOUT ** (LEVELS - 1)  # leaves of a full subtree

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCKS = "tree string, block long, leaves long, layout binary, root binary, blocks long"
# Digests of the siblings to the left and right on each level up to the root.
ABOVE = "tree string, block long, above_left array<string>, above_right array<string>"


def nodes_in(levels: int) -> int:
    """Nodes of a full subtree."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def address(levels: int, level: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` of a level (0: leaves) in the layout of a subtree with ``levels`` levels."""
    index, at = np.asarray(index, np.int64), np.zeros(np.shape(index), np.int64)
    while levels > 1:
        low = levels // 2
        top = levels - low
        if level >= low:
            levels, level = top, level - low
        else:
            width = FANOUT ** (low - 1 - level)
            at, index, levels = at + nodes_in(top) + index // width * nodes_in(low), index % width, low
    return at


def levels_for(leaves: int) -> int:
    """Levels from a tree's leaves to its root, no more than a subtree has."""
    levels = 1
    while leaves > 1 and levels < LEVELS:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def joined(nodes: np.ndarray, places: np.ndarray) -> str:
    """Hexadecimal digests of some nodes, one after the other."""
    return nodes[places].tobytes().hex()


def layout(leaves: Sequence[bytes], levels: int) -> np.ndarray:
    """All nodes of a subtree over ``leaves``, in van Emde Boas order; places without a node stay zero."""
    nodes, own, step = np.zeros((nodes_in(levels), 32), np.uint8), leaves, FANOUT * 64
    for level in range(levels):
        places = address(levels, level, np.arange(len(own)))
        nodes[places] = np.frombuffer(b"".join(own), np.uint8).reshape(-1, 32)
        children = joined(nodes, places).encode()
        own = [sha256(children[at:at + step]).digest() for at in range(0, len(children), step)]
    return nodes


@dataclass
class Subtree:
    """Digests of a stored subtree, one text for each level."""

    levels: list[str]

    @classmethod
    def read(cls, stored: bytes, leaves: int) -> Subtree:
        nodes = np.frombuffer(stored, np.uint8).reshape(-1, 32)
        height = next(n for n in range(1, LEVELS + 1) if nodes_in(n) == len(nodes))
        counts = [-(-leaves // FANOUT ** level) for level in range(height)]
        return cls([joined(nodes, address(height, level, np.arange(count))) for level, count in enumerate(counts)])

    def siblings(self, leaf: int) -> tuple[list[str], list[str]]:
        """Digests to the left and right of a leaf and of each node above it, below the subtree's root."""
        left, right = [], []
        for text in self.levels[:-1]:
            first = leaf - leaf % FANOUT
            left.append(text[first * 64:leaf * 64])
            right.append(text[(leaf + 1) * 64:(first + FANOUT) * 64])
            leaf //= FANOUT
        return left, right


def fold(node: str, left: Sequence[str], right: Sequence[str]) -> str:
    """Root that follows from a node and its siblings."""
    return reduce(lambda own, pair: sha256((pair[0] + own + pair[1]).encode()).hexdigest(), zip(left, right), node)


@dataclass
class Forest:
    """Hash trees over leaves that are numbered in each tree: the subtrees, from the lowest layer to the roots."""

    layers: list[DataFrame]

    def roots(self) -> DataFrame:
        return self.layers[-1].select("tree", "root")


def _subtree(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    size = int(rows["size"].iloc[0])
    levels = levels_for(size)
    nodes = layout(rows["node"].tolist(), levels)
    root = nodes[int(address(levels, levels - 1, np.array(0)))].tobytes()
    return pd.DataFrame({"tree": rows["tree"].iloc[:1].tolist(), "block": [int(rows["place"].iloc[0]) // WIDTH],
                         "leaves": [len(rows)], "layout": [nodes.tobytes()], "root": [root],
                         "blocks": [-(-size // WIDTH)]})


def grow(leaves: DataFrame) -> Forest:
    """Trees over ``leaves(tree, place, size, node)``: the leaf's place in its tree, the tree's leaves, the digest.

    No task sees more than one subtree. Each layer has one row for up to
    ``WIDTH`` rows of the layer below, so few layers suffice.
    """
    layers = []
    while True:
        block = F.floor(F.col("place") / WIDTH)
        layers.append(stored_table(leaves.groupBy("tree", block.alias("block")).applyInPandas(_subtree, BLOCKS),
                                   "manifest"))
        if (layers[-1].agg(F.max("blocks")).first()[0] or 1) == 1:
            return Forest(layers)
        leaves = layers[-1].select("tree", F.col("block").alias("place"), F.col("blocks").alias("size"),
                                   F.col("root").alias("node"))


def _block_paths(keys: tuple, blocks: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Siblings of every leaf of one subtree, up to the root of the whole tree."""
    own, up = blocks.iloc[0], above.iloc[0]
    subtree, rows = Subtree.read(own["layout"], own["leaves"]), []
    for leaf in range(own["leaves"]):
        left, right = subtree.siblings(leaf)
        rows.append((own["tree"], own["block"] * WIDTH + leaf, left + list(up["above_left"]), right + list(up["above_right"])))
    return pd.DataFrame(rows, columns=["tree", "block", "above_left", "above_right"])


def leaf_paths(forest: Forest, above: DataFrame, lowest: int = 0) -> DataFrame:
    """Siblings on the way to the root, for each leaf of the layer ``lowest``; ``above`` continues the roots' own way."""
    for blocks in reversed(forest.layers[lowest:]):
        above = blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(_block_paths, ABOVE)
    return above


def leaf_digest(columns: Mapping[str, Column]) -> Column:
    """Digest of a row: each value behind its length in bytes, so no two rows read alike; ``-`` for null."""
    said = [F.coalesce(F.concat(F.octet_length(value.cast("string")).cast("string"), F.lit(":"), value.cast("string")),
                       F.lit("-")) for value in columns.values()]
    return F.unhex(F.sha2(F.concat(*said).cast("binary"), 256))


def _checked(keys: tuple, rows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    """Root that follows from each row of one subtree, by its digest as found later and its siblings."""
    own, out = blocks.iloc[0], []
    subtree, above = Subtree.read(own["layout"], own["leaves"]), (list(own["above_left"]), list(own["above_right"]))
    for row in rows.itertuples():
        left, right = map(list.__add__, subtree.siblings(row.place % WIDTH), above)
        proof = sha256("".join(map(str.__add__, left, right)).encode()).hexdigest()
        out.append((row.doc_id, row.node.hex(), own["subroot"], proof, fold(row.found.hex(), left, right)))
    return pd.DataFrame(out, columns=["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"]).astype({"doc_id": "Int64"})


def manifest(docs: DataFrame, later: Mapping[str, Column] | None = None) -> DataFrame:
    """Hash tree over all rows by source and id, and a check of each row against its root.

    ``later`` gives columns as they are found when the rows are checked; without
    it nothing has changed. Returns one row per input row: ``doc_id``, its
    digest ``leaf``, the ``subroot`` of its source, the ``root`` of the table,
    ``proof_sha256``, the digest of all siblings on the way up, ``folded_root``,
    which follows from the row as found and these siblings, and ``verified``,
    whether it is the root.

    A null value has a digest of its own, unlike that of an empty text. Null
    sources form the first tree. Rows that repeat an id are leaves of their own,
    ordered by digest. Columns other than ``FIELDS`` are not read, and an empty
    table gives an empty result.
    """
    stored = {name: F.col(name) for name in FIELDS}
    rows = stored_table(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        # Null first, then by bytes.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("tree"),
        leaf_digest(stored).alias("node"), leaf_digest({**stored, **(later or {})}).alias("found")), "manifest-leaves")
    leaves = stored_table(numbered(rows, ["tree"], ["doc_id", "node"], "place", "size"), "manifest-places")
    sources = grow(leaves.select("tree", "place", "size", "node"))
    subroots = stored_table(numbered(sources.roots().select(F.lit("").alias("tree"), F.col("tree").alias("source"),
                                                            F.col("root").alias("node")),
                                     ["tree"], ["source"], "place", "size"), "manifest-sources")
    table = grow(subroots.select("tree", "place", "size", "node"))

    none = F.array().cast("array<string>")
    start = table.roots().select("tree", F.lit(0).cast("long").alias("block"), none.alias("above_left"), none.alias("above_right"))
    ways = leaf_paths(table, start).withColumnRenamed("block", "place").drop("tree")
    own = subroots.join(ways, "place").select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("block"),
                                              "above_left", "above_right")
    blocks = (sources.layers[0].join(leaf_paths(sources, own, 1), ["tree", "block"])
              .join(subroots.select(F.col("source").alias("tree"), F.lower(F.hex("node")).alias("subroot")), "tree"))
    checked = (leaves.withColumn("block", F.floor(F.col("place") / WIDTH)).groupBy("tree", "block")
               .cogroup(blocks.groupBy("tree", "block"))
               .applyInPandas(_checked, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"))
    top = table.roots().first()
    root = F.lit(top.root.hex() if top else "")
    return checked.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                          (F.col("folded_root") == root).alias("verified"))
