"""Exact and near duplicates against comparisons of every pair."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fleetkpi.llm import exact_copies as exact
from fleetkpi.llm import simhash
from fleetkpi.llm.common import components

SCHEMA = "doc_id long, text string, group_size string, fingerprint int, row string"
ROWS = [(1, "One Two", "x", 1, "a"), (2, "one two", None, 2, "b"), (3, "ONE TWO", "x", 3, "c"), (4, "one  two", "x", 4, None),
        (5, None, "x", 5, "d"), (6, "", "x", 6, "e"), (7, "É", "x", 7, "f"), (8, "é", "x", 8, "g"),
        (9, "long " * 30_000, "x", 9, "h"), (10, "Long " * 30_000, "x", 10, "i"), (11, "repeated", "x", 11, "j"),
        (11, "repeated", "x", 11, "j"), (12, "repeated", "x", 12, "k"), (11, "other", "x", 13, "l"), (None, "none", "x", 1, "m")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exact_copies_match_a_plain_grouping(docs):
    groups = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    expected = sorted((doc_id, max(ids, key=lambda i: i or -1), len(ids), hashlib.sha256(key).hexdigest())
                      for key, ids in groups.items() for doc_id in ids if doc_id)
    found = exact.exact_copies(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found if r.doc_id) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert [(r.keep_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_quotient_filters_merge_without_loss(docs, monkeypatch):
    monkeypatch.setattr(exact, "REGION_ROWS", 2)
    monkeypatch.setattr(exact, "FILTER_ROWS", 3)
    sizes = {r.doc_id: r.group_size for r in exact.exact_copies(docs.repartition(4)).collect()}
    assert sizes[1] == 3 and sizes[6] == 2 and sizes[12] == 3 and sizes[7] == 1


def test_exact_filter_keeps_columns_and_other_texts_of_a_repeated_id(docs):
    kept = exact.without_exact_copies(docs)
    assert kept.schema == docs.schema
    assert sorted((r.doc_id or 0, r.row or "") for r in kept.collect()) == [
        (0, "m"), (3, "c"), (4, ""), (6, "e"), (7, "f"), (8, "g"), (10, "i"), (11, "l"), (12, "k")]


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints: dict[int, int], most: int) -> dict[int, int]:
    ids, group = sorted(prints), {i: i for i in prints}
    for _ in ids:
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= most and group[b] > group[a]:
                    group[b] = group[a]
    return group


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for base in range(6):
        text = [rng.choice(words) for _ in range(150)]
        for _ in range(6):
            texts[len(texts) + 1] = " ".join(text)
            text = list(text)
            text[rng.randrange(150)] = rng.choice(words)
    texts |= {50: None, 51: " \n", 52: "Two words", 53: "two\twords", 54: "a b c d", 55: "x y z w v"}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    found = simhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_components(prints, 4)


@pytest.mark.parametrize("most", [0, 1, 3, 4, 6, 7])
def test_close_fingerprints_lose_no_link(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "LIST_ROWS", 5)  # cuts long lists into chunks
    rng = random.Random(most)
    prints = {1 + rng.getrandbits(62) for _ in range(30)}
    for one in list(prints):
        for _ in range(3):
            for bit in rng.sample(range(62), most or 1):
                one ^= 1 << bit
            prints.add(one)
    links = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), most)
    roots = {r.node: r.root for r in components(links).collect()} if most else {}
    assert {p: roots.get(p, p) for p in prints} == plain_components({p: p for p in prints}, most)


def test_every_pair_of_close_codes_agrees_on_some_indexed_bytes():
    for most in range(8):
        indexed = simhash.indexed_positions(most)
        assert all(any(not changed & set(own) for own in indexed) for changed in map(set, combinations(range(8), most)))


def test_lists_with_links_are_found_at_any_length():
    rng = np.random.default_rng(3)
    lists = [rng.integers(1, 2 ** 63, size).astype(np.uint64) for size in (1, 2, 5, 64, 65, 3, 30)]
    assert simhash.lists_with_links(np.concatenate(lists), np.array(list(map(len, lists))), 4).tolist() == [4]
    lists[3][63], lists[6][7] = lists[3][0] ^ np.uint64(5), lists[6][6] ^ np.uint64(15)
    assert simhash.lists_with_links(np.concatenate(lists), np.array(list(map(len, lists))), 4).tolist() == [3, 4, 6]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 101: 100}


def test_near_filter_keeps_columns_and_one_of_each_group(docs):
    kept = simhash.without_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} >= {1, 5, 7, 8, 9, 11} and kept.filter("doc_id in (2, 3, 6, 10, 12)").count() == 0


def test_one_row_stays_where_copies_share_their_id(spark):
    rows = [(1, "a b c d e"), (2, "A b c d e"), (2, "a b c d e"), (3, "once"), (None, "no id"), (None, "NO id"), (None, "other")]
    twice = spark.createDataFrame(rows * 2, "doc_id long, text string")
    marks = exact.exact_copies(twice).filter("kept").collect()
    assert sorted((r.doc_id or 0, r.group_size) for r in marks) == [(0, 2), (0, 4), (2, 6), (3, 2)]
    assert sorted((r.doc_id or 0, r.text.lower()) for r in exact.without_exact_copies(twice).collect()) == [
        (0, "no id"), (0, "other"), (2, "a b c d e"), (3, "once")]
    assert sorted((r.doc_id or 0, r.text.lower()) for r in simhash.without_near_duplicates(twice).collect()) == [
        (0, "no id"), (0, "other"), (1, "a b c d e"), (3, "once")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact.without_exact_copies(empty).count() == 0 and simhash.without_near_duplicates(empty).count() == 0
