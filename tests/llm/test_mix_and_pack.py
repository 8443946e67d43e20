"""Source mixing against plain water filling; packing against the tokenizer and a full rebuild."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetkpi.llm import jobs
from fleetkpi.llm.mixing import leaf_budgets, mixed
from fleetkpi.llm.packing import packed, packing_patterns, pieces, slots


def fill(budget: float, wanted: dict, room: dict) -> dict:
    """Shares by weight; whoever is full drops out and the rest is shared again."""
    given, active = dict.fromkeys(wanted, 0.0), {n for n in wanted if wanted[n] > 0}
    while active and budget > 1e-9:
        total = sum(wanted[n] for n in active)
        part = {n: budget * wanted[n] / total for n in active}
        full = {n for n in active if given[n] + part[n] >= room[n] - 1e-9}
        if not full:
            return {n: given[n] + part.get(n, 0) for n in given}
        for n in full:
            budget -= room[n] - given[n]
            given[n] = room[n]
        active -= full
    return given


@pytest.mark.parametrize("seed", range(4))
def test_budgets_match_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    leaves = {(a, b): rng.randrange(1, 2000) for a in "xyz" for b in ["p", "q", "r", None][:rng.randrange(1, 5)]}
    weights = [{"x": 3.0, "y": 0.5}, {"p": 0.0, "q": 2.0}]
    budget, epochs = rng.choice([500.0, 4000.0, 1e6]), 3
    table = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "l0 string, l1 string, tokens long")
    found = {(r.l0, r.l1): r.budget for r in leaf_budgets(table, 2, weights, budget, epochs).collect()}
    # Leaves p have weight 0 and take nothing, so their branch has no room for them.
    top = {a: sum(v * epochs for (x, b), v in leaves.items() if x == a and b != "p") for a in "xyz"}
    for a, share in fill(budget, {a: weights[0].get(a, 1.0) for a in "xyz"}, top).items():
        own = {b: v for (x, b), v in leaves.items() if x == a}
        for b, want in fill(share, {b: weights[1].get(b, 1.0) for b in own}, {b: v * epochs for b, v in own.items()}).items():
            assert found[a, b] == pytest.approx(want, abs=1e-3)


def test_mix_takes_whole_epochs_then_a_prefix(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 30)), rng.choice(["a", "a", "a", "b", None]), "clash") for i in range(600)]
    docs = spark.createDataFrame(rows + rows[:3] + [(900, None, "a", None)], "doc_id long, text string, kind string, tokens string")
    out = mixed(docs, {"kind": F.col("kind")}, {"kind": {"a": 1.0, "b": 4.0}}, max_epochs=3).select("row.*", "epoch").collect()
    tokens, held = defaultdict(int), defaultdict(int)
    for _, text, kind, _ in rows + rows[:3]:
        held[kind] += len(text.split())
    times = defaultdict(int)
    for r in out:
        tokens[r.kind] += len((r.text or "").split())
        times[r.doc_id, r.kind] += 1
    total = sum(held.values())
    want = fill(total, {"a": 1.0, "b": 4.0, None: 1.0}, {k: 3 * v for k, v in held.items()})
    for kind in want:
        assert want[kind] - 1 <= tokens[kind] <= want[kind] + 61
        own = {n for (doc, k), n in times.items() if k == kind and 3 <= doc < 900}
        assert max(own) - min(own) <= 1
    again = mixed(docs, {"kind": F.col("kind")}, {"kind": {"a": 1.0, "b": 4.0}}, max_epochs=3)
    assert sorted(r.row.doc_id for r in again.collect()) == sorted(r.doc_id for r in out)
    assert mixed(docs.limit(0), {"kind": F.col("kind")}, {}).count() == 0


def test_unlisted_languages_share_a_small_part(spark):
    languages = ["en", "de", "fr", "es", None, "xx", "yy"]
    docs = spark.createDataFrame([(i, "one two three four", languages[i % 7], f"s{i % 3}") for i in range(2100)],
                                 "doc_id long, text string, lang string, source string")
    taken = {r.lang: r["count"] for r in jobs.mix(docs).groupBy("lang").count().collect()}
    assert set(taken) == {"en", "de", "fr", "es", "other"}
    assert 21 <= taken["other"] <= 60 and taken["en"] > 1000


def test_pieces_rebuild_the_tokenizer_output_and_fill_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    texts = ["a  b \n\n c　d  ", "  x\x1c y\x85z", "it's  <|endoftext|> ok\r\n\r\n", "", None, "   ", "\n", "ñ  123 456,789!!\t\tx",
             "<|endoftext|><|endoftext|>a<|endoftext|", " x <|endoftext|>\n\n y"]
    texts += [" ".join(rng.choice(["one", "Two", "drei,", "quatre.\n", "5"]) for _ in range(rng.randrange(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(5, "   ")], "doc_id long, text string").repartition(3)
    rows = packed(pieces(docs, path, 256, 64).withColumn("piece", F.lit("clash")), 256, rows_per_rank_group=20).collect()
    tokenizer = Tokenizer.from_file(path)
    own, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.piece == "clash"
        own[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts):
        cut = sorted(own[doc_id])[::2 if doc_id == 5 else 1]
        ids = [i for _, part, _ in cut for i in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1] and cut[0][2] == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    filled = sum(r.length for r in rows)
    assert filled / 256 / len(sequences) > 0.97 and sorted(sequences) == list(range(len(sequences)))


def test_packing_patterns_place_every_length():
    for histogram in ({}, {3: 5, 2: 1}, {1: 10}, {4: 3}, {2048: 10 ** 12, 700: 10 ** 11, 3: 10 ** 12}):
        capacity = max(histogram, default=4) + (histogram == {1: 10}) * 3
        placed = defaultdict(int)
        for pattern, count in packing_patterns(histogram, capacity).items():
            assert sum(size * times for size, times in pattern) <= capacity
            for size, times in pattern:
                placed[size] += count * times
        assert placed == histogram
    assert slots({}).shape == (0, 5)


def test_packing_an_empty_table(spark):
    assert packed(spark.createDataFrame([], "doc_id long, start long, length long")).count() == 0
