"""Learned operators: held-out accuracy, and language-model scores against plain counting."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetkpi.llm import jobs, language_model
from fleetkpi.llm.quality import BUCKETS, OrdinalModel, accepted, fit_quality, graded
from fleetkpi.llm.toxicity import fit_toxicity, toxicity


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    docs, labels = (spark.read.parquet(str(data_dir / "sf0.1" / f"{name}.parquet")) for name in ("documents", "labels"))
    return docs.join(labels, "doc_id").cache()


def test_ordinal_thresholds_and_tail_chances():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 5))
    hidden = x @ np.array([2.0, -1.0, 0.5, 0, 0]) + rng.logistic(size=4000)
    grades = np.digitize(hidden, [-2.0, 0.0, 3.0]) * 2
    model = OrdinalModel.fit(x[:3000], grades[:3000], passes=600)
    assert model.grades == [0, 2, 4, 6] and (np.diff(model.thresholds) > 0).all()
    assert np.allclose(model.thresholds, [-2, 0, 3], atol=0.4) and np.allclose(model.weights, [2, -1, 0.5, 0, 0], atol=0.3)
    above = model.above(x[3000:])
    assert (np.diff(above, axis=1) <= 0).all()
    assert abs((above @ np.diff(model.grades)).mean() - grades[3000:].mean()) < 0.15


def test_quality_on_held_out_documents(labelled):
    held = jobs.id_remainder() == 0
    model = fit_quality(labelled.filter(~held), labelled.filter(~held).select("doc_id", F.col("quality").alias("grade")))
    found = labelled.filter(held).join(graded(labelled.filter(held), model), "doc_id").groupBy("quality").agg(
        F.avg(F.col("accepted").cast("int"))).collect()
    shares = {r[0]: r[1] for r in found}
    assert shares[1] > 0.98 and shares[0] < 0.15


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "Plain words.", "c")], "doc_id long, text string, chance string")
    for model in (OrdinalModel([0, 1], np.zeros(BUCKETS), np.array([5.0])), OrdinalModel([0], np.zeros(BUCKETS), np.zeros(0))):
        assert not graded(docs, model).filter("accepted").count() and not accepted(docs, model).count()
    assert accepted(docs, OrdinalModel([1], np.zeros(BUCKETS), np.zeros(0))).schema == docs.schema
    assert graded(docs.limit(0), model).count() == 0


def test_quality_learns_from_the_ratings_of_the_given_documents(spark):
    docs = spark.createDataFrame([(i, "Plain words." if i % 2 else "#### 0 0 0 0") for i in range(40)], "doc_id long, text string")
    ratings = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("grade"))
    model = fit_quality(docs, ratings, most_rows=40)
    assert model.grades == [0, 1] and {r.doc_id % 2 for r in accepted(docs, model).collect()} == {1}
    unrated = fit_quality(docs, ratings.filter("doc_id >= 40"))
    assert accepted(docs, unrated).count() == 40 and graded(docs, unrated).filter("chance is null").count() == 40


def test_quality_tells_words_apart(spark):
    # Made-up texts that differ in their words alone, not in their form.
    rng = np.random.default_rng(5)
    names = {0: ["casino", "lottery", "voucher", "jackpot"], 1: ["theorem", "lecture", "chapter", "grammar"]}
    rows = [(i, " ".join(rng.choice([*names[i % 2], "another", "subject"], 12)), i % 2) for i in range(800)]
    docs = spark.createDataFrame(rows + [(900, "theorem " * 300_000, 1)], "doc_id long, text string, grade int")
    model = fit_quality(docs.filter("doc_id < 600"), docs.select("doc_id", "grade"))
    found = graded(docs.filter("doc_id between 600 and 899"), model).collect()
    assert sum(r.accepted == r.doc_id % 2 for r in found) > 0.95 * len(found)
    assert graded(docs.filter("doc_id = 900"), model).first().chance is not None


def test_toxicity_on_held_out_documents_and_misspellings(spark, labelled):
    # Texts of quality 0 are garbled, and many of them no longer contain the words they were labelled for.
    held, labelled = jobs.id_remainder() == 0, labelled.filter("quality = 1")
    model = fit_toxicity(labelled, labelled.filter(~held).select("doc_id", "toxic"))
    right = labelled.filter(held).join(toxicity(labelled, model), "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    shares = {r[0]: r[1] for r in right}
    assert shares[1] > 0.9 and shares[0] < 0.02
    # Made-up sentences with misspelt insults that no label covers.
    rows = [(1, "you are an idiott and the rest"), (2, "such stupidd work"), (3, "the rest of this and that"), (4, None), (5, "")]
    scores = {r.doc_id: r.score for r in toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert min(scores[1], scores[2]) > 10 * max(scores[3], scores[4], scores[5]) and max(scores[4], scores[5]) < 0.5


def test_toxicity_learns_from_the_labels_of_the_given_documents(spark):
    # Made-up texts; most labels belong to documents that aren't given.
    docs = spark.createDataFrame([(i, "you vile toad" if i % 2 else "a calm day", "clash") for i in range(60)] * 2,
                                 "doc_id long, text string, score string")
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    model = fit_toxicity(docs, labels, most_toxic=30, most_harmless=30)
    rows = toxicity(docs, model).collect()
    assert len(rows) == 120 and all(r.predicted == r.doc_id % 2 for r in rows)
    assert toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("block, shard", [(1_000_000, 4_000_000), (12, 5)])
def test_language_scores_match_plain_counts(spark, monkeypatch, block, shard):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block)
    monkeypatch.setattr(language_model, "SHARD_KEYS", shard)
    texts = {0: "the cat saw the dog", 1: "The dog saw a cat", 2: None, 3: "", 4: "a bird x saw the cat the cat", 5: "unseen words here",
             6: "the cat saw the dog"}
    train = {0, 1, 2, 4, 6}
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    one = Counter(w for i in train for w in tokens[i])
    two = Counter(p for i in train for p in zip([None, *tokens[i]], tokens[i]))
    total, types = sum(one.values()), len(one)
    once, twice = (sum(c == n for c in one.values()) for n in (1, 2))
    discount = min(0.95, max(0.05, once / (once + 2 * twice)))
    root = lambda w: (one[w] - discount if w in one else discount * types) / total
    arc = lambda a, b: (two[a, b] + 500 * root(b)) / (one[a] + 500)
    assert sum(map(root, [*one, "unknown"])) == pytest.approx(1)
    assert sum(arc(b"cat", w) for w in [*one, "unknown"]) == pytest.approx(1)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, block string")
    found = {r.doc_id: r for r in language_model.language_scores(docs, F.col("doc_id").isin(*train)).collect()}
    for i, own in tokens.items():
        assert (found[i].n_tokens, found[i].train_tokens, found[i].training) == (len(own), total, i in train)
        assert found[i].n_known == sum(w in one for w in own)
        assert found[i].base_score == pytest.approx(sum(math.log10((one[w] + 0.5) / (total + 0.5 * (types + 1))) for w in own))
        assert found[i].score == pytest.approx(sum(math.log10(arc(a, b)) for a, b in zip([None, *own], own)))
    assert language_model.language_scores(docs.limit(0), F.lit(True)).count() == 0
    assert all(r.score < 0.01 for r in language_model.language_scores(docs, F.lit(False)).collect())
