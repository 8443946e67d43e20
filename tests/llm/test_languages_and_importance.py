"""Language identification and importance resampling against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetkpi.llm import importance, language_id as li

SCHEMA = "doc_id long, text string, lang string, score string, weight int, words string, mark string, place int"


def frame(spark, rows):
    return spark.createDataFrame([(doc_id, text, lang, "x", 1, None, "y", 2) for doc_id, text, lang in rows], SCHEMA)


# ---------------------------------------------------------------- languages

def plain_phrases(text: bytes, sample: bytes) -> int:
    count = 0
    for start in range(0, len(text), li.PART):
        part = text[start:start + li.PART]
        while part:
            end = next((n for n in range(len(part), 1, -1) if part[:n] in sample), 1)
            part, count = part[end:], count + 1
    return count


def test_phrases_are_the_longest_that_a_sample_holds():
    draw = random.Random(5)
    words = lambda letters, n: " ".join("".join(draw.choices(letters, k=draw.randint(1, 5))) for _ in range(n)).encode()
    samples = (words("abcd", 300), words("abéß", 200), b"a")
    texts = [words("abcdéz", n) for n in (1, 2, 30, 900)] + [b"", b"zzz", b"a", samples[0][7:90]]
    expected = [[plain_phrases(text, sample) for text in texts] for sample in samples]
    assert li.Parser(samples).phrases(texts).tolist() == expected


VOWELS = {"one": "ae", "two": "io", "drei": "uü"}


def invented(lang: str, words: int, draw: random.Random) -> str:
    say = lambda: "".join(draw.choice("bdklmnrst") + draw.choice(VOWELS[lang]) for _ in range(draw.randint(1, 3)))
    return " ".join(say() for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    draw = random.Random(1)
    rows = [(i, invented(lang := draw.choice(list(VOWELS)), draw.randint(3, 60), draw), lang) for i in range(300)]
    odd = [(1000, None, "one"), (1001, "", "one"), (1002, " 12 — ¿? ", "two"), (1003, "long " + invented("two", 40_000, draw), "two"),
           (1004, rows[0][1].upper(), None), (1005, rows[0][1], rows[0][2]), (1005, rows[0][1], rows[0][2]), (None, rows[0][1], None),
           (1006, "Ünü", None)]
    docs = frame(spark, rows + odd)
    found = li.languages(docs, F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))).collect()
    assert len(found) == len(rows + odd) and all(0 <= r.score <= 1 for r in found)
    told = {r.doc_id: r.lang_pred for r in found}
    held_out = [told[i] == lang for i, _, lang in rows if i % 2]
    assert np.mean(held_out) > 0.98
    assert [told[i] for i in range(1000, 1003)] == ["und"] * 3 and told[1003] == "two" and told[1006] == "drei"
    assert told[None] == told[1004] == told[1005] == rows[0][2]


def test_without_labels_or_rows_no_language_is_told(spark):
    docs = frame(spark, [(1, "some words", None)])
    assert [tuple(r) for r in li.languages(docs, F.lit(True)).collect()] == [(1, "und", 0.0)]
    assert li.languages(docs.limit(0), F.lit(True)).collect() == []


# ---------------------------------------------------------------- importance

def features(text: str | None) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [crc32(own.encode()) % 10_000 for own in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resampled(rows, target, percent=25, least=20):
    raw = Counter(own for _, text, _ in rows for own in features(text)[1])
    aim = Counter(own for text in target for own in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (raw.total() + 10_000) / ((raw[b] + 1) * (aim.total() + 10_000))))
    out, candidates = [], []
    for at, (doc_id, text, _) in enumerate(rows):
        words, own = features(text)
        weight = math.floor(sum(map(gain, own)) / len(own)) if own else 0
        h = int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(own), weight, score, None])
        candidates += [(-score, -1 if doc_id is None else doc_id, at)] if words >= least else []
    for rank, (_, _, at) in enumerate(sorted(candidates)[:percent * len(candidates) // 100]):
        out[at][4] = rank + 1
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_resampling_matches_a_plain_version(spark, partitions):
    draw = random.Random(3)
    rows = [(i, invented(draw.choice(list(VOWELS)), draw.randint(1, 60), draw), None) for i in range(500)]
    rows += [(1000, None, None), (1001, "", None), (1002, "É_é 9É-x's ok " * 30, None), (1003, "Long word " * 30_000, None),
             (1004, rows[0][1], None), (None, "No id " * 20, None)]
    target = [invented("two", 30, draw) for _ in range(20)] + [None, ""]
    docs = frame(spark, rows).repartition(partitions)
    found = importance.resampled(docs, spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")).collect()
    key = lambda row: tuple((v is not None, v or 0) for v in row)
    assert sorted(map(tuple, found), key=key) == sorted(map(tuple, plain_resampled(rows, target)), key=key)


def test_repeated_rows_empty_tables_and_an_empty_target(spark):
    rows = [(1, "same words " * 20, None)] * 40 + [(2, "few", None)]
    docs, none = frame(spark, rows), spark.createDataFrame([], "text string")
    found = importance.resampled(docs, none).collect()
    assert sorted(r.rank for r in found if r.rank) == list(range(1, 11))
    assert importance.resampled(docs.limit(0), none).collect() == []
