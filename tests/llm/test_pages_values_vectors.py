"""Page text on hand-written pages, pseudonyms by exact round trip, nearest vectors against all pairs."""

from __future__ import annotations

import itertools
import math
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetkpi.llm.html_text import Page, main_text, trained_model
from fleetkpi.llm.nearest import best_in_block, learn_rotation, nearest
from fleetkpi.llm.pseudonyms import Permutation, Pseudonymiser, luhn_digit, pseudonymised

PAGE = """<!doctype html><html><head><title>Site</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header><a href="/">Home</a><p>The best site there is.</p></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
<!-- <p>hidden</p> --><div class="ad">Buy now and save a lot of money today.</div><article><h1>Fish &amp; chips</h1>
<p>First   line<br>goes&nbsp;on <b>here<p>Second &lt;b&gt; paragraph with a <a href="/x">link</a>.<ul><li>item one<li>item two</ul>
<form><p>Your name</p></form><section class="comments"><p>What a lovely recipe, thank you.</p></section></article>
<aside class="sidebar"><p>Most read stories of the week.</p></aside><footer>&copy; Site</footer></body></html>"""


def test_main_text_of_a_page():
    text = trained_model().text(PAGE)
    assert text == "Fish & chips\nFirst line goes on here\nSecond <b> paragraph with a link.\nitem one\nitem two"


def test_main_text_in_other_layouts():
    furniture = ('<nav><ul><li><a href="/">no</a></li></ul></nav><aside><h3>no</h3><p>no</p></aside><form>no<input></form>'
                 '<div class="sidebar"><p>no</p></div>')
    layouts = [
        "<h1>yes</h1><p>yes</p><p>yes</p>",
        "<p>yes</p><p>yes</p>",
        f"<article><h1>yes</h1><p>yes</p>{furniture}<p>yes</p></article><footer>no</footer>",
        '<article><h1>yes</h1><p><a href="/x">yes</a></p><p>yes</p></article>',
        '<div role="navigation"><a href="/">no</a></div><div role="main"><p>yes</p></div><div role="contentinfo"><p>no</p></div>',
        '<article><p>yes</p><div class="advertisement"><p>no</p></div></article><div id="comments"><p>no</p></div>',
        '<div class="menu">no</div><div class="post-content"><h2>yes</h2><p>yes</p></div><div class="related-posts"><p>no</p></div>',
    ]
    for layout in layouts:
        text = trained_model().text(f"<html><body>{layout}</body></html>")
        assert text.split("\n") == ["yes"] * layout.count("yes"), layout


# Made-up articles and furniture, in words and frames that the labelled pages don't have.
STORY = "<h2>yes the ferry is back</h2><p>yes it had been gone since March.</p><p>yes it takes ten cars.</p>"


@pytest.mark.parametrize("layout", [
    f'<section>{STORY}</section><section id="comments"><p>no at last.</p></section>',
    f'<section>{STORY}</section><section class="comments-area"><h2>no comments</h2><p>no at last.</p></section><footer>no imprint</footer>',
    f'{STORY}<div id="disqus_thread"><p>no I saw it too.</p></div>',
    f'<article>{STORY}</article><div id="respond"><h3>no reply</h3><p>no mail will be shown.</p></div>',
    f'<div class="post">{STORY}</div><ol class="commentlist"><li><p>no I was there.</p></li><li><p>no me too.</p></li></ol>',
    f'<dialog open><p>no we use cookies on this site.</p></dialog><article>{STORY}</article>',
    f'<main>{STORY}</main><div class="consent-box"><p>no your privacy matters to us.</p><button>no ok</button></div>',
    f'<div class="signup-box"><p>no get our letter every week.</p></div><article>{STORY}</article>',
    f'<article>{STORY}<div class="promo"><p>no buy our new book today.</p></div><p>yes it ended well.</p></article>',
    f'<article>{STORY}<p>yes before <span class="advert">no buy this</span></p><ins class="adsbygoogle">no cheap tar</ins><p>yes after.</p></article>',
    f'<table><tr><td><a href="/">no home</a><br><a href="/n">no news</a></td><td>{STORY}</td></tr></table>',
    f'<table><tr><td class="x">{STORY}</td><td><a href="/1">no buoys</a> <a href="/2">no ropes</a></td></tr></table>',
    f'<article>{STORY}</article><ul class="teasers"><li><a href="/1">no storm hits coast</a></li><li><a href="/2">no tar runs out</a></li></ul>',
    f'<article>{STORY}<ul><li><a href="/1">yes the first report</a></li><li><a href="/2">yes the second</a></li></ul><p>yes both are free.</p></article>',
    f'<article>{STORY}<table><tr><td><a href="/p">yes north quay</a></td><td>yes six</td></tr></table></article>',
    f'<article>{STORY}<p>yes <em class="strong">yes loud</em> and <span class="name">yes Ann</span> too.</p></article>',
    "<ul><li>yes flour and water</li><li>yes a little salt</li><li>yes some yeast</li></ul>",
    "yes bare text", '<p><a href="/x">yes a link alone</a></p>',
])
def test_layouts_that_training_never_saw(layout):
    text = trained_model().text(f"<html><body>{layout}</body></html>")
    assert re.findall(r"\b(?:yes|no)\b", text) == ["yes"] * len(re.findall(r"\byes\b", layout))


def test_inline_elements_stay_in_their_line():
    text = trained_model().text('<article><h1>Ice</h1><p>One <b class="x">two</b>, <i id="y">th</i>ree <b>four<p>Five</article>')
    assert text == "Ice\nOne two, three four\nFive"


def test_marginals_match_enumeration_of_all_states():
    model = trained_model()
    page = Page('<body><nav><a href="/">Home</a></nav><div class="post"><h1>Tar</h1><p>It is black.</p></div><p>End</p></body>')
    size = len(page.parents)
    total, on = 0.0, [0.0] * size
    for states in itertools.product((0, 1), repeat=size):
        weight = math.prod(model.odds.get(kind, 1.0) for node in range(size) if states[node] for kind in page.kinds[node])
        weight *= math.prod(model.links[node in page.tied][states[page.parents[node]]][states[node]] for node in range(1, size))
        total += weight
        on = [held + weight * state for held, state in zip(on, states)]
    assert [odds / (1 + odds) for odds in model.marginals(page)] == pytest.approx([held / total for held in on])


def test_repeated_pages_and_an_empty_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 0)] * 2, "page_id long, url string, html string, n_chars int")
    first, second = main_text(pages).collect()
    assert first == second and first.n_chars == len(first.text) > 0
    assert main_text(pages.limit(0)).collect() == []


def test_broken_and_empty_pages(spark):
    rows = [(1, None, None, 1), (2, "u", "", 1), (3, "u", PAGE[:PAGE.index("goes")], 1), (4, "u", "<article><p>Half <a href='/x", 1),
            (5, "u", "</div></p><<<>", 1), (6, "u", "<article>" + "<div>" * 50 + "deep" + "<div>" * 3000, 1)]
    found = {r.page_id: r for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert [found[i].text for i in (1, 2, 3, 4, 6)] == ["", "", "Fish & chips\nFirst line", "Half", "deep"]
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_permutation_covers_its_range_and_goes_back():
    permute = Permutation(b"key")
    for bound in (1, 2, 10, 97, 1000):
        out = [permute("n", i, bound) for i in range(bound)]
        assert sorted(out) == list(range(bound)) and [permute("n", i, bound, back=True) for i in out] == list(range(bound))


# Made-up values for the test; none belongs to anybody.
TEXT = ("Call +1 (456) 555-2186 or mail ann.lee7@mail.example.com, card 4425 4142 5915 7784, from 42.144.35.254 on 2024-02-29 "
        "or 12/31/1999, GB82 WEST 1234 5698 7654 32, 123-45-6789. Kept: v1.2.3, 999.1.1.1, 2024-13-45, 4425414259157785.")


def test_pseudonyms_keep_formats_and_can_be_restored(spark):
    docs = spark.createDataFrame([(1, TEXT, 0), (2, "again 4425414259157784", 0), (3, None, 0), (4, "", 0)], "doc_id long, text string, spans int")
    out = pseudonymised(docs, b"secret")
    found = {r.doc_id: r for r in out.collect()}
    assert found[1].replaced == 8 and found[1].text.endswith("Kept: v1.2.3, 999.1.1.1, 2024-13-45, 4425414259157785.")
    card = next(found[1].text[s.start:s.end] for s in found[1].spans if s.kind == "card").replace(" ", "")
    assert card != "4425414259157784" and luhn_digit(card[:-1]) == card[-1] and found[2].text == f"again {card}"
    assert found[3].text is None and found[4].text == ""
    back = {r.doc_id: r.text for r in pseudonymised(out.drop("spans"), b"secret", back=True).collect()}
    assert back == {1: TEXT, 2: "again 4425414259157784", 3: None, 4: ""}
    for date in ("31/12/1999", "1.2.2003", "12/31/1999", "1999-01-02", "05-06-2010"):
        new = Pseudonymiser(b"k").replace("date", date)
        assert Pseudonymiser(b"k", back=True).replace("date", new) == date


def test_values_beside_other_numbers_are_replaced_and_restored():
    # Made-up values for the test; the card numbers are well-known examples.
    cases = [("4111 1111 1111 1111", "card", "", " 12/27"), ("4111 1111 1111 1111", "card", "", " 123"),
             ("4111-1111-1111-1111", "card", "", "-123"), ("4111 1111 1111 1111", "card", "Room 123 ", ""),
             ("4111 1111 1111 1111", "card", "2024 ", " 5"), ("555-123-4567", "phone", "", " 123 Main Street"),
             ("BE68 5390 0754 7034", "account", "", " 2024"), ("+1 456 555 2186", "phone", "", " 4111 1111 1111 1111")]
    for key in range(40):
        there, back = Pseudonymiser(b"%d" % key), Pseudonymiser(b"%d" % key, back=True)
        for value, kind, before, after in cases:
            text, spans = there.document(before + value + after)
            assert value not in text and spans[0]["kind"] == kind and spans[0]["start"] == len(before), (before, value, after)
            assert spans[0]["end"] == len(before + value) and back.document(text, spans)[0] == before + value + after


def test_long_lists_of_numbers_keep_the_pseudonyms_that_each_has_alone(spark):
    # Made-up phone numbers, the last two of them equal.
    numbers = [f"555-{i // 10_000:03d}-{i % 10_000:04d}" for i in range(10_000)] + ["555-000-0007"]
    own, text = Pseudonymiser(b"k"), " ".join(numbers)
    begin = time.monotonic()
    new, spans = own.document(text)
    assert time.monotonic() - begin < 20
    found = new.split(" ")
    assert len(spans) == len(found) == 10_001 and found[-1] == found[7] and len(set(found)) == 10_000
    assert all(found[i] == own.document(numbers[i])[0] for i in range(0, 10_000, 100))
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (2, "123-4567 " * 20_000, 0)], "doc_id long, text string, spans int")
    out = pseudonymised(docs, b"k")
    assert [r.text for r in pseudonymised(out, b"k", back=True).orderBy("doc_id").collect()] == [text, text, "123-4567 " * 20_000]
    assert pseudonymised(docs.limit(0), b"k").collect() == []


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 64)).astype(np.float32)
    vectors[500:1200] = vectors[500]  # one very common vector
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    bad = [(5000, None), (5020, [0.0] * 64), (5040, [float("nan")] * 64), (5060, [None] * 64), (5080, [1.0, 2.0]), (5100, [])]
    table = spark.createDataFrame(rows + [(i, v, None) for i, v in bad], "vec_id long, embedding array<float>, score string")
    found = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    wide, hits = vectors.astype(float), 0
    for query, near in found.items():
        scores = wide @ wide[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        assert len(near) == 20 and np.allclose([s for _, s in near], scores[[i for i, _ in near]])
        hits += len(set(best.tolist()) & {i for i, _ in near})
    assert hits / 20 / len(found) >= 0.9
    few = nearest(table.filter("vec_id < 5"), F.lit(True)).groupBy("query_id").count().collect()
    assert sorted(r["count"] for r in few) == [4] * 5
    assert nearest(table.limit(0), F.lit(True)).count() == 0 and nearest(table.filter("vec_id >= 5100"), F.lit(True)).count() == 0


def test_nearest_vectors_of_unequal_length():
    rng = np.random.default_rng(2)
    flat = rng.normal(size=(8000, 64))
    rotation, ids = learn_rotation(flat / np.linalg.norm(flat, axis=1, keepdims=True)), np.arange(8000)
    for spread in (0, 0.5, 1, 2):
        vectors = flat * np.exp(spread * rng.normal(size=(8000, 1)))
        hits = 0
        for query, near, scores in best_in_block(vectors[:200], ids[:200], vectors, ids, rotation, 28, 20):
            exact = vectors @ vectors[query[0]]
            exact[query[0]] = -np.inf
            assert np.allclose(scores, exact[near])
            hits += len(set(near.tolist()) & set(np.argsort(-exact)[:20].tolist()))
        assert hits / 20 / 200 >= 0.9, spread
