"""Language of a text by cross-parsing: how few phrases of a language's sample it can be put together from."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkpi.llm.common import small_batches

# Learned from each language: excerpts of this many characters from so many different texts.
EXCERPT = 200
TEXTS = 150
# Texts are parsed in parts of this many bytes, many parts at a time.
PART = 1024
UNKNOWN = "und"
# A-Z in lower case; other ASCII characters than letters separate words.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def plain(text: bytes) -> bytes:
    """Lower-cased words of a text with one space between them."""
    return b" ".join(text.lower().translate(LETTERS).split())


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``text``; state 0 is its start."""
    to, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new, at = len(to), last
        to.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in to[at]:
            to[at][c] = new
            at = link[at]
        if at >= 0:
            next_ = to[at][c]
            if length[next_] != length[at] + 1:  # next_ also ends longer substrings: split it
                to.append(dict(to[next_]))
                length.append(length[at] + 1)
                link.append(link[next_])
                link[next_], split = len(to) - 1, next_
                next_ = len(to) - 1
                while at >= 0 and to[at].get(c) == split:
                    to[at][c] = next_
                    at = link[at]
            link[new] = next_
        last = new
    return to


class Parser:
    """Suffix automata of several samples in one table, by which many texts are parsed together."""

    def __init__(self, samples: tuple[bytes, ...]):
        symbols = sorted(set(b"".join(samples)))
        self.code = bytes(symbols.index(c) + 1 if c in symbols else 0 for c in range(256))
        width = len(symbols) + 1
        # State 0 means that there is no transition, and state 1 has none: a character that the sample lacks leads there.
        rows, starts = [{}, {}], []
        for sample in samples:
            starts.append(len(rows))
            rows += [{c: to + starts[-1] for c, to in state.items()} for state in suffix_automaton(sample)]
        table = np.zeros((len(rows), width), np.int32)
        for at, state in enumerate(rows):
            for c, to in state.items():
                table[at, self.code[c]] = to * width
        self.table, self.first = table.ravel(), np.where(table[starts] == 0, width, table[starts])

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases that each text takes in each sample, each as long as the sample allows; parts start anew."""
        codes = np.frombuffer(b"".join(texts).translate(self.code), np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        parts = -(-lengths // PART)
        own = np.repeat(np.arange(len(texts)), parts)
        within = (np.arange(len(own)) - np.repeat(np.cumsum(parts) - parts, parts)) * PART
        begin, size = (np.cumsum(lengths) - lengths)[own] + within, np.minimum(PART, lengths[own] - within)
        order = np.argsort(-size, kind="stable")
        own, begin, size = own[order], begin[order], size[order]
        state = self.first[:, codes[begin]]
        count = np.ones(state.shape, np.int32)
        shorter = -size
        for step in range(1, size.max(initial=0)):
            active = np.searchsorted(shorter, -step)  # parts longer than the step
            c = codes[begin[:active] + step]
            after = self.table[state[:, :active] + c]
            ends = after == 0
            count[:, :active] += ends
            state[:, :active] = np.where(ends, self.first[:, c], after)
        return np.array([np.bincount(own, weights=one, minlength=len(texts)) for one in count])


@lru_cache(maxsize=2)
def parser(samples: tuple[bytes, ...]) -> Parser:
    """One parser in each Python worker for all its tasks."""
    return Parser(samples)


def language_samples(docs: DataFrame, learn: Column) -> dict[str, bytes]:
    """Excerpts of labelled texts for each language, at most ``TEXTS`` different ones of ``EXCERPT`` characters.

    All rows for which ``learn`` holds are read. Each text belongs to one of
    ``TEXTS`` slots by its hash, and the smallest hash of a slot stays, so copies
    count once. The hash also says where in its text an excerpt starts.
    """
    mark = F.xxhash64("text")
    rows = docs.where(learn & F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text", mark.alias("mark"))
    start = F.pmod(F.shiftright("mark", 20), F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    chosen = (rows.select("lang", F.pmod("mark", F.lit(TEXTS)).alias("slot"),
                          F.struct("mark", F.substring("text", start, F.lit(EXCERPT)).alias("excerpt")).alias("own"))
              .groupBy("lang", "slot").agg(F.min("own").alias("own"))
              .orderBy("lang", "slot").select("lang", "own.excerpt").collect())
    samples: dict[str, list[bytes]] = {}
    for lang, excerpt in chosen:
        samples.setdefault(lang, []).append(plain(excerpt.encode()))
    return {lang: sample for lang, own in samples.items() if (sample := b" ".join(own).strip())}


def languages(docs: DataFrame, learn: Column) -> DataFrame:
    """Language of every text, learned from the rows for which ``learn`` holds and whose ``lang`` is known.

    A text is cut from left to right into the longest phrases that occur in a
    language's sample. The number of phrases, times the bits that it takes to
    name a place in the sample, is the text's length in that language, and the
    shortest one wins. Returns ``doc_id``, ``lang_pred`` and ``score``, the chance of
    that language if each bit halves it.

    Texts that are null or have no letter are ``und`` with score 0, as are all
    where no labelled text is given. Whole texts are parsed. Rows that repeat an
    id get equal results, other columns are not read, and an empty table gives
    an empty result.
    """
    samples = language_samples(docs, learn)
    names, known = list(samples), tuple(samples.values())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            words = [plain((text or "").encode()) for text in texts]
            lettered = [bool(own) and (own[:1] < b"\x80" or any(map(str.isalpha, text))) for own, text in zip(words, texts)]
            told = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if known:
                bits = parser(known).phrases(words) * np.log2([[len(sample) + 1] for sample in known])
                chance = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
                told = ([names[at] if own else UNKNOWN for at, own in zip(bits.argmin(axis=0), lettered)],
                        np.where(lettered, chance, 0.0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(told[0], pa.string()), pa.array(told[1])],
                                             ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(judge, "doc_id long, lang_pred string, score double"))
