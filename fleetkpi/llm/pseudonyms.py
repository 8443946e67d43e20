"""Pseudonyms for personal data that keep its format and link equal values across documents."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkpi.llm.common import small_batches

DIGIT = re.compile(r"\d")
# Characters that numbers can hold; no value reaches across any other.
RUN = re.compile(r"[\dA-Z+(][\dA-Z ()./+-]{5,}")
START = re.compile(r"(?<![\w.+])(?=[\d+(]|[A-Z]{2}\d{2})")
GROUP, STEP = re.compile(r"\w+"), re.compile(r"\w+|.")
# Cards are written in one piece, in groups of four or as 4, 6 and 5 digits.
CARD = re.compile(r"\d{13,19}|\d{4}([ -])(?:\d{4}\1){2}\d{1,4}(?:\1\d{1,3})?|\d{4}([ -])\d{6}\2\d{4,5}")
FORMS = {kind: re.compile(f"(?:{form})(?!\\w|[.-]\\d)") for kind, form in {
    "date": r"[12]\d{3}-[01]\d-[0-3]\d|[0-3]?\d(?P<mark>[./-])[0-3]?\d(?P=mark)[12]\d{3}",
    "address": r"\d{1,3}(?:\.\d{1,3}){3}",
    "social": r"\d{3}-\d{2}-\d{4}",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
             r"|\(\d{2,4}\) ?\d{3,4}[ .-]?\d{3,4}|0?\d{2,4}[ .-]\d{3,4}[ .-]\d{3,4}",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
}.items()}
MAIL = re.compile(r"(?P<mail>(?<![\w.%+-])[\w.%+-]+(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))")
CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099


class Permutation:
    """Keyed permutation of the numbers below any bound: a Feistel network that walks on until it is back in range."""

    def __init__(self, key: bytes, rounds: int = 8):
        self.key, self.rounds = hashlib.blake2b(key, digest_size=32).digest(), rounds

    def _mix(self, kind: str, turn: int, half: int, bound: int) -> int:
        said = f"{kind}|{turn}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(said, key=self.key, digest_size=32).digest()) % bound

    def __call__(self, kind: str, value: int, bound: int, fits: Callable[[int], bool] = lambda _: True,
                 back: bool = False) -> int:
        """The pseudonym of ``value`` among the numbers below ``bound`` that fit; with ``back``, the original."""
        left = math.isqrt(max(0, bound - 1)) + 1
        right = -(-bound // left)
        kind = f"{kind}|{bound}"
        while True:
            a, b = divmod(value, right)
            for turn in range(self.rounds)[::-1 if back else 1]:
                sign = -1 if back else 1
                if turn % 2:
                    b = (b + sign * self._mix(kind, turn, a, right)) % right
                else:
                    a = (a + sign * self._mix(kind, turn, b, left)) % left
            value = a * right + b
            if value < bound and fits(value):
                return value


def luhn_digit(payload: str) -> str:
    """Check digit that makes a card number valid."""
    doubled = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(reversed(payload)))
    return str(-doubled % 10)


def account_check(country: str, number: str) -> str:
    """Check digits of an international account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in number + country + '00')) % 97:02d}"


def card_end(text: str, start: int) -> int | None:
    """Where a valid card number from ``start`` on ends, if there is one.

    Shorter endings go first, since a card is followed by its expiry or another
    number more often than it has more than 16 digits.
    """
    run, digits = CARD.match(text, start), ""
    for group in GROUP.finditer(text, start, run.end()) if run else ():
        digits += group.group()
        if len(digits) > 19:
            break
        if (len(digits) >= 13 and luhn_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1
                and not re.match(r"\w|\.\d", text[group.end():group.end() + 2])):
            return group.end()
    return None


def refill(shape: str, characters: str) -> str:
    """``shape`` with its letters and digits replaced in order; spaces and marks stay."""
    left = iter(characters)
    return "".join(next(left) if c.isalnum() else c for c in shape)


class Pseudonymiser:
    """Replaces validated values by others of the same format; the same key restores them."""

    def __init__(self, key: bytes, back: bool = False):
        self.permute, self.back = Permutation(key), back

    def _letters(self, kind: str, text: str) -> str:
        """Permutes a string among all strings with the same classes of characters in the same places."""
        sets = [next((s for s in CLASSES if c in s), c) for c in text]
        value = 0
        for c, own in zip(text, sets):
            value = value * len(own) + own.index(c)
        bound = math.prod(map(len, sets))
        value = self.permute(kind + re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text))), value, bound,
                             back=self.back)
        out = []
        for own in reversed(sets):
            value, at = divmod(value, len(own))
            out.append(own[at])
        return "".join(reversed(out))

    def _date(self, text: str) -> str | None:
        parts = [int(part) for part in re.split(r"\D", text)]
        order = (0, 1, 2) if len(text.split("-")[0]) == 4 else (2, 1, 0) if parts[1] <= 12 else (2, 0, 1)
        try:
            day = dt.date(*[parts[i] for i in order]).toordinal() - FIRST_DAY
        except ValueError:
            return None
        if not 0 <= day < DAYS:
            return None
        # A date that can only be read month first becomes another of that sort.
        fits = (lambda n: dt.date.fromordinal(n + FIRST_DAY).day > 12) if order == (2, 0, 1) else (lambda n: True)
        new = dt.date.fromordinal(self.permute("date" + str(order == (2, 0, 1)), day, DAYS, fits, self.back) + FIRST_DAY)
        values = dict(zip(order, (new.year, new.month, new.day)))
        padded = not re.search(r"(?<!\d)[1-9](?!\d)", text)
        marks = re.findall(r"\D", text)
        return marks[0].join(f"{values[i]:02d}" if padded else str(values[i]) for i in range(3))

    def replace(self, kind: str, text: str) -> str | None:
        """The pseudonym of a value, or None if it isn't a valid value of its kind."""
        digits = re.sub(r"\W", "", text)
        if kind == "date":
            return self._date(text)
        if kind == "address":
            parts = [int(part) for part in text.split(".")]
            if max(parts) > 255 or any(str(n) != part for n, part in zip(parts, text.split("."))):
                return None
            new = self.permute(kind, int.from_bytes(bytes(parts)), 1 << 32, back=self.back)
            return ".".join(map(str, new.to_bytes(4)))
        if kind == "social":
            fits = lambda n: n // 10 ** 6 not in (0, 666) and n < 9 * 10 ** 8 and n // 10 ** 4 % 100 > 0 and n % 10 ** 4 > 0
            if not fits(int(digits)):
                return None
            return refill(text, f"{self.permute(kind, int(digits), 10 ** 9, fits, self.back):09d}")
        if kind == "card":
            if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
                return None
            payload = self._letters(kind, digits[:-1])
            return refill(text, payload + luhn_digit(payload))
        if kind == "phone":
            if not 7 <= len(digits) <= 15:
                return None
            country = re.match(r"\+(\d{1,3})(?=[ .(-])", text)
            kept = country[1] if country else ""
            return refill(text, kept + self._letters(kind + kept, digits[len(kept):]))
        if kind == "account":
            if account_check(digits[:2], digits[4:]) != digits[2:4]:
                return None
            number = self._letters(kind, digits[4:])
            return refill(text, digits[:2] + account_check(digits[:2], number) + number)
        return self._letters(kind, text)

    def _value(self, text: str, start: int) -> tuple[str, int, int] | None:
        """Kind, start and end of the valid value that begins at ``start``."""
        card = card_end(text, start)
        for kind, form in FORMS.items():
            # A first group of fewer than four digits is rather a phone number than a card.
            if kind == "phone" and card and GROUP.match(text, start).end() - start >= 4:
                return "card", start, card
            longest = form.match(text, start)
            # What follows a value can look like a part of it, so shorter endings are tried too.
            for group in reversed(list(GROUP.finditer(text, start, longest.end()))) if longest else ():
                end = group.end()
                whole = end == longest.end() or (form.fullmatch(text, start, end)
                                                 and not re.match(r"[.-]\d", text[end:end + 2]))
                if whole and self.replace(kind, text[start:end]) is not None and not (
                        kind == "phone" and any(card_end(text, later.start()) for later in
                                                GROUP.finditer(text, GROUP.search(text, start).end(), end))):
                    return kind, start, end
        return ("card", start, card) if card else None

    def _values(self, text: str) -> list[tuple[str, int, int]]:
        """Kinds, starts and ends of all valid numbers; after a failure the search goes on at the next group."""
        out, at = [], 0
        while begin := START.search(text, at):
            value = self._value(text, begin.start())
            out += [value] if value else []
            at = value[2] if value else STEP.match(text, begin.start()).end()
        return out

    def _spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Kinds, starts and ends of all valid values, from left to right."""
        free, mails = 0, [m.span() for m in MAIL.finditer(text)] if "@" in text else []
        for start, end in [*mails, (len(text), len(text))] if DIGIT.search(text) else mails:
            for run in RUN.finditer(text, free, start):
                if DIGIT.search(run.group()):
                    # One character more on each side shows whether a value ends there.
                    first = max(0, run.start() - 1)
                    yield from ((kind, first + a, first + b) for kind, a, b in self._values(text[first:run.end() + 1]))
            if start < end:
                yield "mail", start, end
            free = end

    def document(self, text: str, spans: Iterable[Mapping] | None = None) -> tuple[str, list[dict]]:
        """The text with all valid values replaced, and the replaced spans in the new text.

        ``spans`` says where the values are, as an earlier call returned it.
        """
        known = self._spans(text) if spans is None else [(span["kind"], span["start"], span["end"]) for span in spans]
        out, places, at, length = [], [], 0, 0
        for kind, first, last in known:
            before, new = text[at:first], self.replace(kind, text[first:last])
            start = length + len(before)
            length = start + len(new)
            out += [before, new]
            places.append({"start": start, "end": length, "kind": kind})
            at = last
        return "".join(out) + text[at:], places


def pseudonymised(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, ``spans`` of these in the new text, and their number ``replaced``.

    Replaces mail names, phone, card, account and social security numbers,
    network addresses and dates, if their check digits or ranges are valid.
    Under one key equal values get equal pseudonyms in all documents, and
    different values of one format get different ones, whatever stands beside
    them. With ``back`` the same key restores the originals: exactly where
    ``docs`` has the column ``spans`` of the earlier result, else by looking for
    values anew, which can go wrong where numbers stand side by side.

    A null text stays null without spans. Whole texts are read, repeated rows
    get equal results, other columns are not read, and an empty table gives an
    empty result.
    """
    known = back and "spans" in docs.columns

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pseudonymiser(key, back)
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in small_batches(batches):
            places = batch.column("spans").to_pylist() if known else [None] * batch.num_rows
            done = [(None, []) if text is None else own.document(text, spans)
                    for text, spans in zip(batch.column("text").to_pylist(), places)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([text for text, _ in done], pa.string()),
                 pa.array([spans for _, spans in done], span), pa.array([len(spans) for _, spans in done], pa.int32())],
                ["doc_id", "text", "spans", "replaced"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *["spans"] * known)
            .mapInArrow(replace, "doc_id long, text string, spans array<struct<start:int,end:int,kind:string>>, replaced int"))
