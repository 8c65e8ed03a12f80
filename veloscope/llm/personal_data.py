"""Personal data in texts, also when disguised, at its exact place in the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of identifiers, in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone"]


class Span(NamedTuple):
    """An identifier: code points from ``start`` up to, not including, ``end``."""

    kind: str
    start: int
    end: int
    plain: bool = True  # written openly, not only found after undoing a disguise


_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, searched from each @ outwards so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Openly written identifiers, leftmost first and without overlaps within a kind."""
    spans = [Span("email", *found) for found in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_DIGIT.findall(m[0])) <= 15:
            spans.append(Span("phone", *m.span()))
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


#: Letters of other scripts that look like Latin ones, and the Latin letters.
LOOKALIKES = dict(zip(
    "АВСЕНІЈКМОРЅТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABCEHIJKMOPSTXaeopcyxijsdqwABEZHIKMNOPTYXo"))
_UNSEEN = "­​‌‍⁠﻿"
_OTHER_CHARS = re.compile(
    "[" + "".join(LOOKALIKES) + _UNSEEN + "！-～﹒﹫‐-―−。"
    + r"]|[^\W0-9a-zA-Z_À-ɏ]")

#: A quick test that most Latin texts fail.
_BEYOND_LATIN = re.compile("[^\x00-\xac\xae-ɏ]")

_NUMBER_WORDS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
_NUMBER_WORD = re.compile("|".join(_NUMBER_WORDS), re.I)
_SPELLED = re.compile(
    r"\b(?:plus[ ,.-]{1,3})?(?:(?:%s|[0-9])[ ,.-]{1,3}){6,}(?:%s|[0-9])\b" % (("|".join(_NUMBER_WORDS),) * 2),
    re.I)
_PLUS = re.compile("plus", re.I)
#: Quick tests on the lower-cased text.
_MAYBE_SPELLED = re.compile("[^a-z](?:%s)(?![a-z])" % "|".join(_NUMBER_WORDS))
_MAYBE_SPOKEN = re.compile(r" at [a-z0-9-]+(?: dot |\.[a-z]| ?[\[({<])|[a-z0-9] dot [a-z]")

_AT = r" ?[\[({<] ?(?:at|@|arroba|arobase) ?[\])}>] ?"
_DOT = r" ?[\[({<] ?(?:dot|\.|punkt|punto|point) ?[\])}>] ?"
_AT_SIGN = re.compile(_AT, re.I)
_DOT_SIGN = re.compile(_DOT, re.I)
#: Endings that are taken for an address after a mere full stop too, and in "at the dot com".
_COMMON = r"(?:com|net|org|edu|gov|info|io|co|eu|uk|de|fr|es|it|nl)\b"
#: Longer endings that make prose an address where both signs are mere words; those of two letters do too.
_SPOKEN_ENDINGS = (
    r"(?:[a-z]{2}|com|net|org|edu|gov|mil|int|info|biz|name|pro|mobi|jobs|museum|travel|aero|coop|app|dev|xyz|online|"
    r"site|shop|store|tech|cloud|blog|club|live|news|world|email|agency|academy|photography)\b")
#: Words before "dot" that make it a spot in prose: "look at polka dot dresses".
_SPOTS = "polka|the|an?|this|that|each|every|any|one|red|blue|green|black|white|yellow|tiny|small|little|big|single"
#: "name at site dot com", any of its signs in brackets or written openly.
_SPOKEN = re.compile(
    rf"\b[a-z0-9][a-z0-9._%+-]{{0,63}}(?P<at> at (?!(?:{_SPOTS}) dot (?!{_COMMON}))|@|{_AT})"
    rf"[a-z0-9-]{{1,63}}(?:(?: dot |\.|{_DOT})[a-z0-9-]{{1,63}})*"
    rf"(?: dot {_SPOKEN_ENDINGS}|{_DOT}[a-z]{{2,63}}\b|\.{_COMMON})", re.I)
_SPOKEN_DOT = re.compile(f" dot |{_DOT}", re.I)


class Normalised:
    """A rewritten text whose every character knows the source characters it stands for."""

    def __init__(self, text: str):
        self.text = text
        self._start = np.arange(len(text))
        self._end = self._start + 1

    def rewrite(self, pattern: re.Pattern, to: Callable[[re.Match], str | list]) -> None:
        """Replace each match by a text, or by a list of (start, end, text) edits within it."""
        parts, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = to(m)
            for a, b, piece in [(*m.span(), new)] if isinstance(new, str) else new:
                parts += [self.text[done:a], piece]
                starts += [self._start[done:a], np.full(len(piece), self._start[a])]
                ends += [self._end[done:a], np.full(len(piece), self._end[b - 1])]
                done = b
        if parts:
            self.text = "".join([*parts, self.text[done:]])
            self._start = np.concatenate([*starts, self._start[done:]])
            self._end = np.concatenate([*ends, self._end[done:]])

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source range of a range of the rewritten text."""
        return int(self._start[start]), int(self._end[end - 1])


def _plain_char(m: re.Match) -> str:
    char = m[0]
    if char in LOOKALIKES:
        return LOOKALIKES[char]
    if char in _UNSEEN:
        return ""
    if "！" <= char <= "～":
        return chr(ord(char) - 0xFEE0)
    if char in "。﹒":
        return "."
    if char == "﹫":
        return "@"
    if "‐" <= char <= "―" or char == "−":
        return "-"
    digit = unicodedata.decimal(char, None)
    if digit is not None:
        return str(digit)
    plain = unicodedata.normalize("NFKC", char)  # letters in mathematical or other styles
    return plain if plain.isascii() and len(plain) == 1 else char


def _spelled_number(m: re.Match) -> str:
    words = _NUMBER_WORD.sub(lambda w: str(_NUMBER_WORDS.index(w[0].lower())), m[0])
    return ("+" if _PLUS.match(m[0]) else "") + "".join(_DIGIT.findall(words))


def _spoken_address(m: re.Match) -> list:
    dots = [(*d.span(), ".") for d in _SPOKEN_DOT.finditer(m.string, m.end("at"), m.end())]
    return [(*m.span("at"), "@"), *dots]


def undisguise(text: str) -> Normalised | None:
    """The text with its disguises undone, or None if it has none.

    In this order: lookalike letters, wide forms, other scripts' digits and unseen characters;
    numbers spelled digit by digit; spoken "at" and "dot" of addresses; "[at]" and "(dot)".
    """
    low = text.lower()
    changed = Normalised(text)
    if not text.isascii() and _BEYOND_LATIN.search(text):
        changed.rewrite(_OTHER_CHARS, _plain_char)
        low = changed.text.lower()
    if _MAYBE_SPELLED.search(" " + low):
        changed.rewrite(_SPELLED, _spelled_number)
    if _MAYBE_SPOKEN.search(low):
        changed.rewrite(_SPOKEN, _spoken_address)
    if any(c in low for c in "[({<"):
        changed.rewrite(_AT_SIGN, lambda m: "@")
        changed.rewrite(_DOT_SIGN, lambda m: ".")
    return None if changed.text == text else changed


def find_all(text: str) -> list[Span]:
    """Plain identifiers, and disguised ones that no plain one of their kind covers."""
    plain = find_plain(text)
    changed = undisguise(text)
    if changed is None:
        return plain
    ranges = {kind: [(s.start, s.end) for s in plain if s.kind == kind] for kind in KINDS}
    ends = {kind: [end for _, end in ranges[kind]] for kind in KINDS}

    def covered(kind: str, start: int, end: int) -> bool:
        """Whether a plain span covers the range, or one of another kind overlaps it."""
        for other in KINDS:  # spans of a kind don't overlap: only the first that ends later can
            at = bisect_right(ends[other], start)
            if at < len(ends[other]):
                first, last = ranges[other][at]
                if first <= start and end <= last or other != kind and first < end:
                    return True
        return False

    found = [Span(s.kind, *changed.source(s.start, s.end), False) for s in find_plain(changed.text)]
    return in_order(plain + [s for s in found if not covered(s.kind, s.start, s.end)])


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets, overlapping ones as one."""
    parts, done = [], 0
    for span in in_order(spans):
        if span.start >= done:
            parts += [text[done:span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every document, spans as an array of (kind, start, end, plain).

    Null and empty texts have no spans; repeated rows are kept and other columns ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("plain", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find_all(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)],
                                             ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind string, start long, end long, plain boolean>>")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of plain identifiers of each kind, their digest, and all spans."""
    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    return personal_data(docs).select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(span_list(plain), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["plain"])).cast("long").alias("n_disguised"),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in their texts; null texts stay null.

    A column ``n_chars`` is set to the new length.
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redact(t, find_all(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.field(at), pa.array(texts, batch.field(at).type))

    clean = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(
            F.col("text").isNotNull(), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return clean
