"""Text column builders: file-safe slugs, folded names, plain decimal labels."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters replaced before decomposition because they have no canonical decomposition.
SLUG_PRE_REPLACE = {"Ł": "L", "ł": "l", "ß": "ss", " ": "_", "/": "_"}

# Unicode white space, including the separators Python's str.split() treats as space.
_WS = r"(?U)[\s\x1c-\x1f]"


@lru_cache(maxsize=1)
def _decomposition_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Characters whose canonical decomposition (NFD) keeps ASCII letters.

    Returns the ``translate`` source and target strings for one-letter results, and the
    pairs whose decomposition keeps several ASCII characters. Built from ``unicodedata``.
    """
    src, dst, multi = [], [], []
    for ch, rep in SLUG_PRE_REPLACE.items():
        if len(rep) == 1:
            src.append(ch)
            dst.append(rep)
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if ch in SLUG_PRE_REPLACE:
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        kept = decomposed.encode("ascii", "ignore").decode("ascii")
        if len(kept) == 1:
            src.append(ch)
            dst.append(kept)
        elif len(kept) > 1:
            multi.append((ch, kept))
    return "".join(src), "".join(dst), tuple(multi)


def ascii_slug(col: Column | str) -> Column:
    """File-safe ASCII slug: Ł→L, ł→l, ß→ss, space and '/'→'_', then NFD with non-ASCII dropped.

    Case and other punctuation are kept; letters without a decomposition (such as ø) vanish.
    """
    c = F.col(col) if isinstance(col, str) else col
    src, dst, multi = _decomposition_tables()
    for ch, rep in SLUG_PRE_REPLACE.items():
        if len(rep) > 1:
            c = F.replace(c, F.lit(ch), F.lit(rep))
    for ch, rep in multi:
        c = F.replace(c, F.lit(ch), F.lit(rep))
    c = F.translate(c, src, dst)
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def ascii_slug_py(text: str) -> str:
    """The same slug in plain Python, for labels computed on the driver (paths)."""
    for ch, rep in SLUG_PRE_REPLACE.items():
        text = text.replace(ch, rep)
    return unicodedata.normalize("NFD", text).encode("ascii", "ignore").decode("ascii")


def trim_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def fold_name(col: Column | str) -> Column:
    """Fold a place name for matching: trim, one space per white-space run, Unicode lower case."""
    c = trim_space(col)
    return F.lower(F.regexp_replace(c, rf"{_WS}+", " "))


# Digits that always tell a double apart from its neighbours, and one to spare for rounding.
DOUBLE_DIGITS = 18


def plain_decimal(col: Column | str) -> Column:
    """Shortest plain decimal (no exponent) that reads back as the same double: 50.0 → '50.0'.

    The value is printed with 1, 2, ... significant digits (correctly rounded, at least one
    decimal place) and the first text that parses back to the same double is kept.
    Everything stays a JVM expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    v = c.cast("double")
    size = F.coalesce(F.floor(F.log10(F.abs(v))), F.lit(0))
    places = [F.greatest(F.lit(k) - size, F.lit(1)).cast("string") for k in range(DOUBLE_DIGITS)]
    candidates = [F.call_function("format_string", F.concat(F.lit("%."), p, F.lit("f")), v) for p in places]
    exact = [F.when(t.cast("double") == v, t) for t in candidates]
    return F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string")).otherwise(
        F.coalesce(*exact, candidates[-1]))


def lat_lon_label(lat: Column | str, lon: Column | str) -> Column:
    """'lat, lon' label of a point, each number as its shortest plain decimal."""
    return F.concat(plain_decimal(lat), F.lit(", "), plain_decimal(lon))
