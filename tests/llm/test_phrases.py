"""Phrase mining against a count of every phrase, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from veloscope.llm.phrases import collocations, phrase_counts

DOCS = "doc_id long, text string, lang string, n string, w1 int"


def _texts(rng, count):
    """Prose of few words, so that phrases repeat, with stock phrases and odd separators."""
    stock = ["New  York city", "kind of", "as far as\tI can see", "naïve Bayes"]
    words = "the a of in run runs Far see city é  x".split(" ")
    for _ in range(count):
        parts = [rng.choice(stock) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        yield "".join(part + rng.choice([" ", " ", " ", "\t", ". ", ",", "\n", "!?"]) for part in parts)


def _all_phrases(rows):
    counts: dict = {}
    for _, text, lang, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[()] += len(words)
            found.update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    return counts


def _expected(rows, least, top):
    out = []
    for lang, f in _all_phrases(rows).items():
        often = {p for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p in often:
            longer = (q for q in often if len(q) > len(p) and f[q] >= f[p])
            if any(q[i:i + len(p)] == p for q in longer for i in range(len(q) - len(p) + 1)):
                continue
            score, _, left, right = min(
                (1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, f[()], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_phrases_match_a_count_of_all(spark):
    rng = random.Random(3)
    rows = [(i, t, rng.choice(["en", "de", None]), "x", 1) for i, t in enumerate(_texts(rng, 400))]
    rows += [(900, None, "en", "x", 1), (901, "", "fr", "x", 1)] + [rows[7]] * 30
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for least, top in ((20, 1000), (5, 40)):
        found = sorted(tuple(r) for r in collocations(docs, least, top).collect())
        assert found == _expected(rows, least, top)
        assert {r[0] for r in found} == {"en", "de", "und"}


def test_every_reported_frequency_is_exact(spark):
    rng = random.Random(4)
    rows = [(i, t, "en", "x", 1) for i, t in enumerate(_texts(rng, 100))]
    brute = _all_phrases(rows)["en"]
    found = {tuple(r.words): r.f for r in phrase_counts(spark.createDataFrame(rows, DOCS), 8).collect()}
    assert {p: a for p, a in brute.items() if a >= 8 or len(p) < 2} == {
        p: a for p, a in found.items() if a >= 8 or len(p) < 2}


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []
