"""Language identification: the kernel against sets of sequences, and held-out accuracy."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from veloscope.llm import language_id
from veloscope.llm.language_id import predict_languages, presences, scaled

DOCS = "doc_id long, text string, lang string, score string, lang_pred int"
SYLLABLES = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ung", "ein", "ber"], "cc": ["éau", "oi", "ent", "ça"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def _sequences(text):
    """All sequences of one to four characters, words apart by one space and one at the end."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    joined = " ".join(words) + " " if words else ""
    return {joined[i:i + n] for n in range(1, 5) for i in range(len(joined) - n + 1)}


def test_kernel_is_the_share_of_common_sequences(monkeypatch):
    rng = random.Random(1)
    texts = [_text(rng, lang, 6) for lang in SYLLABLES] + ["Ka-ka, KA 12 to!", "", "...", "a"]
    found = presences(texts)
    sets = [_sequences(text) for text in texts]
    expected = np.array([[len(a & b) / max(1, len(a) * len(b)) ** 0.5 for b in sets] for a in sets])
    # Two sequences seldom share a cell, which changes a value by little.
    assert np.allclose(scaled(found) @ scaled(found).T, expected, atol=0.02)
    monkeypatch.setattr(language_id, "CHARS_AT_ONCE", 40)
    assert np.array_equal(presences(texts), found)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    langs = list(SYLLABLES)
    rows = [(i, _text(rng, langs[i % 3], rng.choice([3, 40, 400])), langs[i % 3], "x", 1) for i in range(240)]
    rows += [(500, None, "aa", "x", 1), (501, "", None, "x", 1), (502, "12 !?", "bb", "x", 1),
             (503, _text(rng, "bb", 30_000), None, "x", 1), (504, "x" * 300_000, None, "x", 1)]
    return spark.createDataFrame(rows + rows[:2], DOCS)


def test_held_out_texts_get_their_language(docs):
    held_out = F.col("doc_id") % 4 == 0
    found = predict_languages(docs, ~held_out)
    rows = found.collect()
    assert found.columns == ["doc_id", "lang_pred", "score"] and len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert all(by_id[i].lang_pred == list(SYLLABLES)[i % 3] for i in range(0, 240, 4))
    assert [(by_id[i].lang_pred, by_id[i].score) for i in (500, 501, 502)] == [("und", 0.0)] * 3
    assert by_id[503].lang_pred == "bb" and by_id[504].lang_pred in SYLLABLES
    assert all(0 <= r.score <= 1 for r in rows)


def test_nothing_learned_leaves_languages_undecided(docs):
    assert {r.lang_pred for r in predict_languages(docs.limit(5), F.lit(False)).collect()} == {"und"}
    assert predict_languages(docs.limit(0), F.lit(True)).collect() == []
