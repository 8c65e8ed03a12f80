"""The whole chain from raw documents to a mixed sequence, on small made-up tables with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng, words):
    return " ".join("".join(rng.choices(["ba", "ko", "ri", "tu", "me", "la", "so"], k=rng.randint(2, 4)))
                    for _ in range(words))


@pytest.fixture()
def run(spark, tmp_path):
    def run(texts, items, labels):
        rows = [(i, t, "en", None if k % 5 == 0 else f"s{k % 2}", len(t or "")) for k, (i, t) in enumerate(texts)]
        spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
            str(tmp_path / "labels.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path))

    return run


def test_every_row_meets_its_stage(run):
    rng = random.Random(9)
    good = [_prose(rng, 90) for _ in range(20)]
    alone, shared, leak = _prose(rng, 90), _prose(rng, 90), f"{_prose(rng, 12)}? {_prose(rng, 7)}."
    texts = [
        *enumerate(good), (5, good[5]),  # the repeated row stays with the first
        (30, good[0]), (None, good[1]),  # copies
        (None, alone), (None, shared), (None, shared),
        (31, f"{_prose(rng, 60)} {leak} so"), (None, f"{_prose(rng, 60)} {leak} la"),
        (32, f"{good[7]} {_prose(rng, 90)} jo@mail.com"), (None, f"{_prose(rng, 90)} jo [at] mail [dot] com"),
        (33, None), (34, ""), (None, None), (35, "too short"), (None, "too short")]
    mixed = run(texts, [(1, leak), (None, "so"), (2, None)], [(i, 1, 0) for i in range(20)] + [(None, 0, 0)])
    assert mixed.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    first = [r for r in mixed.collect() if r["pass"] == 1]
    assert Counter(r.doc_id for r in first if r.doc_id is not None) == Counter([*range(20), 5, 32])
    unnamed = sorted(r.text for r in first if r.doc_id is None)
    assert len(unnamed) == 3 and {alone, shared} < set(unnamed)
    hidden = [r for r in first if r.text.endswith(" <EMAIL>")]
    assert len(hidden) == 2 and all(r.n_chars == len(r.text) for r in first)


def test_empty_tables_pass_all_stages(run):
    assert run([], [], []).collect() == []
