"""Toxicity categories predicted one after the other, each knowing the earlier predictions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloscope.llm.sampling import labelled_sample

#: Labelled documents used for fitting, at most, and words that the models look at.
FIT_ROWS = 10_000
MODEL_WORDS = 200
FOLDS = 5
STRIP = b".,;:!?\"'()[]{}|*#$%&<>"


def word_set(text: bytes | None) -> set[bytes]:
    """The different words of a text, A-Z in lower case, without marks around them."""
    return {w.strip(STRIP) for w in set((text or b"").lower().split())}


def telling_words(sample: DataFrame, categories: list[str], most: int = MODEL_WORDS) -> list[bytes]:
    """The words whose presence tells most about any category, by the chi-square statistic.

    Every task adds up the documents of each word before the shuffle.
    """
    names = ["n", *categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter() for _ in names]
            flags = [c.to_pylist() for c in batch.columns[1:]]
            for row, text in enumerate(batch.column(0)):
                words = word_set(text.as_py())
                counts[0].update(words)
                for count, flag in zip(counts[1:], flags):
                    if flag[row]:
                        count.update(words)
            words = list(counts[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)],
                ["word", *names])

    schema = ", ".join(["word binary", *(f"`{n}` long" for n in names)])
    total = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    tests = []
    for category in categories:
        share = (total[category] or 0) / max(total["n"], 1)
        expected = F.col("n") * share
        tests.append((F.col(category) - expected) ** 2 / F.greatest(expected * (1 - share), F.lit(1e-9)))
    counted = (
        sample.select(F.col("text").cast("binary"), *[F.col(c).cast("int") for c in categories])
        .mapInArrow(run, schema).groupBy("word").agg(*[F.sum(n).alias(n) for n in names])
        .where("n >= 3")
    )
    best = counted.orderBy(F.greatest(*tests, F.lit(0.0)).desc(), "word").limit(most)
    return sorted(bytes(r["word"]) for r in best.select("word").collect())


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 25) -> np.ndarray:
    """Logistic regression with an intercept as last weight, by Newton steps with a small ridge."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(float)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = _sigmoid(x @ weights)
        slope = x.T @ (chance - y) + ridge * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(ridge)
        move = np.linalg.solve(curve, slope)
        weights -= move * min(1.0, 5.0 / max(np.abs(move).max(), 1e-12))
        if np.abs(move).max() < 1e-4:
            break
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ClassifierChain:
    """Linear models of the categories in order; each also sees the probabilities before it."""

    def __init__(self, words: list[bytes], categories: list[str]):
        self.categories = categories
        self.number = {w: i for i, w in enumerate(words)}
        self.models: list[np.ndarray] = []

    def features(self, texts: list[bytes | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.number)), np.float32)
        for row, text in enumerate(texts):
            out[row, [self.number[w] for w in word_set(text) & self.number.keys()]] = 1
        return out

    def fit(self, x: np.ndarray, labels: np.ndarray) -> ClassifierChain:
        """Later models learn from probabilities for documents that the earlier model had not seen."""
        fold = np.arange(len(x)) % FOLDS
        for y in labels.T:
            self.models.append(fit_linear(x, y))
            unseen = np.zeros((len(x), 1), np.float32)
            for k in range(FOLDS):
                out = fold == k
                unseen[out, 0] = _apply(fit_linear(x[~out], y[~out]), x[out])
            x = np.hstack([x, unseen])
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities, a column for each category."""
        words = x.shape[1]
        for model in self.models:
            x = np.hstack([x, _apply(model, x)[:, None].astype(np.float32)])
        return x[:, words:].astype(float)


def _apply(model: np.ndarray, x: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ model[:-1] + model[-1])


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str],
              fit_rows: int = FIT_ROWS) -> ClassifierChain:
    """A chain fitted on at most ``fit_rows`` labelled documents; only word hits reach the driver."""
    sample = labelled_sample(docs, labels, categories, fit_rows)
    chain = ClassifierChain(telling_words(sample, categories), categories)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [[chain.number[w] for w in word_set(t.as_py()) & chain.number.keys()]
                    for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hits, pa.list_(pa.int32())), *batch.columns[1:]],
                ["hits", "doc_id", *categories])

    schema = ", ".join(["hits array<int>", "doc_id long", *(f"`{c}` int" for c in categories)])
    rows = sample.select(F.col("text").cast("binary"), "doc_id", *[F.col(c).cast("int") for c in categories]) \
        .mapInArrow(run, schema).toPandas().sort_values("doc_id", kind="stable")
    x = np.zeros((len(rows), len(chain.number)), np.float32)
    for row, hits in enumerate(rows["hits"]):
        x[row, np.asarray(hits, np.int64)] = 1
    return chain.fit(x, rows[categories].to_numpy(float))


def toxicity_scores(docs: DataFrame, labels: DataFrame, categories: list[str],
                    threshold: float = 0.5, fit_rows: int = FIT_ROWS) -> DataFrame:
    """(doc_id, score, flagged, p_<category>...) of every document.

    ``labels`` holds doc_id and one 0/1 column for each category, in the order of the chain; the
    last one is the overall verdict, whose probability is ``score``. Null and empty texts have no
    words and get the models' prior; repeated rows are scored one by one; labels with a null are
    not used. Without usable labels every probability is a half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_chain(docs, labels, categories, fit_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                found = shared.value.predict(shared.value.features(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(p) for p in found.T)],
                    ["doc_id", *(f"p_{c}" for c in categories)])

    schema = ", ".join(["doc_id long", *(f"`p_{c}` double" for c in categories)])
    last = F.col(f"p_{categories[-1]}")
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema).select(
        "doc_id", last.alias("score"), (last >= threshold).alias("flagged"), *[f"p_{c}" for c in categories])
