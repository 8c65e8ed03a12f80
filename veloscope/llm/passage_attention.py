"""Document quality from its passages: gated attention learned from document labels alone."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloscope.llm.sampling import labelled_sample

PASSAGE_WORDS = 64
#: Labelled documents used for fitting, at most.
FIT_ROWS = 10_000
HIDDEN, ATTENTION, EPOCHS, BATCH, RATE = 24, 12, 30, 128, 0.01

#: Byte classes whose shares describe a passage: every ASCII mark on its own, digits, capitals,
#: small letters and bytes beyond ASCII.
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_CLASSES = np.zeros((256, len(_MARKS) + 4), np.float32)
_CLASSES[_MARKS, range(len(_MARKS))] = 1
_CLASSES[48:58, -4] = _CLASSES[65:91, -3] = _CLASSES[97:123, -2] = _CLASSES[128:, -1] = 1
FEATURES = _CLASSES.shape[1] + 4


def encode_passages(text: bytes | None) -> np.ndarray:
    """One row of features for every passage of PASSAGE_WORDS words; an empty text has one of zeros."""
    words = (text or b"").split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), np.float32)
    counts = np.zeros((len(out), 256), np.float32)
    seen: set[bytes] = set()
    for k in range(0, len(words), PASSAGE_WORDS):
        part = words[k:k + PASSAGE_WORDS]
        own = set(part)
        row = k // PASSAGE_WORDS
        counts[row] = np.bincount(np.frombuffer(b"".join(part), np.uint8), minlength=256)
        out[row, -4:] = (math.log1p(len(part)), math.log(counts[row].sum() / len(part)),
                         len(own) / len(part), len(own & seen) / len(own))
        seen |= own
    size = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    out[:, :-4] = np.sqrt(counts @ _CLASSES / size)
    return out


class AttentionModel:
    """Scores bags of passages: encode, weigh by gated attention, classify the weighted mean."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        shapes = {"encode": (FEATURES, HIDDEN), "shift": (HIDDEN,), "content": (HIDDEN, ATTENTION),
                  "gate": (HIDDEN, ATTENTION), "attend": (ATTENTION,), "classify": (HIDDEN,), "bias": (1,)}
        self.weights = {n: rng.normal(0, 1 / math.sqrt(s[0]), s) for n, s in shapes.items()}

    def _forward(self, passages: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> tuple:
        w = self.weights
        hidden = np.tanh(passages @ w["encode"] + w["shift"])
        content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
        energy = (content * gate) @ w["attend"]
        share = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        share /= np.add.reduceat(share, starts)[bag]
        pooled = np.add.reduceat(share[:, None] * hidden, starts)
        return hidden, content, gate, share, pooled, _sigmoid(pooled @ w["classify"] + w["bias"])

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """Probability of the label 1 for each document."""
        sizes = np.array([len(b) for b in bags])
        passages = (np.concatenate(bags) - self.mean) / self.scale
        return self._forward(passages, np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes))[-1]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, seed: int = 2) -> AttentionModel:
        """Adam on the cross-entropy of the document labels, over whole documents."""
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(axis=0), every.std(axis=0) + 1e-3
        rng = np.random.default_rng(seed)
        first = {n: np.zeros_like(v) for n, v in self.weights.items()}
        second = {n: np.zeros_like(v) for n, v in self.weights.items()}
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), BATCH):
                chosen = order[at:at + BATCH]
                step += 1
                for n, g in self._gradient([bags[i] for i in chosen], labels[chosen]).items():
                    first[n] += 0.1 * (g - first[n])
                    second[n] += 0.001 * (g * g - second[n])
                    self.weights[n] -= RATE * (first[n] / (1 - 0.9**step)) / (
                        np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradient(self, bags: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        sizes = np.array([len(b) for b in bags])
        starts, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
        passages = (np.concatenate(bags) - self.mean) / self.scale
        hidden, content, gate, share, pooled, score = self._forward(passages, starts, bag)
        error = (score - labels) / len(bags)
        to_pooled = np.outer(error, w["classify"])[bag]
        to_share = (hidden * to_pooled).sum(axis=1)
        to_energy = share * (to_share - np.add.reduceat(share * to_share, starts)[bag])
        to_both = np.outer(to_energy, w["attend"])
        to_content = to_both * gate * (1 - content**2)
        to_gate = to_both * content * gate * (1 - gate)
        to_hidden = (share[:, None] * to_pooled + to_content @ w["content"].T + to_gate @ w["gate"].T) * (
            1 - hidden**2)
        out = {"encode": passages.T @ to_hidden, "shift": to_hidden.sum(axis=0),
               "content": hidden.T @ to_content, "gate": hidden.T @ to_gate,
               "attend": (content * gate).T @ to_energy, "classify": pooled.T @ error,
               "bias": error.sum(keepdims=True)}
        return {n: g + 1e-4 * w[n] for n, g in out.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_attention(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AttentionModel:
    """A model of ``labels.quality``; only the features of the sampled documents reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = [encode_passages(t.as_py()).ravel() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(flat, pa.list_(pa.float32()))],
                ["doc_id", "quality", "passages"])

    sample = labelled_sample(docs, labels, ["quality"], fit_rows)
    rows = sample.select("doc_id", F.col("quality").cast("int"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, quality int, passages array<float>").toPandas()
    model = AttentionModel()
    if not len(rows):
        return model
    rows = rows.sort_values("doc_id", kind="stable")
    bags = [np.asarray(p, np.float32).reshape(-1, FEATURES) for p in rows["passages"]]
    return model.fit(bags, rows["quality"].to_numpy(float))


def quality_scores(docs: DataFrame, labels: DataFrame, training: Column,
                   threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) of every document.

    ``score`` is the probability that the document is of good quality (label 1), learned from
    the labelled documents for which ``training`` holds; ``predicted`` is 1 from ``threshold``.
    All passages of a text count. Null and empty texts are one passage without words; repeated
    rows are scored one by one. Without usable labels the scores of an unfitted model say nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_attention(docs, labels.where(training)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score([encode_passages(t.as_py()) for t in batch.column(1)[k:k + 256]])
                      for k in range(0, batch.num_rows, 256)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, score double").withColumn(
            "predicted", (F.col("score") >= threshold).cast("int"))
