"""The language of a text, by a string kernel.

Two texts are alike to the degree that the same character sequences of one to four letters are
present in both (a blended spectrum of presences, scaled to length one). A bounded sample of labelled
texts is compared with fewer landmark texts from it (the Nyström approximation), and kernel ridge
regression learns one function per language against the rest. Such a function weighs the sequences
of the landmarks, so texts are scored in batches by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veloscope.session import Scratch

LONGEST = 4
#: Character sequences are told apart by a hash of this many values.
CELLS = 2**15
#: Labelled texts to learn from and landmarks among them, in all; both are shared evenly by the languages.
SAMPLE = 3000
LANDMARKS = 600
RIDGE = 1e-3
#: Texts compared at once, and characters of them read at once.
TEXTS_AT_ONCE = 256
CHARS_AT_ONCE = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, the code point of its small letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            small = char.lower()
            table[point] = ord(small) if len(small) == 1 else point
    return table


def presences(texts: list[str]) -> np.ndarray:
    """One row per text, true in the cell of every sequence of one to four characters that it holds.

    Letters count as small ones, and whatever lies between words as a single space. Whole texts are
    read, in overlapping stretches of bounded length.
    """
    found = np.zeros((len(texts), CELLS), bool)
    stretches, size = [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text), CHARS_AT_ONCE):
            end = start + CHARS_AT_ONCE
            stretches.append((row, text[max(start - 4 * LONGEST, 0):end], end >= len(text)))
            size += len(stretches[-1][1])
            if size >= CHARS_AT_ONCE:
                _mark(found, stretches)
                stretches, size = [], 0
    _mark(found, stretches)
    return found


def _mark(found: np.ndarray, stretches: list[tuple[int, str, bool]]) -> None:
    """Mark the sequences of stretches (row, text, whether the text ends there)."""
    if not stretches:
        return
    joined = "".join(text + "\n" for _, text, _ in stretches)
    # Sequences lie within one run; the break after a stretch belongs to it only at the text's end.
    runs = np.repeat(np.arange(2 * len(stretches)), [n for _, text, _ in stretches for n in (len(text), 1)])
    ends = np.repeat([end for *_, end in stretches], 2)
    runs -= (runs % 2) & ends[runs]
    row_of = np.repeat([row for row, *_ in stretches], 2)
    points = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    word = points != 0
    keep = word.copy()
    keep[1:] |= word[:-1]  # the first character after a word stands for all up to the next
    points, runs = points[keep].astype(np.uint64), runs[keep]
    rows = row_of[runs]
    flat = found.reshape(-1)
    code = np.zeros(len(points), np.uint64)
    for length in range(1, LONGEST + 1):
        last = len(points) - length + 1
        if last <= 0:
            break
        code = code[:last] * np.uint64(0x100000001B3) + points[length - 1:] + np.uint64(length)
        cell = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(CELLS)
        same = runs[:last] == runs[length - 1:]
        flat[rows[:last][same] * CELLS + cell[same].astype(np.int64)] = True


def scaled(found: np.ndarray) -> np.ndarray:
    """Presence rows as vectors of length one; rows without any stay zero."""
    n = found.sum(1, keepdims=True)
    return np.divide(found, np.sqrt(np.maximum(n, 1), dtype=np.float32), dtype=np.float32)


def _unpacked(bits: np.ndarray) -> np.ndarray:
    return scaled(np.unpackbits(bits, axis=1).view(bool))


def fit(bits: np.ndarray, langs: np.ndarray, landmarks: int) -> tuple[list[str], np.ndarray]:
    """The languages and, per language, a weight for every cell, and last a constant.

    ``bits`` holds the packed presences of a text in each row; all are compared with the first
    ``landmarks`` ones. Only the landmarks are unpacked for good.
    """
    names = sorted(set(langs))
    marks = _unpacked(bits[:landmarks])
    among = (marks @ marks.T).astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    usable = values > 1e-6 * values[-1]
    whiten = vectors[:, usable] / np.sqrt(values[usable])
    alike = [_unpacked(bits[i:i + TEXTS_AT_ONCE]) @ marks.T for i in range(0, len(bits), TEXTS_AT_ONCE)]
    mapped = np.vstack(alike).astype(np.float64) @ whiten
    mapped = np.hstack([mapped, np.ones((len(mapped), 1))])
    target = (np.asarray(langs)[:, None] == np.asarray(names)).astype(np.float64)
    # Every language weighs the same, however many of its texts there are.
    share = 1 / (target.sum(0) * len(names))
    weighted = mapped * (target @ share)[:, None]
    ridge = RIDGE * np.eye(mapped.shape[1])
    ridge[-1, -1] = 1e-9
    solved = np.linalg.solve(mapped.T @ weighted + ridge, weighted.T @ target)
    weights = marks.T @ (whiten @ solved[:-1]).astype(np.float32)
    return names, np.vstack([weights, solved[-1:]]).astype(np.float32)


def _sample(docs: DataFrame, learn: Column, rows: int, scratch: Scratch) -> DataFrame:
    """(lang, place, text) of at most ``rows`` labelled texts, the same number of each language if it has them.

    Texts come in the order of a hash. Only about twice the needed ones of each language are ranked.
    """
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    known = known.select("doc_id", "lang", "text", F.xxhash64("doc_id", "text").alias("order"))
    sizes = scratch.save(known.groupBy("lang").agg(F.count("*").alias("texts")).orderBy(F.desc("texts"), "lang").limit(rows))
    each = max(1, rows // max(1, sizes.count()))
    fraction = F.lit(2.0 * each + 50) / F.col("texts")
    drawn = known.join(F.broadcast(sizes), "lang").where(F.shiftrightunsigned("order", 11) / F.lit(2.0**53) < fraction)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "doc_id"))
    return drawn.withColumn("place", place).where(F.col("place") <= each).select("lang", "place", "text")


def _presence_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            bits = np.packbits(presences(part.column(2).to_pylist()), axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([row.tobytes() for row in bits])], ["lang", "place", "bits"])


def learn_languages(docs: DataFrame, learn: Column, sample: int = SAMPLE,
                    landmarks: int = LANDMARKS) -> tuple[list[str], np.ndarray]:
    """The languages of the labelled texts that ``learn`` selects, and the weights of their cells.

    Not more than ``sample`` texts are fitted, on the driver, as 4 KB of bits each. Without any, no
    language is known.
    """
    scratch = Scratch(docs.sparkSession, "language-sample")
    chosen = _sample(docs, learn, sample, scratch)
    rows = chosen.mapInArrow(_presence_bits, "lang string, place int, bits binary").toPandas()
    scratch.drop_all()
    if rows.empty:
        return [], np.zeros((CELLS + 1, 0), np.float32)
    rows = rows.sort_values(["place", "lang"], ignore_index=True)
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -1)
    return fit(bits, rows["lang"].to_numpy(), landmarks)


def predict_languages(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, learned from the languages of those ``learn`` selects.

    ``docs`` has doc_id, text and lang; further columns are ignored, and rows are kept as they are,
    repeated or not. ``score`` is the share of the predicted language among all that speak for the
    text. Texts that are null or hold no letter get ``und`` and 0, and so do all if nothing was
    learned; equal languages are decided by name. Whole texts are read, however long.
    """
    names, weights = learn_languages(docs, learn)
    model = docs.sparkSession.sparkContext.broadcast((names, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = model.value
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = presences([text or "" for text in part.column(1).to_pylist()])
                lang, score = _decide(found, names, weights)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lang, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def _decide(found: np.ndarray, names: list[str], weights: np.ndarray) -> tuple[list[str], np.ndarray]:
    known = found.any(1)
    if not names:
        return ["und"] * len(found), np.zeros(len(found))
    values = (scaled(found) @ weights[:-1] + weights[-1]).astype(np.float64)
    best = values.argmax(1)
    speaking = np.maximum(values, 1e-9)
    score = speaking[np.arange(len(best)), best] / speaking.sum(1)
    return [names[i] if k else "und" for i, k in zip(best, known)], np.where(known, score, 0.0)
