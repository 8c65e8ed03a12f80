"""Phrases whose words keep company more often than their frequencies explain, per language.

Only the longest windows are counted: at every word, that word and the up to four after it in its
piece of text, padded with nulls. A phrase occurs as often as the windows that start with it, so
one ROLLUP over the window columns sums the frequencies of all shorter phrases, of single words and
of whole languages. Windows also end before a pair of words that the corpus holds too rarely for
any phrase with it to be reported, which leaves few different windows to count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veloscope.session import Scratch

LONGEST = 5
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
#: Frequent pairs are told apart by this many bits at most, which bounds what tasks are sent to 16 MB.
FILTER_BITS = 2**27
#: Word pairs that a task gathers before it counts them, and bytes of text read in one go.
PAIRS_AT_ONCE = 4_000_000
BYTES_AT_ONCE = 4_000_000
#: Parts in which the phrases of a language are scored and ranked.
SHARES = 64

#: Capitals become small, tabs become spaces, and what ends a piece becomes a line break.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_BREAK = b"\n"


class _Hashes(dict):
    """64-bit hashes of words, each computed once; a break between pieces has 0."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = 0 if word == _BREAK else xxhash.xxh64_intdigest(word) or 1
        self[word] = value
        return value


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """Per language and some megabytes of text: the words with breaks between pieces, their hashes,
    and a hash of each word with the next one and the language (0 where a piece ends)."""
    hashes = _Hashes()
    for batch in batches:
        for lang, texts in _by_language(batch):
            plain = _BREAK.join(texts).translate(_PLAIN).replace(_BREAK, b" \n ")
            words = [word for word in plain.split(b" ") if word]
            words.append(_BREAK)
            codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            seed = np.uint64(xxhash.xxh64_intdigest(lang.encode()) | 1)
            pairs = np.zeros(len(words), np.uint64)
            mixed = (codes[:-1] ^ seed) * np.uint64(0x9E3779B97F4A7C15) + codes[1:]
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            pairs[:-1] = np.where((codes[:-1] != 0) & (codes[1:] != 0), mixed | np.uint64(1), 0)
            yield lang, words, codes, pairs


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    waiting: dict[str, list[bytes]] = {}
    size: Counter[str] = Counter()
    for lang, text in zip(batch.column(0), batch.column(1)):
        lang = lang.as_py()
        waiting.setdefault(lang, []).append(text.as_py())
        size[lang] += len(waiting[lang][-1])
        if size[lang] > BYTES_AT_ONCE:
            yield lang, waiting.pop(lang)
            del size[lang]
    yield from waiting.items()


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, n): how often the task's texts hold each hashed pair of neighbouring words."""
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    for _, _, _, pairs in _word_runs(batches):
        held.append(pairs[pairs != 0])
        if sum(map(len, held)) > PAIRS_AT_ONCE:
            yield counted()
            held = []
    if held:
        yield counted()


def _frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bit table that holds every pair of words found ``least`` times or more, and some others.

    It has sixteen bits for every such pair, up to ``FILTER_BITS``. A fuller table only lets more
    rare pairs through, which are counted and dropped later.
    """
    scratch = Scratch(texts.sparkSession, "phrase-pairs")
    pairs = scratch.save(texts.mapInArrow(_count_pairs, "pair long, n long")
                         .groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("pair"))
    bits = min(max(64, 1 << (16 * pairs.count()).bit_length()), FILTER_BITS)
    place = F.shiftrightunsigned("pair", 1).bitwiseAND(bits - 1)
    cells = pairs.groupBy(F.shiftright(place, 6).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))).alias("bits"))
    found = cells.toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[found.column("cell").to_numpy()] = found.column("bits").to_numpy()
    scratch.drop_all()
    return table.view(np.uint64)


def _holds(table: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    place = (pairs >> np.uint64(1)) & np.uint64(64 * len(table) - 1)
    return (pairs != 0) & ((table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)


def _window_counter(frequent):
    """The Arrow function that counts the longest windows of its texts: lang, w1 to w5, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes, pairs in _word_runs(batches):
            goes_on = np.append(_holds(frequent.value, pairs), np.zeros(LONGEST, bool))
            starts = np.flatnonzero(goes_on)
            alone = np.flatnonzero((codes != 0) & ~goes_on[:len(codes)])
            counts = Counter(zip(map(words.__getitem__, alone), *[repeat(None)] * (LONGEST - 1)))
            columns = [[words[i] for i in starts]]
            inside = np.ones(len(starts), bool)
            for step in range(1, LONGEST):
                inside = inside & goes_on[starts + step - 1]
                columns.append([words[i] if there else None for i, there in zip(starts + step, inside)])
            counts.update(zip(*columns))
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts)), *[pa.array(c, pa.binary()).cast(pa.string()) for c in zip(*counts)],
                     pa.array(counts.values(), pa.int64())], ["lang", *WORDS, "n"])

    return run


def phrase_counts(docs: DataFrame, least: int = 100) -> DataFrame:
    """(lang, words, f): how often each language holds each phrase of up to five words.

    All phrases found ``least`` times or more are there with their exact frequency, and so are all
    single words; an empty list of words stands for the number of words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, least))
    schema = "lang string, " + ", ".join(f"{w} string" for w in WORDS) + ", n long"
    windows = texts.mapInArrow(_window_counter(frequent), schema).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    summed = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    # A prefix as long as the columns summed over is a phrase; a shorter one is padding of its own.
    words = F.array_compact(F.array(*WORDS))
    length = LONGEST - F.length(F.regexp_replace(F.bin("left_out"), "0", ""))
    return (summed.where("lang is not null").select("lang", words.alias("words"), "f", length.alias("length"))
            .where(F.size("words") == F.col("length")).drop("length"))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language of ``docs``.

    Texts are lower-cased (A to Z) and cut into pieces at ``. , ; : ! ?`` and line breaks, and those
    into words at spaces and tabs. A phrase of two to five words is a candidate if it occurs ``a >=
    least`` times. Cut in two parts that occur ``l`` and ``r`` times among ``n`` words, it scores
    ``floor(1000 a n / (l r))``; the lowest-scoring cut counts, the first of equal ones. A phrase
    that always occurs inside one longer candidate is left out. Order: score, then ``a``, both
    falling, then phrase by its bytes.

    Null texts are empty, documents without a language form the language ``und``, repeated rows count
    as often as they occur, and further columns are ignored. No documents give no rows. All counting
    is summed before it is shuffled, so a language or word with very many occurrences is one row per
    task. Counts are exact: products use 38 decimal digits.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    counts = scratch.save(phrase_counts(docs, least).where(F.col("f") >= F.when(F.size("words") > 0, least).otherwise(0))
                          .select("lang", F.array_join("words", " ").alias("phrase"), "words", "f"))
    candidates = counts.where(F.size("words") >= 2)
    known = counts.select("lang", "phrase", "f")

    def joined(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    # Phrases are dealt into shares, so that a language with most of them is not joined in one task.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    totals = known.where("phrase = ''").select(
        "lang", F.col("f").alias("n"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).alias("share"))
    cuts = candidates.select("lang", "phrase", "words", F.col("f").alias("a"),
                             F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = (cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"),
                        joined(F.col("k") + 1, F.size("words")).alias("rest"))
            .join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
            .withColumn("share", share).join(totals, ["lang", "share"]))
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)))"
                   " div (cast(l as decimal(17, 0)) * cast(r as decimal(17, 0)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    # A phrase within a longer one of the same frequency is also within one that is a word longer.
    longer = candidates.where(F.size("words") > 2)
    inner = longer.select("lang", joined(F.lit(1), F.size("words") - 1).alias("phrase"), F.col("f").alias("a")).unionByName(
        longer.select("lang", joined(F.lit(2), F.size("words")).alias("phrase"), F.col("f").alias("a"))).distinct()
    kept = scored.join(inner, ["lang", "phrase", "a"], "left_anti")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = (kept.withColumn("share", share)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
            .where(F.col("rank") <= top))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
