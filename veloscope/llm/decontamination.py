"""Finding benchmark items inside training documents: BM25 retrieval, then an overlap check."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, repeat
from operator import itemgetter
from string import punctuation
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloscope.llm.sampling import document_key
from veloscope.session import Scratch

K1, B = 1.2, 0.75
#: Items whose posting lists share a maximum, and most postings in one index (about 100 MB).
ITEMS_PER_BLOCK = 4
INDEX_WORDS = 1_000_000
#: Share of an item's score that words without a posting list can have.
COMMON_WEIGHT = 0.2
SHINGLE_WORDS = 5
#: Cells of the passage-by-block table, and postings, that are held at a time.
CELLS = 1_000_000


MARKS = punctuation.encode()


def inner(word: bytes) -> bytes:
    """The word without marks at its ends; nothing is left of marks alone."""
    word = word.strip(MARKS)
    if word.isascii():
        return word
    text = word.decode("utf-8", "surrogateescape")
    marks = "".join({c for c in text if category(c)[0] in "PS"})
    return text.strip(marks).encode("utf-8", "surrogateescape") if marks else word


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, without marks at their ends; marks alone stay."""
    words = (text or b"").lower().split()
    if text and not text.isascii():
        return [inner(w) or w for w in words]
    return [w.strip(MARKS) or w for w in words]


def part_words(part: list[bytes]) -> list[bytes]:
    """Words of a part of an item as in ``words_of``, from its first to its last that is not marks alone."""
    real = [i for i, w in enumerate(part) if inner(w)]
    return [inner(w) or w for w in (part[real[0]:real[-1] + 1] if real else part)]


def question_and_answer(words: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """Split an item after its first question mark, else at the sentence end nearest its middle."""
    ends = [i + 1 for i, w in enumerate(words[:-1]) if w[-1:] in b".!?"]
    asked = [i for i in ends if words[i - 1].endswith(b"?")]
    middle = len(words) // 2
    cut = asked[0] if asked else min(ends, key=lambda i: abs(i - middle), default=middle)
    return words[:cut], words[cut:]


def shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the part's word shingles that the passage has; a short part is one shingle."""
    if not part:
        return 1.0
    size = min(SHINGLE_WORDS, len(part))
    own = shingles(part, size)
    return len(own & shingles(passage, size)) / len(own)


def item_parts(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """The words of an item's question and answer."""
    asked, answered = question_and_answer(text.lower().split())
    return part_words(asked), part_words(answered)


class ItemIndex:
    """Inverted index of benchmark items: posting lists with the maximum BM25 weight of each block.

    Weights are divided by the score of an item queried with its own text, so a passage scores
    between 0 and 1 against every item. Items are put in blocks by length, which keeps the
    maxima close to the weights. ``held`` (items that hold a word), ``n_items`` and ``mean_words``
    describe all items when these are only some of them.
    """

    def __init__(self, items: list[tuple[int, bytes]], held: dict[bytes, int] | None = None,
                 n_items: int | None = None, mean_words: float | None = None):
        split = [(i, item_parts(text)) for i, text in items]
        split.sort(key=lambda x: (sum(map(len, x[1])), x[0]))
        self.ids = [i for i, _ in split]
        self.parts = [parts for _, parts in split]
        words = [[*asked, *answered] for asked, answered in self.parts]
        length = np.array([len(w) for w in words])
        self.longest = int(length.max())
        self.terms = {t: k for k, t in enumerate(sorted(set(chain.from_iterable(words))))}
        term = np.array([self.terms[w] for w in chain.from_iterable(words)])
        cell, times = np.unique(np.repeat(np.arange(len(words)), length) * len(self.terms) + term,
                                return_counts=True)
        item, self.term = np.divmod(cell, len(self.terms))
        known = np.bincount(self.term) if held is None else np.array([held[t] for t in self.terms])
        relative = length / (mean_words or length.mean())
        weight = times * (K1 + 1) / (times + K1 * (1 - B + B * relative[item]))
        weight *= np.log1p(((n_items or len(words)) - known + 0.5) / (known + 0.5))[self.term]
        self.weight = weight / np.bincount(item, weight)[item]
        self.begin = np.searchsorted(item, np.arange(len(words) + 1))
        self._post(item // ITEMS_PER_BLOCK)

    def _post(self, block: np.ndarray) -> None:
        """Posting lists of the blocks that hold each term.

        The longest lists are left out as long as their terms add at most ``COMMON_WEIGHT`` to any
        block; ``common`` is what they can add.
        """
        self.blocks = int(block[-1]) + 1
        cell = self.term * self.blocks + block
        order = np.argsort(cell, kind="stable")
        first = np.flatnonzero(np.diff(cell[order], prepend=-1))
        self.post_max = np.maximum.reduceat(self.weight[order], first)
        term, self.post_block = np.divmod(cell[order][first], self.blocks)
        self.post_begin = np.searchsorted(term, np.arange(len(self.terms)))
        self.post_size = np.bincount(term, minlength=len(self.terms))
        self.common = np.zeros(self.blocks)
        for t in np.argsort(-self.post_size, kind="stable"):
            posts = slice(self.post_begin[t], self.post_begin[t] + self.post_size[t])
            more = self.common[self.post_block[posts]] + self.post_max[posts]
            if more.max() > COMMON_WEIGHT:
                break
            self.common[self.post_block[posts]] = more
            self.post_size[t] = 0

    def retrieve(self, term: np.ndarray, stretch: np.ndarray, joined: np.ndarray,
                 threshold: float) -> Iterator[tuple[int, int, float]]:
        """(stretch, item, score) of all passages that reach ``threshold`` against an item.

        ``term`` and ``stretch`` say which index terms occur in which stretch of text; a passage
        is a stretch and, where ``joined`` says so, the next one. The sum of its terms' maxima
        rules a passage out for a whole block; only the items of the blocks that are left are
        scored. Results come in the order of the stretches.
        """
        step = max(2, CELLS // self.blocks)
        present = np.zeros(len(self.terms), bool)
        for first in range(0, len(joined), step - 1):
            last = min(first + step, len(joined))
            here = slice(*np.searchsorted(stretch, [first, last]))
            place, own = np.divmod(
                np.unique((stretch[here] - first) * len(self.terms) + term[here]), len(self.terms))
            bound = self._bounds(own, place, last - first)
            follows = joined[first:last].copy()
            follows[-1] = False
            bound[:-1] += bound[1:] * follows[:-1, None]
            bound += self.common
            if last < len(joined):
                bound[-1] = -1  # comes again with the stretch after it
            rows, blocks = np.nonzero(bound >= threshold - 1e-9)
            for row, near in groupby(zip(rows.tolist(), blocks.tolist()), itemgetter(0)):
                inside = own[slice(*np.searchsorted(place, [row, row + 1 + follows[row]]))]
                present[inside] = True
                for _, block in near:
                    yield from ((first + row, k, score) for k, score in self._score(block, present)
                                if score >= threshold)
                present[inside] = False
            if last == len(joined):
                break

    def _bounds(self, term: np.ndarray, place: np.ndarray, places: int) -> np.ndarray:
        """For every place and block, the sum of the maxima of the place's terms."""
        bound = np.zeros(places * self.blocks)
        size = self.post_size[term]
        total = np.cumsum(size)
        cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, CELLS))
        for low, high in zip(cuts, [*cuts[1:], len(term)]):
            n = size[low:high]
            post = np.arange(n.sum()) + np.repeat(self.post_begin[term[low:high]] - np.cumsum(n) + n, n)
            cell = np.repeat(place[low:high], n) * self.blocks + self.post_block[post]
            bound += np.bincount(cell, self.post_max[post], len(bound))
        return bound.reshape(places, self.blocks)

    def _score(self, block: int, present: np.ndarray) -> Iterator[tuple[int, float]]:
        """(item, score) of a block's items for a passage with the terms ``present``."""
        item = block * ITEMS_PER_BLOCK
        begin = self.begin[item:item + ITEMS_PER_BLOCK + 1]
        entries = slice(begin[0], begin[-1])
        score = np.add.reduceat(self.weight[entries] * present[self.term[entries]], begin[:-1] - begin[0])
        return enumerate(score.tolist(), item)

    def matches(self, texts: Iterable[bytes | None], threshold: float,
                min_overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """(row, item id, score, question overlap, answer overlap) of the items found in texts."""
        size = self.longest + self.longest // 4 + 1
        texts, numbers, sizes = list(texts), array("q"), []
        for text in texts:
            words = words_of(text)
            sizes.append(len(words))
            numbers.extend(map(self.terms.get, words, repeat(-1)))
        lengths = np.array(sizes, np.int64)
        stretches = np.maximum(-(-lengths // size), 1)
        start = np.concatenate(([0], np.cumsum(stretches)))
        found = np.frombuffer(numbers, np.int64)
        place = np.arange(len(found)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        stretch = np.repeat(start[:-1], lengths) + place // size
        known = found >= 0
        joined = np.ones(start[-1], bool)
        joined[start[1:] - 1] = False
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        read, words = -1, []
        for at, item, score in self.retrieve(found[known], stretch[known], joined, threshold):
            row = int(np.searchsorted(start, at, side="right")) - 1
            begin = (at - int(start[row])) * size
            if row != read:
                read, words = row, words_of(texts[row])
            passage = words[begin:begin + 2 * size]
            asked, answered = (overlap(part, passage) for part in self.parts[item])
            if min(asked, answered) >= min_overlap:
                best[row, item] = max(best.get((row, item), (0.0,)), (score, asked, answered))
        for (row, item), values in best.items():
            yield row, self.ids[item], *values


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items with a word, each over about INDEX_WORDS words at most.

    Word and length statistics are those of all items, so scores don't depend on the division.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [[*chain(*item_parts(t))] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(words, pa.list_(pa.binary()))], ["item_id", "text", "words"])

    items = Scratch(benchmark.sparkSession, "benchmark-items").save(
        benchmark.where("item_id is not null and text is not null")
        .select("item_id", F.col("text").cast("binary")).distinct()
        .mapInArrow(run, "item_id long, text binary, words array<binary>").where("size(words) > 0"))
    n_items, mean_words = items.agg(F.count("*"), F.avg(F.size("words"))).first()
    terms = items.select("item_id", "text", F.explode(F.array_distinct("words")).alias("term"))
    held = terms.groupBy("term").agg(F.count("*").alias("held"))
    rows = terms.join(held, "term").groupBy("item_id", "text").agg(
        F.collect_list(F.struct("term", "held")).alias("terms")).orderBy("item_id", "text")
    part: list[tuple[int, bytes]] = []
    known: dict[bytes, int] = {}
    size = 0
    for item_id, text, counts in rows.toLocalIterator():
        if part and size + len(counts) > INDEX_WORDS:
            yield ItemIndex(part, known, n_items, mean_words)
            part, known, size = [], {}, 0
        part.append((item_id, bytes(text)))
        known.update((bytes(term), n) for term, n in counts)
        size += len(counts)
    if part:
        yield ItemIndex(part, known, n_items, mean_words)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6,
                      min_overlap: float = 0.8) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap): items that documents contain.

    Every document is cut into overlapping passages twice as long as the longest item, and each
    passage queries a BM25 index of the items. Items above ``threshold`` are verified: at least
    ``min_overlap`` of the five-word shingles of both the question and the answer must occur in
    the passage. Marks at the ends of words do not count. Items are indexed in parts of bounded
    size, and every part is held against all documents, so any number of items can be checked.
    Documents without words and items without words match nothing; an item id with several texts
    is found by each of them.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    result = spark.createDataFrame([], schema)
    for index in item_indexes(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [(ids[m[0]], *m[1:]) for m in shared.value.matches(
                    batch.column(1).to_pylist(), threshold, min_overlap)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column) for column in zip(*rows)],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        result = result.unionByName(texts.mapInArrow(run, schema))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item; rows without a doc_id are judged by their text."""
    key = document_key(docs)
    found = benchmark_matches(docs.select(key.alias("doc_id"), "text"), benchmark)
    leaked = found.select(F.col("doc_id").alias("leaked_document")).distinct()
    return docs.join(leaked, key == leaked["leaked_document"], "left_anti").select(*docs.columns)
