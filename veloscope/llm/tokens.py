"""Token counts of whole texts, by batch encoding inside Arrow functions."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes encoded in one call.
BATCH_BYTES = 1_000_000
#: Bytes of the pieces whose token counts are remembered, each with what Python needs to hold it.
KNOWN_BYTES = 150_000_000
PIECE_OVERHEAD = 130

_UNEVEN_SPACE = re.compile(r" \s|\s ")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def pieces(text: str) -> list[str]:
    """Cut a text where token counts add up: at every single space between other characters.

    Tokenizers with a word pattern either drop such a space or start the next token with it, and
    no normalisation reaches across it; every piece but the first is to be read with a space in
    front. Runs of white space stay inside a piece, and a text without such a place stays whole.
    """
    if _UNEVEN_SPACE.search(text) or text[:1] == " " or text[-1:] == " ":
        return _SINGLE_SPACE.split(text)
    return text.split(" ")


class PieceCounter:
    """Token counts of texts as sums over their pieces, each different piece encoded once."""

    def __init__(self, count: Callable[[list[str]], list[int]]):
        self._count = count
        self._known: dict[str, int] = {}
        self._known_bytes = 0

    def __call__(self, texts: list[str]) -> list[int]:
        cut = [pieces(text) for text in texts]
        if self._known_bytes > KNOWN_BYTES:
            self._known.clear()
            self._known_bytes = 0
        new = set().union(*(p[1:] for p in cut)).difference(self._known)
        self._known_bytes += sum(map(utf8_length, new)) + PIECE_OVERHEAD * len(new)
        for batch in by_bytes(sorted(new)):
            self._known.update(zip(batch, self._count([" " + piece for piece in batch])))
        first = [n for batch in by_bytes([p[0] for p in cut]) for n in self._count(batch)]
        length = self._known.__getitem__
        return [n + sum(map(length, p[1:])) for n, p in zip(first, cut)]


def utf8_length(text: str) -> int:
    return len(text) if text.isascii() else len(text.encode("utf-8", "surrogatepass"))


def by_bytes(texts: Iterable[str], most: int | None = None) -> Iterator[list[str]]:
    """Consecutive batches of at most ``most`` bytes (BATCH_BYTES) each; a longer text is its own batch."""
    most = BATCH_BYTES if most is None else most
    batch: list[str] = []
    size = 0
    for text in texts:
        more = utf8_length(text)
        if batch and size + more > most:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += more
    if batch:
        yield batch


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """The counter of a tokenizers file, shared by all tasks that a Python worker runs."""
    return PieceCounter(load_counter(path))


def load_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts, for a tokenizers (.json) or sentencepiece (.model) file.

    No begin, end or other special tokens are added, and nothing is truncated or padded.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = getattr(tokenizer, "encode_batch_fast", tokenizer.encode_batch)
    return lambda texts: [len(e) for e in encode(texts, add_special_tokens=False)]


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document.

    Only lengths leave the Arrow function. Texts are taken in batches of about equal bytes and
    cut at safe places, so one very long text neither fills memory nor holds up a batch, and
    each different piece is encoded once. ``tokenizer_path`` must be readable on every
    executor. sentencepiece models put a space in front of every input, so their texts are not
    cut. Null texts count as empty; rows are kept as they are, repeated or not, and further
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = tokenizer_path.endswith(".model")
        count = load_counter(tokenizer_path) if whole else piece_counter(tokenizer_path)
        for batch in batches:
            texts = (value.as_py() or "" for value in batch.column(1))
            totals = [n for part in by_bytes(texts) for n in count(part)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (
        docs.select("doc_id", "text", size.alias("n_bytes"))
        .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
