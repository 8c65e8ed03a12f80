"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, names: list[str], rows: int) -> DataFrame:
    """(doc_id, text, *names) of at most ``rows`` labelled documents, the same ones every time.

    Documents are taken in the order of a hash of their id. Labels with a null are ignored, and
    of several labels of a document the smallest counts. The sample's ids are broadcast, which
    ``rows`` bounds, so the texts are not shuffled.
    """
    one = labels.dropna(subset=["doc_id", *names]).groupBy("doc_id").agg(
        *[F.min(n).alias(n) for n in names])
    chosen = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_key(docs: DataFrame) -> Column:
    """The doc_id of each row, or for rows without one a number above all usual ids made of the text."""
    from_text = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(docs["text"]), 2)
    return F.coalesce(docs["doc_id"].cast("long"), from_text)
