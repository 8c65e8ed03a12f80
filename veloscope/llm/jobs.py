"""The text corpus operators applied to the tables of a folder: documents, labels, benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from veloscope.llm.decontamination import benchmark_matches
from veloscope.llm.language_id import predict_languages
from veloscope.llm.mixing import mix_sources
from veloscope.llm.passage_attention import quality_scores
from veloscope.llm.personal_data import personal_data_report
from veloscope.llm.phrases import collocations
from veloscope.llm.pitman_yor import corpus_scores
from veloscope.llm.quality_rules import judge_quality
from veloscope.llm.sampling import fold
from veloscope.llm.simhash import simhash_groups
from veloscope.llm.tokens import token_counts
from veloscope.session import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that training documents contain."""
    return benchmark_matches(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emails, network addresses, card and phone numbers of every document."""
    return personal_data_report(read_table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; the tokenizer's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, sf_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))


def document_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document, a fifth of them held out from learning."""
    held_out = fold("doc_id", 5) == 1
    scores = corpus_scores(read_table(spark, sf_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents in a sequence whose small sources are read up to twice as often as large ones."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    return judge_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    return simhash_groups(read_table(spark, sf_dir, "documents"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, a quarter of them held out from learning."""
    held_out = fold("doc_id", 4) == 2
    scores = quality_scores(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, a fifth of them held out from learning."""
    held_out = fold("doc_id", 5) == 0
    found = predict_languages(read_table(spark, sf_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
