"""A text corpus from raw documents to a mixed training sequence, stage by stage.

Each stage takes (spark, docs, sf_dir): the documents that the stage before it kept, and the folder
of the tables it needs besides. All but the last return the columns of ``documents``. Stages are
separate jobs: what one returns is written as Parquet, and the next reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veloscope.llm.decontamination import drop_contaminated
from veloscope.llm.mixing import mixed_documents
from veloscope.llm.personal_data import redact_personal_data
from veloscope.llm.quality_rules import keep_good
from veloscope.llm.simhash import drop_near_copies
from veloscope.session import Scratch, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the fixed limits and the learned rules."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return redact_personal_data(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in a sequence that mixes their sources."""
    return mixed_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark, "corpus-pipeline")
    for _, stage in STAGES[:-1]:
        kept = scratch.save(stage(spark, docs, sf_dir))
        if hasattr(docs, "scratch_path"):
            scratch.drop(docs)
        docs = kept
    return STAGES[-1][1](spark, docs, sf_dir)
