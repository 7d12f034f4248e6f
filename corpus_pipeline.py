"""From raw documents to token ids: the stages of the training-data pipeline.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables. ``run`` writes every stage's result to the shared
folder and starts the next one from those files, so a failed run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.llm import decontamination, jobs, line_quality, near_duplicates, source_mixing, token_store
from clicktrail.llm.store import ensure_checkpoints, written


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes out failing lines and the documents that lose too much by it."""
    return line_quality.clean_documents(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold most of a benchmark item."""
    return decontamination.without_contaminated(docs, jobs.read_table(spark, root, "benchmark"))


def source_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats documents of small sources up to the repetition limit; drops none."""
    return source_mixing.mix_documents(docs, max_passes=jobs.MAX_PASSES)


def token_output(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes the token table and returns each document's place and checksum in it."""
    return token_store.document_digests(spark, jobs.write_tokens(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicate_removal", near_duplicate_removal),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixture", source_mixture),
    ("token_output", token_output),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    ensure_checkpoints(spark)
    docs = jobs.read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace("_", "-"))
    return docs
