"""The text operators applied to the stored tables, one function per job.

Each takes the session and the folder that holds the tables, and covers the
whole table it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import (
    decontamination,
    infilling,
    language_model,
    lexical_search,
    line_quality,
    near_duplicates,
    repeated_spans,
    shard_packing,
    source_mixing,
    token_store,
    toxicity,
    url_trust,
)
from clicktrail.llm.store import ensure_checkpoints, small_batches
from clicktrail.sources.tables import table_path
from clicktrail.sources.workspace import run_folder

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
MAX_PASSES = 4.0  # enough to even out sources that differ widely in size
N_SHARDS = 40
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_checkpoints(spark)
    return spark.read.parquet(table_path(root, name))


def line_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts of the line-first quality rules for every document."""
    return line_quality.judge_documents(read_table(spark, root, "documents")).drop("clean_text")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the host rules, else by link-graph trust."""
    return url_trust.judge_pages(read_table(spark, root, "pages"), URL_RULES)


def mixture_order(spark: SparkSession, root: str) -> DataFrame:
    """Training order of a mixture in which no source is read more than ``MAX_PASSES`` times."""
    return source_mixing.mixed_order(read_table(spark, root, "documents"), max_passes=MAX_PASSES)


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, shards nearly equal in bytes."""
    packed = shard_packing.assign_shards(read_table(spark, root, "documents"), N_SHARDS)
    return packed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates (five-word shingles, 85 %)."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), 85)


def write_tokens(docs: DataFrame) -> str:
    """Writes the token table of ``docs`` to a new shared folder and returns its path.

    The tokenizer file is taken from the folder that ``TOKENIZER_DIR`` names.
    """
    path = run_folder(docs.sparkSession, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    with small_batches(docs.sparkSession):
        token_store.token_blocks(docs, tokenizer, END_ID).write.parquet(path)
    return path


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token ids and reads back each document's place and checksum."""
    return token_store.document_digests(spark, write_tokens(read_table(spark, root, "documents")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and its coverage."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probabilities of low quality and, given that, of toxicity."""
    labels = read_table(spark, root, "labels").select(
        "doc_id", (F.col("quality") == 0).cast("int").alias("low_quality"), F.col("toxic")
    )
    return toxicity.score_documents(read_table(spark, root, "documents"), labels, ("low_quality", "toxic"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-probability; one in seven is held out from training by the checksum of its id."""
    docs = read_table(spark, root, "documents")
    return language_model.score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


def repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the passages of 100 bytes and more that stand earlier in the corpus."""
    cut = repeated_spans.remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def infilled_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with checksums of the output and of the text rebuilt from it."""
    out = infilling.fill_in_middle(read_table(spark, root, "documents"))
    return out.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
