"""Batch jobs over payload tables: decode, quarantine, re-encode, replay.

``view_payloads`` holds topic messages as a stream consumer sees them
(partition, offset, timestamp, value). These jobs treat a stored copy of the
topic as a table; the streaming jobs in ``clicktrail.streaming`` run the same
steps on the live stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.time import capped_event_ms
from clicktrail.operators import arrival, clean, payloads, sessions
from clicktrail.operators.clean import MESSAGE_ID
from clicktrail.plans import batch
from clicktrail.schema import VIEW_COLUMNS
from clicktrail.sources.tables import read_view_payloads, table_path
from clicktrail.sources.workspace import run_folder

PAYLOAD_ID = ("partition", "offset")


def view_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_view_payloads(spark, table_path(root, "view_payloads"))


def decode_views(spark: SparkSession, root: str) -> DataFrame:
    """Decodable messages as page-view rows: partition, offset, timestamp and the record."""
    return payloads.decode_views(view_payloads(spark, root))


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose payload does not decode, with bytes and error text."""
    return payloads.payload_quarantine(view_payloads(spark, root))


def repeated_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payload values carried by two or more messages, byte for byte.

    Grouping by the value combines map-side, so a value repeated very often
    (an empty payload, say) adds one partial row per task to the shuffle.
    """
    msgs = view_payloads(spark, root)
    first = F.struct("timestamp", "partition", "offset")
    groups = msgs.groupBy("value").agg(F.count(F.lit(1)).alias("copies"), F.min(first).alias("_first"))
    return groups.filter(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
        F.length("value").alias("bytes"),
    )


def labelled_payload_views(
    spark: SparkSession, root: str, columns=(), gap_ms: int = sessions.GAP_MS
) -> DataFrame:
    """Decodable, eligible messages with visit labels and referrer; order (event_ms, partition, offset)."""
    cols = list(dict.fromkeys([*sessions.REFERRER_FIELDS, *columns]))
    decoded = payloads.decode_views(
        view_payloads(spark, root), columns=["app_name", "mid", "session_id", "page_start_time", *cols]
    )
    rows = sessions.sequenced_views(
        decoded, batch.blocked_devices(spark, root), cols, arrival="timestamp", ids=PAYLOAD_ID
    )
    return sessions.with_visits(rows, gap_ms, ids=PAYLOAD_ID)


def enrich_payload_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Replay of the live enrichment over a stored payload table, as enriched payloads."""
    labelled = labelled_payload_views(spark, root)
    raw = view_payloads(spark, root).select(*PAYLOAD_ID, "value")
    return payloads.encode_enriched_payloads(labelled.join(raw, list(PAYLOAD_ID)), PAYLOAD_ID)


def run_enrich_payload_backfill(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Writes the enriched payload table and the quarantine of undecodable payloads under ``out``.

    Returns the written enriched table.
    """
    enriched_path = os.path.join(out, "enriched_payloads")
    quarantine_path = os.path.join(out, "payload_quarantine")
    payload_quarantine(spark, root).write.mode("errorifexists").parquet(quarantine_path)
    with sessions.releasing_kept_rows():
        enrich_payload_backfill(spark, root).write.mode("errorifexists").parquet(enriched_path)
    return spark.read.parquet(enriched_path)


def enrich_payload_backfill_table(spark: SparkSession, root: str) -> DataFrame:
    """``run_enrich_payload_backfill`` into a new folder under the shared checkpoint folder."""
    return run_enrich_payload_backfill(spark, root, run_folder(spark, "enrich_payload_backfill"))


def encode_enriched_views(spark: SparkSession, root: str) -> DataFrame:
    """Enriched landed views as enriched-record payloads."""
    labelled = batch.visits(spark, root, refer=batch.REFERRER)
    return payloads.encode_enriched_views(batch.with_record_columns(spark, root, labelled, VIEW_COLUMNS))


def trace_steps(spark: SparkSession, root: str) -> DataFrame:
    """Numbered path steps over landed views (the path-step table)."""
    return batch.trace_steps(spark, root)


def run_trace_backfill(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Writes the path-step table under ``out`` and returns it."""
    path = os.path.join(out, "path_steps")
    with sessions.releasing_kept_rows():
        trace_steps(spark, root).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def trace_backfill(spark: SparkSession, root: str) -> DataFrame:
    """``run_trace_backfill`` into a new folder under the shared checkpoint folder."""
    return run_trace_backfill(spark, root, run_folder(spark, "trace_backfill"))


def encode_trace_rows(spark: SparkSession, root: str) -> DataFrame:
    """Path steps as path-step payloads."""
    return payloads.encode_trace_rows(batch.trace_steps(spark, root), MESSAGE_ID)


def eligible_payload_views(spark: SparkSession, root: str) -> DataFrame:
    """Every eligible decodable message (repeated values included) with its event time."""
    narrow = payloads.decode_views(view_payloads(spark, root), columns=["app_name", "mid", "page_start_time"])
    kept = clean.eligible(narrow, batch.blocked_devices(spark, root))
    return kept.withColumn("event_ms", capped_event_ms("page_start_time", "timestamp"))


def late_view_audit(spark: SparkSession, root: str) -> DataFrame:
    """Views that arrive after their 5 s window has closed, with watermark and lag."""
    return arrival.late_view_audit(eligible_payload_views(spark, root))


def arrival_disorder(spark: SparkSession, root: str) -> DataFrame:
    """Per device, how many views arrive behind a later-stamped view, and by how much."""
    return arrival.arrival_disorder(eligible_payload_views(spark, root))
