"""Streaming jobs over the page-view topic, each replayable over a stored folder.

Every job here is a function of a stream of topic messages. The
``*_replay`` functions run a job over the stored ``view_payloads`` folder to
completion (see ``clicktrail.streaming.replay``) in a new folder under the
shared checkpoint folder and return what its sink holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import paths
from clicktrail.plans import batch
from clicktrail.sources.tables import stream_location
from clicktrail.sources.workspace import run_folder
from clicktrail.streaming import live, release, replay, source, views
from clicktrail.streaming.views import STEP_CARRY


def _payload_stream(spark: SparkSession, root: str) -> DataFrame:
    path, options = stream_location(spark, root, "view_payloads")
    return source.read_view_stream(spark, path, "parquet", options)


def _replay(spark: SparkSession, root: str, name: str, build, columns) -> DataFrame:
    work = run_folder(spark, name)
    path, options = stream_location(spark, root, "view_payloads")
    out = replay.replay_to_end(spark, path, build, work, options=options)
    return out.select(*columns)


def _eligible(spark: SparkSession, root: str, stream: DataFrame, columns=()) -> DataFrame:
    return views.eligible_view_stream(stream, batch.blocked_devices(spark, root), columns)


# Topic in and out -------------------------------------------------------------


def read_view_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the stored topic, delivered once through a checkpointed stream."""
    work = run_folder(spark, "read_view_stream")
    query = source.write_stream(
        _payload_stream(spark, root),
        os.path.join(work, "out"),
        os.path.join(work, "checkpoint"),
        available_now=True,
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(work, "out"))


def write_view_stream(spark: SparkSession, root: str) -> DataFrame:
    """The payloads published unkeyed to a folder sink, resumable from its checkpoint."""
    work = run_folder(spark, "write_view_stream")
    query = source.write_view_stream(
        _payload_stream(spark, root),
        os.path.join(work, "out"),
        os.path.join(work, "checkpoint"),
        available_now=True,
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(work, "out"))


# Late data and reordering ---------------------------------------------------------


def drop_late_views(spark: SparkSession, root: str) -> DataFrame:
    """The eligible views that survive the 10 s lateness rule."""
    return _replay(
        spark,
        root,
        "drop_late_views",
        lambda s: views.drop_late_views(_eligible(spark, root, s)),
        ["partition", "offset", "event_ms"],
    )


def reorder_stream(spark: SparkSession, root: str) -> DataFrame:
    """Views released per closed 5 s window in event order."""
    work = run_folder(spark, "reorder_stream")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    path, options = stream_location(spark, root, "view_payloads")
    start = lambda messages: [release.start_release(_eligible(spark, root, messages), out, checkpoint, available_now=True)]
    replay.play_to_end(spark, path, start, work, options=options)
    return release.released_views(spark, out).filter(F.col("mid") != replay.END_DEVICE)


def latest_view_stream(spark: SparkSession, root: str) -> DataFrame:
    """The last view of each device in each closed 5 s window."""
    return _replay(
        spark,
        root,
        "latest_view_stream",
        lambda s: views.latest_view_stream(_eligible(spark, root, s, ["page_id", "page_type"])),
        ["mid", "window_start_ms", "partition", "offset", "event_ms", "page_id", "page_type"],
    )


# Visits, device runs and paths -------------------------------------------------------

_PAGE = ["page_id", "page_type", "page_param", "tab_page_id"]


def session_ends_stream(spark: SparkSession, root: str) -> DataFrame:
    """One row per visit once an idle event-time hour closes it."""
    return _replay(
        spark,
        root,
        "session_ends_stream",
        lambda s: views.segment_ends_stream(_eligible(spark, root, s), ["mid", "session_key"], "visit"),
        ["mid", "session_key", "visit_start_ms", "visit_end_ms", "max_page_start_time"],
    )


def device_ends_stream(spark: SparkSession, root: str) -> DataFrame:
    """One row per device run once an idle event-time hour closes it."""
    return _replay(
        spark,
        root,
        "device_ends_stream",
        lambda s: views.segment_ends_stream(_eligible(spark, root, s), ["mid"], "run"),
        ["mid", "run_start_ms", "run_end_ms", "max_page_start_time"],
    )


def enrich_stream(spark: SparkSession, root: str) -> DataFrame:
    """The continuous enrichment: each kept view as an enriched payload (original bytes under tag 1)."""
    work = run_folder(spark, "enrich_stream")
    sink, checkpoint = live.Sink(os.path.join(work, "out")), os.path.join(work, "checkpoint")
    path, options = stream_location(spark, root, "view_payloads")
    blocked = batch.blocked_devices(spark, root)
    start = lambda messages: [live.start_enrichment(messages, blocked, checkpoint, sink, available_now=True)]
    replay.play_to_end(spark, path, start, work, options=options)
    return live.published(spark, sink).filter(F.col("partition") != -1)


def live_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """What both sinks of the live enrichment hold once the stored topic has been read to its end."""
    work = run_folder(spark, "live_enrichment")
    sinks = {name: live.Sink(os.path.join(work, name)) for name in ("enriched", "quarantine")}
    path, options = stream_location(spark, root, "view_payloads")
    blocked = batch.blocked_devices(spark, root)

    def start(messages: DataFrame):
        return live.start_live_enrichment(messages, blocked, os.path.join(work, "checkpoints"), **sinks, available_now=True)

    replay.play_to_end(spark, path, start, work, options=options)
    return delivered(spark, **sinks)


def delivered(spark: SparkSession, enriched: live.Sink, quarantine: live.Sink) -> DataFrame:
    """The messages in both folder sinks, one row each, with the sink and the error if any."""
    good, bad = live.published(spark, enriched), spark.read.format(quarantine.fmt).load(quarantine.target)
    good = good.filter(F.col("partition") != -1).withColumn("error", F.lit(None).cast("string"))
    columns = lambda rows, name: rows.select("partition", "offset", F.lit(name).alias("sink"), "value", "error")
    return columns(good, "enriched").unionByName(columns(bad, "quarantine"))


# Path-step columns of the stream output, in the path-step layout.
TRACE_STREAM_COLUMNS = [
    "partition",
    "offset",
    "mid",
    "run_start_ms",
    "trace_no",
    "path_id",
    "path_no",
    "session_id",
    "start_time",
    "page_id",
    "page_param",
    "is_landing_page",
    "page_type",
    "brand_id",
    "goods_id",
    "page_origin",
    "tab_page_id",
    *[c for c in STEP_CARRY if c.startswith("source_from_")],
    "app_version",
    *paths.OPEN_DIMENSIONS,
]


def trace_stream(spark: SparkSession, root: str) -> DataFrame:
    """Continuous path numbering: one path step per kept view."""

    def build(s):
        labelled = views.sequence_devices(
            _eligible(spark, root, s, [*_PAGE, *STEP_CARRY]), carry=STEP_CARRY
        )
        return labelled.withColumn("start_time", F.col("page_start_time")).withColumns(
            {c: F.lit(None).cast("string") for c in paths.OPEN_DIMENSIONS}
        ).select(*TRACE_STREAM_COLUMNS)

    return _replay(spark, root, "trace_stream", build, TRACE_STREAM_COLUMNS)
