"""The live enrichment: from the view topic to the enriched topic, with a quarantine beside it.

``start_live_enrichment`` wires source, enrichment and both sinks together:

    messages = read_view_stream(spark, "page-views", fmt="kafka", options=brokers)
    queries = start_live_enrichment(
        messages, blocked, "/checkpoints/enrichment",
        enriched=Sink("page-views-enriched", "kafka", brokers),
        quarantine=Sink("/data/undecodable-views"),
    )

Both queries keep their place in the topic, and the open visits, in the
checkpoint folder. Called again with the same folder after a stop or a crash,
they go on where they were: a folder sink then holds every message once, a Kafka
sink at least once.

Spark holds every view by itself until its 5 s window closes. The closed views of
a micro-batch then get their referrers by the same ordered scan as stored views,
together with the last view of each visit left open by the micro-batches before.
So no device's views are ever gathered in one place. In a folder, each micro-batch
of enriched views is a subfolder, which counts once Spark has finished it;
``published`` reads them.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.operators import ordering, payloads, sessions
from clicktrail.operators.clean import DEFAULT_APP
from clicktrail.operators.scan import SplitPolicy, assign_blocks
from clicktrail.operators.sessions import GAP_MS
from clicktrail.sources.tables import finished_folders, last_finished_folder
from clicktrail.streaming import release
from clicktrail.streaming.source import write_stream
from clicktrail.streaming.views import PAGE_COLUMNS, PAYLOAD_ID, drop_late_views, eligible_view_stream

# What is kept of the last view of an open visit.
LAST_VIEW = (
    "partition int, offset long, mid string, session_key string, event_ms long, "
    "page_id long, page_type string, page_param string, tab_page_id string"
)
_LAST_VIEW_COLUMNS = [*PAYLOAD_ID, "mid", "session_key", "event_ms", *PAGE_COLUMNS]
PUBLISHED = "partition int, offset long, value binary"


@dataclass(frozen=True)
class Sink:
    """A Kafka topic (``fmt="kafka"``) or a folder of files in another format."""

    target: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


def published(spark: SparkSession, sink: Sink) -> DataFrame:
    """The enriched messages in a folder sink: partition, offset and value."""
    folders = finished_folders(spark, sink.target)
    if not folders:
        return spark.createDataFrame([], PUBLISHED)
    return spark.read.format(sink.fmt).options(**sink.options).schema(PUBLISHED).load(folders)


def _publish(rows: DataFrame, number: int, sink: Sink) -> None:
    """Writes a micro-batch to the sink; a folder that holds it already stays as it is."""
    if sink.fmt == "kafka":
        _for_kafka(rows).write.format("kafka").options(**sink.options).option("topic", sink.target).save()
    elif folder := release.new_batch_folder(rows.sparkSession, sink.target, number):
        rows.write.format(sink.fmt).options(**sink.options).save(folder)


def enrich_batch(
    closed: DataFrame,
    number: int,
    sink: Sink,
    visits: str,
    gap_ms: int = GAP_MS,
    size_ms: int = ordering.WINDOW_MS,
    policy: SplitPolicy = SplitPolicy(),
) -> None:
    """Publishes the views of closed windows, enriched, and keeps the last view of each open visit.

    The folder ``visits`` holds these last views, in a subfolder for each micro-batch.
    """
    spark = closed.sparkSession
    closed = closed.persist(StorageLevel.MEMORY_AND_DISK)
    rows = closed
    try:
        # This reads every partition, without which Spark could not save the state of the batch.
        latest = closed.agg(F.max("event_ms")).first()[0]
        if latest is None:
            return
        rows = closed.select(*_LAST_VIEW_COLUMNS)
        if before := last_finished_folder(spark, visits, release.batch_name(number)):
            rows = rows.unionByName(spark.read.schema(LAST_VIEW).parquet(before))
        order = ["event_ms", *PAYLOAD_ID]
        rows = assign_blocks(rows, "mid", order, policy).persist(StorageLevel.MEMORY_AND_DISK)
        if folder := release.new_batch_folder(spark, visits, number):
            # Later views lie in later windows, so older visits cannot go on.
            next_window = latest // size_ms * size_ms + size_ms
            last = F.max_by(F.struct(*_LAST_VIEW_COLUMNS), F.struct(*order)).alias("last")
            still_open = rows.filter(F.col("event_ms") >= next_window - gap_ms)
            still_open.groupBy("mid", "session_key").agg(last).select("last.*").write.parquet(folder)
        # The payloads stay out of the scan and are joined to its result, which leaves out the earlier views.
        labels = sessions.with_visits(rows, gap_ms, PAYLOAD_ID).select(*PAYLOAD_ID, *payloads.ADDED_FIELDS)
        labelled = closed.select(*PAYLOAD_ID, "value").join(labels, list(PAYLOAD_ID))
        _publish(payloads.encode_enriched_payloads(labelled, PAYLOAD_ID), number, sink)
    finally:
        rows.unpersist()
        closed.unpersist()


def start_enrichment(
    messages: DataFrame,
    blocked: DataFrame,
    checkpoint: str,
    sink: Sink,
    app: str = DEFAULT_APP,
    gap_ms: int = GAP_MS,
    available_now: bool = False,
) -> StreamingQuery:
    """Starts publishing each eligible view of the stream as an enriched payload.

    The original bytes stand unchanged under tag 1. A view is released when its
    5 s window closes, and dropped if it arrives after that; a session is
    forgotten after ``gap_ms`` of event time without a view.
    """
    eligible = eligible_view_stream(messages, blocked, [*PAGE_COLUMNS, "value"], app)
    closed = drop_late_views(eligible, columns=[*_LAST_VIEW_COLUMNS[len(PAYLOAD_ID) :], "value"])
    visits = os.path.join(checkpoint, "visits")
    writer = closed.writeStream.option("checkpointLocation", os.path.join(checkpoint, "enriched")).foreachBatch(
        lambda batch, number: enrich_batch(batch, number, sink, visits, gap_ms)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _for_kafka(rows: DataFrame) -> DataFrame:
    """Unkeyed messages; an error text travels as a header."""
    if "error" not in rows.columns:
        return rows.select("value")
    error = F.struct(F.lit("error").alias("key"), F.col("error").cast("binary").alias("value"))
    return rows.select("value", F.array(error).alias("headers"))


def start_live_enrichment(
    messages: DataFrame,
    blocked: DataFrame,
    checkpoint: str,
    enriched: Sink,
    quarantine: Sink,
    app: str = DEFAULT_APP,
    gap_ms: int = GAP_MS,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Starts publishing enriched views to one sink and undecodable messages to the other.

    The enrichment holds views back until their window closes, while an
    undecodable message belongs to no window. Each sink therefore has its own
    query and progress, and a fault of one sink does not stop the other.
    ``available_now`` ends both once they have read what is there.
    """
    bad = payloads.payload_quarantine(messages)
    bad = _for_kafka(bad) if quarantine.fmt == "kafka" else bad
    place = os.path.join(checkpoint, "quarantine")
    return [
        start_enrichment(messages, blocked, checkpoint, enriched, app, gap_ms, available_now),
        write_stream(bad, quarantine.target, place, quarantine.fmt, quarantine.options, available_now),
    ]
