"""Reading and writing the page-view topic as a stream.

The topic's envelope is (partition, offset, timestamp, value). A Kafka topic
and a folder of files with that envelope are read the same way; only the
format and its options differ. Every stream writes through a checkpoint, so a
stopped query resumes where it left off: the file sink then holds each row
exactly once, a Kafka sink at least once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.schema import ENVELOPE_TYPE

ENVELOPE_COLUMNS = ["partition", "offset", "timestamp", "value"]


def read_view_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The topic (``fmt="kafka"``, ``source`` = topic) or a folder of envelope files as a stream.

    Kafka connection settings (``kafka.bootstrap.servers`` and so on) go in
    ``options``. Within a partition, messages come in offset order.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").option("subscribe", source).options(**opts).load()
        return raw.select(
            F.col("partition").cast("int"),
            F.col("offset").cast("bigint"),
            F.col("timestamp"),
            F.col("value"),
        )
    return spark.readStream.schema(ENVELOPE_TYPE).format(fmt).options(**opts).load(source)


def write_stream(
    df: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Starts an append-mode stream into a folder (``fmt`` a file format) or a Kafka topic.

    A checkpoint location is required: it is what makes the query resumable.
    For Kafka the rows must carry ``value`` (and may carry ``key``); a failed
    send fails the query, and pending sends are flushed before each batch
    commits, so no row is lost across a restart.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.options(**dict(options or {}))
    if available_now:
        writer = writer.trigger(availableNow=True)
    if fmt == "kafka":
        return writer.format("kafka").option("topic", target).start()
    return writer.format(fmt).option("path", target).start()


def write_view_stream(
    envelopes: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Publishes the payloads, unkeyed, to one topic or folder."""
    return write_stream(
        envelopes.select("value"), target, checkpoint, fmt, options, available_now
    )
