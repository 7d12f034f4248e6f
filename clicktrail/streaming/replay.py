"""Running a stream job over a finite folder of topic messages to completion.

A live stream never ends, so its last windows and visits close as event
time moves on. A replay of a stored folder does end, and Spark emits nothing
for windows still open when the input runs out. ``replay_to_end`` therefore
reads a second, job-owned folder next to the input and, once the input is
consumed, appends end-of-input marker messages there: an eligible view of a
reserved device, stamped far in the future. The first marker moves the
watermark past every real window and visit; the second gives Spark a batch
in which to emit them. Rows of the reserved device are removed from the
result.

Each run writes through a checkpoint in its own folder, so an interrupted
replay resumes from it when called again with the same ``work`` folder. A
finished one cannot go on, since the markers have closed every window; calling
it again is an error.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.functions import wire
from clicktrail.operators.clean import DEFAULT_APP
from clicktrail.schema import ENVELOPE_TYPE
from clicktrail.sources.tables import path_exists
from clicktrail.streaming.source import read_view_stream, write_stream

# Device id of the end-of-input markers; no real device uses it.
END_DEVICE = "\u0000end-of-input"

# Event time of the markers: 2200-01-01 UTC, then one day later.
_MARKER_MS = (7_258_118_400_000, 7_258_204_800_000)


def _write_marker(spark: SparkSession, folder: str, n: int, app: str) -> None:
    ms = _MARKER_MS[n]
    value = wire.encode_rows(
        [{"app_name": app, "mid": END_DEVICE, "session_id": "", "page_start_time": ms}],
        wire.VIEW_FIELDS,
        "MobilePage",
    )[0]
    row = [(-1, n, None, bytearray(value))]
    df = spark.createDataFrame(row, ENVELOPE_TYPE).withColumn("timestamp", F.timestamp_millis(F.lit(ms)))
    df.coalesce(1).write.mode("append").parquet(folder)


def play_to_end(
    spark: SparkSession,
    source: str,
    start: Callable[[DataFrame], Sequence[StreamingQuery]],
    work: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    app: str = DEFAULT_APP,
) -> None:
    """Runs the queries that ``start`` makes of the messages in ``source`` until everything is emitted.

    ``start`` is called three times with the envelope stream and must go on
    from the same checkpoints; it starts queries that end with their input.
    Sinks may hold rows of the markers: partition -1, device ``END_DEVICE``.
    """
    markers = os.path.join(work, "markers")
    finished = os.path.join(work, "finished")
    if path_exists(spark, finished):
        raise ValueError(f"the replay in {work} has ended: views added since would count as late; use a new folder")
    if not path_exists(spark, markers):
        spark.createDataFrame([], ENVELOPE_TYPE).write.parquet(markers)
    stream = read_view_stream(spark, source, fmt, options).unionByName(
        read_view_stream(spark, markers, "parquet")
    )
    for n in range(len(_MARKER_MS) + 1):
        for query in start(stream):
            query.awaitTermination()
        if n < len(_MARKER_MS):
            _write_marker(spark, markers, n, app)
    spark.createDataFrame([], ENVELOPE_TYPE).write.parquet(finished)


def replay_to_end(
    spark: SparkSession,
    source: str,
    build: Callable[[DataFrame], DataFrame],
    work: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    app: str = DEFAULT_APP,
) -> DataFrame:
    """Runs ``build`` over the messages in ``source`` until everything is emitted.

    ``build`` turns the envelope stream into the output stream, which must
    carry ``mid`` or ``partition`` so marker rows can be removed; the output goes to ``work/out`` as Parquet with its
    checkpoint in ``work/checkpoint``. Returns the sink as a batch DataFrame.
    """
    out = os.path.join(work, "out")
    checkpoint = os.path.join(work, "checkpoint")
    play_to_end(
        spark, source, lambda stream: [write_stream(build(stream), out, checkpoint, available_now=True)], work, fmt, options, app
    )
    written = spark.read.parquet(out)
    if "mid" in written.columns:
        return written.filter(F.col("mid") != F.lit(END_DEVICE))
    return written.filter(F.col("partition") != F.lit(-1))
