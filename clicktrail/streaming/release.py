"""Releasing each device's streamed views in event order, window by window.

Spark holds every view by itself until its window closes, so no window is ever
gathered in one row. The closed windows of a micro-batch are then numbered by the
same ordered scan as stored views, which cuts a busy device's window across tasks.

Each micro-batch becomes one folder under the target. A folder counts once Spark
has finished it. After a failure Spark plays the last micro-batch again: if its
folder is finished nothing is added, and otherwise it goes to a new one. So the
target holds each view once.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicktrail.operators import ordering
from clicktrail.operators.scan import SplitPolicy, assign_blocks
from clicktrail.sources.tables import finished_folders, path_exists
from clicktrail.streaming.views import drop_late_views

IDS = ["partition", "offset"]
RELEASED = "partition int, offset long, mid string, window_start_ms long, release_pos int"


def batch_name(number: int) -> str:
    """How the names of a micro-batch's folders begin; they sort by number."""
    return f"batch-{number:012}"


def new_batch_folder(spark: SparkSession, target: str, number: int) -> str | None:
    """An unused folder under ``target`` for a micro-batch, or None if the batch was written before."""
    attempt = 0
    while path_exists(spark, folder := os.path.join(target, f"{batch_name(number)}-{attempt}")):
        if path_exists(spark, os.path.join(folder, "_SUCCESS")):
            return None
        attempt += 1
    return folder


def add_batch(closed: DataFrame, number: int, target: str, size_ms: int, policy: SplitPolicy = SplitPolicy()) -> None:
    """Writes the views of closed windows in event order, unless this batch was written before."""
    spark = closed.sparkSession
    closed = closed.persist(StorageLevel.MEMORY_AND_DISK)
    rows = closed
    try:
        # Counting reads every partition, without which Spark could not save the state of the batch.
        if closed.count() == 0 or (folder := new_batch_folder(spark, target, number)) is None:
            return
        rows = assign_blocks(closed, "mid", ["event_ms", *IDS], policy).persist(StorageLevel.MEMORY_AND_DISK)
        ordered = ordering.reorder_views(rows, size_ms, IDS)
        ordered.select(*IDS, "mid", "window_start_ms", "release_pos").write.parquet(folder)
    finally:
        rows.unpersist()
        closed.unpersist()


def start_release(
    views: DataFrame,
    target: str,
    checkpoint: str,
    size_ms: int = ordering.WINDOW_MS,
    policy: SplitPolicy = SplitPolicy(),
    available_now: bool = False,
) -> StreamingQuery:
    """Starts releasing the eligible ``views`` of a stream into the folder ``target``.

    Started again with the same checkpoint, it goes on where it stopped.
    """
    closed = drop_late_views(views, size_ms)
    writer = closed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: add_batch(batch, number, target, size_ms, policy)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def released_views(spark: SparkSession, target: str) -> DataFrame:
    """Every view released so far, with its window and its place in it."""
    folders = finished_folders(spark, target)
    return spark.read.schema(RELEASED).parquet(*folders) if folders else spark.createDataFrame([], RELEASED)
