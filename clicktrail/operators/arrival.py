"""Arrival-order audits: how far behind the stream's event time views arrive.

Both audits need, for each view, the greatest event time among views that
arrived before it, once over the whole stream and once per device. A window
over all views in arrival order would put everything in one task, so each is
a two-level scan over arrival-time buckets:

1. Inside a bucket, a running maximum over the rows before each row.
2. Per bucket, the maximum; a running maximum over earlier buckets (one row
   per bucket, so this stage grows with the time span, not the data).

The two are combined with ``greatest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import epoch_ms
from clicktrail.operators.ordering import WINDOW_MS

# Width of an arrival-time bucket.
BUCKET_MS = 1000

# Tolerated disorder of the view stream.
DISORDER_MS = 10_000


def _bucket(ts: str = "timestamp", width_ms: int = BUCKET_MS):
    return F.floor(epoch_ms(ts) / F.lit(width_ms)).cast("bigint")


def stream_event_time(views: DataFrame, width_ms: int = BUCKET_MS) -> DataFrame:
    """For each arrival time, the greatest event_ms of views with a strictly earlier arrival time.

    Returns (timestamp, prior_max_ms); NULL when nothing arrived before.
    """
    per_ts = views.groupBy("timestamp").agg(F.max("event_ms").alias("_m")).withColumn(
        "_b", _bucket("timestamp", width_ms)
    )
    inside = per_ts.withColumn(
        "_in",
        F.max("_m").over(
            Window.partitionBy("_b").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    buckets = per_ts.groupBy("_b").agg(F.max("_m").alias("_bm"))
    earlier = buckets.select(
        "_b",
        F.max("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    return inside.join(earlier, "_b").select(
        "timestamp", F.greatest("_in", "_before").alias("prior_max_ms")
    )


def late_view_audit(views: DataFrame, size_ms: int = WINDOW_MS, disorder_ms: int = DISORDER_MS) -> DataFrame:
    """Views whose window closed before they arrived, with the watermark and how far behind.

    ``views`` carries partition, offset, timestamp, mid and event_ms of every
    eligible decodable message.
    """
    prior = stream_event_time(views)
    window_end = F.floor(F.col("event_ms") / F.lit(size_ms)) * F.lit(size_ms) + F.lit(size_ms)
    return (
        views.join(prior, "timestamp")
        .filter(F.col("prior_max_ms").isNotNull())
        .filter(window_end <= F.col("prior_max_ms") - F.lit(disorder_ms))
        .select(
            "partition",
            "offset",
            "mid",
            "event_ms",
            (F.col("prior_max_ms") - F.lit(disorder_ms)).alias("watermark_ms"),
            (F.col("prior_max_ms") - F.col("event_ms")).alias("behind_ms"),
        )
    )


def arrival_disorder(views: DataFrame, width_ms: int = BUCKET_MS) -> DataFrame:
    """Per device: views, how many arrive behind an earlier-arriving view of the
    device with a later event time, and the largest such shortfall.

    Arrival order is (timestamp, partition, offset). Buckets are short so that
    a busy device's views in one bucket stay few; the per-device scan over
    buckets has one row per active bucket of the device.
    """
    b = views.withColumn("_b", _bucket("timestamp", width_ms))
    inside = b.withColumn(
        "_in",
        F.max("event_ms").over(
            Window.partitionBy("mid", "_b")
            .orderBy("timestamp", "partition", "offset")
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    blocks = b.groupBy("mid", "_b").agg(F.max("event_ms").alias("_bm"))
    earlier = blocks.select(
        "mid",
        "_b",
        F.max("_bm")
        .over(Window.partitionBy("mid").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    prior = F.greatest("_in", "_before")
    short = F.when(F.col("event_ms") < prior, prior - F.col("event_ms"))
    return (
        inside.join(earlier, ["mid", "_b"])
        .withColumn("_short", short)
        .groupBy("mid")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count("_short").alias("behind"),
            F.coalesce(F.max("_short"), F.lit(0)).cast("bigint").alias("max_behind_ms"),
        )
    )
