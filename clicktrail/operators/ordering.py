"""Per-device ordering in tumbling event-time windows.

Views of a device are grouped into tumbling windows of ``size_ms`` (window
start rounded toward minus infinity, so times before 1970 work) and put in
the order (event_ms, message id) inside each window; arrival order plays no
part. A window is usually small, but not always: a burst, or the many views
with no client time (whose event time is 0), can put a large share of a hot
device's views in one window. Positions are therefore numbered with the
ordered scan, which cuts such a window across several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.clean import MESSAGE_ID
from clicktrail.operators.scan import ordered_scan

# Width of the reordering window.
WINDOW_MS = 5000


def window_start(ms: str = "event_ms", size_ms: int = WINDOW_MS):
    """Start of the tumbling window holding ``ms``."""
    return (F.floor(F.col(ms) / F.lit(size_ms)) * F.lit(size_ms)).cast("bigint")


def reorder_views(
    rows: DataFrame, size_ms: int = WINDOW_MS, ids: Sequence[str] = MESSAGE_ID
) -> DataFrame:
    """Adds ``window_start_ms`` and ``release_pos``, the 0-based position of each
    view in its (device, window) in event order.

    ``rows`` are sequenced views (``sessions.sequenced_views``): one per
    message, with ``event_ms`` and the block column.
    """
    with_window = rows.withColumn("window_start_ms", window_start("event_ms", size_ms))
    scanned = ordered_scan(
        with_window,
        keys=["mid", "window_start_ms"],
        order=["event_ms", *ids],
        start_rule=lambda cur, prev, has_prev: ~has_prev,
        current=["event_ms"],
        prefix="_r_",
    )
    out = scanned.withColumn("release_pos", F.col("_r_pos").cast("int"))
    return out.drop(*[c for c in out.columns if c.startswith("_r_")])


def latest_view(
    rows: DataFrame,
    size_ms: int = WINDOW_MS,
    ids: Sequence[str] = MESSAGE_ID,
    carry: Sequence[str] = ("page_id", "page_type"),
) -> DataFrame:
    """The last view of each device in each window; ties in time go to the greater id.

    ``max_by`` combines map-side, so a busy window sends one partial row per
    task through the shuffle.
    """
    order = F.struct("event_ms", *ids)
    last = F.max_by(F.struct(*ids, "event_ms", *carry), order)
    return (
        rows.groupBy("mid", window_start("event_ms", size_ms).alias("window_start_ms"))
        .agg(last.alias("_last"))
        .select("mid", "window_start_ms", *[F.col(f"_last.{c}").alias(c) for c in [*ids, "event_ms", *carry]])
    )
