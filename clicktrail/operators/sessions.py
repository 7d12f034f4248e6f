"""Visits and device runs: the referrer, the landing flag and idle-hour expiry.

A *visit* is a maximal run of views of one (device, session key) whose
consecutive event times are at most ``gap_ms`` apart; a gap of exactly
``gap_ms`` continues it. A *device run* is the same for the device alone. The
first view of a visit is its landing page and has the referrer
``(0, '', '', '')``; every other view takes the four page fields of the view
before it, NULL read as 0 or ''. The order is (event_ms, message id), so views
sharing a millisecond are ordered by their message id.

Both segmentations run on the ordered scan of ``clicktrail.operators.scan``,
which keeps a device holding a large share of all views from landing in one
task. ``sequenced_views`` partitions the eligible views once by (device,
block); the visit scan and the device scan both reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.clean import DEFAULT_APP, MESSAGE_ID, eligible
from clicktrail.operators.scan import SplitPolicy, assign_blocks, drop_copies, ordered_scan
from clicktrail.functions.time import capped_event_ms

# Idle time after which a session or device is forgotten.
GAP_MS = 3_600_000

# The page fields a view hands to its successor as referrer, with the value
# that stands for NULL.
REFERRER_FIELDS = {"page_id": 0, "page_type": "", "page_param": "", "tab_page_id": ""}


def _gap_rule(gap_ms: int, ms: str = "event_ms"):
    def rule(cur, prev, has_prev):
        return ~has_prev | ((cur(ms) - prev(ms)) > F.lit(gap_ms))

    return rule


def sequenced_views(
    views: DataFrame,
    blocked: DataFrame,
    columns: Sequence[str] = (),
    app: str = DEFAULT_APP,
    arrival: str = "ingest_time",
    ids: Sequence[str] = MESSAGE_ID,
    policy: SplitPolicy = SplitPolicy(),
) -> DataFrame:
    """Eligible views, one per message, with ``session_key`` and ``event_ms``,
    partitioned by (device, block) for the ordered scans.

    ``columns`` names the extra record columns a job carries along; only those
    and the keys are read from storage.
    """
    needed = list(dict.fromkeys([*ids, arrival, "app_name", "mid", "session_id", "page_start_time", *columns]))
    kept = eligible(views.select(*needed), blocked, app)
    kept = kept.withColumn("event_ms", capped_event_ms("page_start_time", arrival)).withColumn(
        "session_key", F.coalesce(F.col("session_id"), F.lit(""))
    )
    blocked_rows = assign_blocks(kept, "mid", ["event_ms", *ids], policy)
    return materialize(drop_copies(blocked_rows, "mid", ["event_ms", *ids]))


def materialize(rows: DataFrame) -> DataFrame:
    """Keeps ``rows`` (memory, spilling to disk) for the several reads of the ordered scans.

    The scans read their input more than once (the rows themselves and
    per-block summaries of them); without this, each read would scan,
    filter and shuffle the source again. The cached rows keep their (device,
    block) hash partitioning, so the visit and device windows run without a
    further shuffle. Blocks lost with an executor are recomputed from the
    lineage.

    The summaries are joined back on keys that include the partitioning
    keys; allowing a join to reuse a partitioning on a subset of its keys
    lets Spark shuffle only the small summary side.
    """
    rows.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
    _KEPT.append(kept)
    return kept


# Row sets persisted by ``materialize``, oldest first, so a job can release its own.
_KEPT: list[DataFrame] = []


@contextmanager
def releasing_kept_rows():
    """Unpersists, on leaving the block, the row sets ``materialize`` persisted in it.

    Meant for jobs that write their result: once it is written, the rows kept
    for the ordered scans are no longer needed, and on a cluster they would
    otherwise hold executor memory and disk for the rest of the session. A
    DataFrame built on them still works afterwards; Spark recomputes the rows.
    """
    start = len(_KEPT)
    try:
        yield
    finally:
        while len(_KEPT) > start:
            _KEPT.pop().unpersist()


def with_visits(
    rows: DataFrame,
    gap_ms: int = GAP_MS,
    ids: Sequence[str] = MESSAGE_ID,
    refer: Sequence[str] = tuple(REFERRER_FIELDS),
) -> DataFrame:
    """Adds the visit labels, the landing flag and the referrer to sequenced views.

    Adds ``visit_no`` (0-based per device and session key), ``visit_start_ms``,
    ``is_landing_page`` and a ``refer_`` column for each page field in
    ``refer``; ``rows`` must carry these fields.
    """
    order = ["event_ms", *ids]
    previous = ["event_ms", *refer]
    scanned = ordered_scan(
        rows,
        keys=["mid", "session_key"],
        order=order,
        start_rule=_gap_rule(gap_ms),
        current=["event_ms"],
        previous=previous,
        prefix="_v_",
    )
    landing = F.col("_v_seg_start")
    refer = {
        f"refer_{c}": F.when(landing, F.lit(default)).otherwise(
            F.coalesce(F.col(f"_v_prev_{c}"), F.lit(default))
        ).cast("bigint" if c == "page_id" else "string")
        for c, default in REFERRER_FIELDS.items()
        if c in refer
    }
    out = scanned.withColumns(
        {
            "visit_no": F.col("_v_seg_no").cast("int"),
            "visit_start_ms": F.col("_v_seg_start_ms"),
            "is_landing_page": landing,
            **refer,
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith("_v_")])


def with_device_runs(
    rows: DataFrame, gap_ms: int = GAP_MS, ids: Sequence[str] = MESSAGE_ID
) -> DataFrame:
    """Adds the device-run labels: ``run_no``, ``run_start_ms`` and ``run_pos``,
    the 0-based position of the view in its run. Sessions play no part."""
    scanned = ordered_scan(
        rows,
        keys=["mid"],
        order=["event_ms", *ids],
        start_rule=_gap_rule(gap_ms),
        current=["event_ms"],
        previous=["event_ms"],
        prefix="_d_",
    )
    out = scanned.withColumns(
        {
            "run_no": F.col("_d_seg_no").cast("int"),
            "run_start_ms": F.col("_d_seg_start_ms"),
            "run_pos": (F.col("_d_pos") - F.col("_d_seg_start_pos")).cast("bigint"),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith("_d_")])


def segment_ends(labelled: DataFrame, keys: Sequence[str], start: str, prefix: str) -> DataFrame:
    """One row per segment: its first and last event time and the greatest raw
    start time of its views (NULLs ignored).

    ``max`` combines map-side, so a long segment of a hot device sends one
    partial row per task, not one per view, through the shuffle.
    """
    return labelled.groupBy(*keys, start).agg(
        F.max("event_ms").alias(f"{prefix}_end_ms"),
        F.max("page_start_time").alias("max_page_start_time"),
    ).withColumnRenamed(start, f"{prefix}_start_ms")
