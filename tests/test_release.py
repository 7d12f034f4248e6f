"""Views of a stream released in event order: every view once, also from split windows and replayed batches."""

from __future__ import annotations

from clicktrail.operators.scan import SplitPolicy
from clicktrail.plans import payload_jobs, stream_jobs
from clicktrail.streaming import release
from conftest import data_dir


def places(views: list[tuple]) -> set[tuple]:
    """The released row of each (partition, offset, mid, event_ms), by sorting each window."""
    windows: dict = {}
    for partition, offset, mid, ms in views:
        windows.setdefault((mid, ms // 5000 * 5000), []).append((ms, partition, offset))
    return {(p, o, mid, start, i) for (mid, start), held in windows.items() for i, (_, p, o) in enumerate(sorted(held))}


def test_stream_releases_each_window_in_order(spark):
    root = data_dir("sf0.01")
    found = [tuple(r) for r in stream_jobs.reorder_stream(spark, root).collect()]
    columns = ["partition", "offset", "mid", "event_ms"]
    every = [tuple(r) for r in payload_jobs.eligible_payload_views(spark, root).select(*columns).collect()]
    late = {(r.partition, r.offset) for r in payload_jobs.late_view_audit(spark, root).collect()}
    kept = {r[:2] for r in found}
    assert {r[:2] for r in every} - late <= kept
    assert len(found) == len(kept)
    assert set(found) == places([r for r in every if r[:2] in kept])


def test_split_windows_and_a_batch_played_twice(spark, tmp_path):
    views = [(i % 3, i, "busy" if i % 4 else "calm", i * 7919 % 12_000 - 3000) for i in range(900)]
    closed = spark.createDataFrame(views, "partition int, offset long, mid string, event_ms long").repartition(4)
    policy = SplitPolicy(min_split_rows=10, block_ms=1000, block_rows=20)
    target = (tmp_path / "released").as_uri()
    spark.createDataFrame([], release.RELEASED).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{target}/batch-{4:012}-0"
    )  # left by a run that was cut off
    for _ in range(2):
        release.add_batch(closed, 4, target, 5000, policy)
    release.add_batch(closed.limit(0), 5, target, 5000, policy)
    found = [tuple(r) for r in release.released_views(spark, target).collect()]
    assert len(found) == len(views)
    assert set(found) == places(views)
