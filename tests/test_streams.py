"""Streams: equal to the batch jobs over the views they keep, late-data bound, resume."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clicktrail.functions import wire
from clicktrail.operators import paths, payloads, sessions
from clicktrail.operators.clean import DEFAULT_APP
from clicktrail.plans import batch, payload_jobs, stream_jobs
from clicktrail.schema import ENVELOPE_TYPE
from clicktrail.streaming import replay, source, views
from compare import spark_rows
from conftest import data_dir

IDS = ("partition", "offset")
PAGE = ["page_id", "page_type", "page_param", "tab_page_id"]


def _batch_labels(spark, root, kept):
    decoded = payloads.decode_payloads(
        payload_jobs.view_payloads(spark, root), keep=("partition", "offset", "timestamp"), keep_value=True
    ).filter(F.col(payloads.ERROR).isNull())
    decoded = decoded.join(kept, list(IDS), "left_semi")
    rows = sessions.sequenced_views(decoded, batch.blocked_devices(spark, root), PAGE, arrival="timestamp", ids=IDS)
    runs = sessions.with_device_runs(sessions.with_visits(rows, ids=IDS), ids=IDS)
    return paths.with_paths(paths.with_traces(runs), ids=IDS)


def test_trace_and_ends_streams_equal_batch(spark):
    root = data_dir("sf0.01")
    steps = stream_jobs.trace_stream(spark, root)
    lab = _batch_labels(spark, root, steps.select(*IDS))
    cols = [*IDS, "mid", "run_start_ms", "trace_no", "path_id", "path_no", "is_landing_page"]
    assert spark_rows(steps.select(*cols)) == spark_rows(lab.select(*cols))
    ends = ["mid", "session_key", "visit_start_ms", "visit_end_ms", "max_page_start_time"]
    want = sessions.segment_ends(lab, ["mid", "session_key"], "visit_start_ms", "visit").select(*ends)
    assert spark_rows(stream_jobs.session_ends_stream(spark, root)) == spark_rows(want)
    ends = ["mid", "run_start_ms", "run_end_ms", "max_page_start_time"]
    want = sessions.segment_ends(lab, ["mid"], "run_start_ms", "run").select(*ends)
    assert spark_rows(stream_jobs.device_ends_stream(spark, root)) == spark_rows(want)


def test_late_view_does_not_reopen_an_emitted_visit(spark, tmp_path):
    # Made-up views, one per batch: (session, seconds). The last but one is half an hour late.
    start = 1_772_000_000_000
    topic = str(tmp_path / "topic")
    for i, (session, second) in enumerate([("a", 0), ("b", 3620), ("b", 3621), ("a", 1800), ("b", 7221)]):
        record = {"app_name": DEFAULT_APP, "mid": "d", "session_id": session, "page_start_time": start + 1000 * second}
        value = bytearray(wire.encode_rows([record], wire.VIEW_FIELDS, "MobilePage")[0])
        message = spark.createDataFrame([(0, i, dt.datetime(2026, 3, 9), value)], ENVELOPE_TYPE)
        message.coalesce(1).write.mode("append").parquet(topic)
    blocked = spark.createDataFrame([], "mid string, reason string, listed_at timestamp")

    def build(messages):
        eligible = views.eligible_view_stream(messages, blocked)
        ends = views.segment_ends_stream(eligible, ["mid", "session_key"], "visit")
        assert "InPandas" not in ends._jdf.queryExecution().analyzed().toString()  # no device's views meet in Python
        return ends

    found = replay.replay_to_end(spark, topic, build, str(tmp_path / "work"), options={"maxFilesPerTrigger": "1"})
    got = {(r.session_key, (r.visit_start_ms - start) // 1000, (r.visit_end_ms - start) // 1000) for r in found.collect()}
    assert got == {("a", 0, 0), ("b", 3620, 7221)} and found.count() == 2


def test_latest_view_of_each_window(spark):
    root = data_dir("sf0.01")
    found = {(r.mid, r.window_start_ms): (r.event_ms, r.partition, r.offset) for r in stream_jobs.latest_view_stream(spark, root).collect()}
    want: dict = {}
    for r in payload_jobs.eligible_payload_views(spark, root).collect():
        window = (r.mid, r.event_ms // 5000 * 5000)
        want[window] = max(want.get(window, (r.event_ms, -1, -1)), (r.event_ms, r.partition, r.offset))
    # All messages come in one batch, so only windows that close before 1970 are late.
    assert found == {k: v for k, v in want.items() if k[1] + 5000 > 0}


def test_published_payloads_are_the_topic(spark):
    root = data_dir("sf0.01")
    got = stream_jobs.write_view_stream(spark, root).select("value")
    want = payload_jobs.view_payloads(spark, root).select("value")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def _split_by_arrival(spark, root, parts):
    """Copies the payload table into ``parts`` files in arrival order (test input for several batches)."""
    folder = tempfile.mkdtemp(prefix="payload-files-")
    msgs = payload_jobs.view_payloads(spark, root).toPandas().sort_values(["timestamp", "partition", "offset"])
    size = -(-len(msgs) // parts)
    for i in range(parts):
        chunk = msgs.iloc[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, payload_jobs.view_payloads(spark, root).schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:03d}")
        )
    return folder


@pytest.fixture(scope="module")
def arrival_files(spark):
    return _split_by_arrival(spark, data_dir("sf0.01"), 12)


def test_late_views_dropped_only_behind_closed_windows(spark, arrival_files):
    root = data_dir("sf0.01")
    blocked = batch.blocked_devices(spark, root)
    work = tempfile.mkdtemp(prefix="late-")
    kept = replay.replay_to_end(
        spark,
        arrival_files,
        lambda s: views.drop_late_views(views.eligible_view_stream(s, blocked)),
        work,
        options={"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"},
    )
    kept_ids = {(r.partition, r.offset) for r in kept.collect()}
    audit = {(r.partition, r.offset) for r in payload_jobs.late_view_audit(spark, root).collect()}
    every = {(r.partition, r.offset) for r in payload_jobs.eligible_payload_views(spark, root).collect()}
    assert every - audit <= kept_ids <= every
    assert len(kept_ids) < len(every)


def test_stateful_stream_over_many_batches_equals_batch(spark, arrival_files):
    root = data_dir("sf0.01")
    blocked = batch.blocked_devices(spark, root)
    work = tempfile.mkdtemp(prefix="trace-")
    out = replay.replay_to_end(
        spark,
        arrival_files,
        lambda s: views.sequence_devices(views.eligible_view_stream(s, blocked, PAGE)),
        work,
        options={"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"},
    )
    audit = {(r.partition, r.offset) for r in payload_jobs.late_view_audit(spark, root).collect()}
    every = {(r.partition, r.offset) for r in payload_jobs.eligible_payload_views(spark, root).collect()}
    kept = {(r.partition, r.offset) for r in out.select(*IDS).collect()}
    assert every - audit <= kept
    lab = _batch_labels(spark, root, out.select(*IDS))
    cols = [*IDS, "run_start_ms", "trace_no", "path_id", "path_no", "refer_page_id", "is_landing_page"]
    assert spark_rows(out.select(*cols)) == spark_rows(lab.select(*cols))


def test_topic_copy_resumes_without_loss_or_repeats(spark, arrival_files):
    work = tempfile.mkdtemp(prefix="resume-")
    folder = os.path.join(work, "in")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    parts = sorted(os.listdir(arrival_files))
    for step in (parts[:5], parts[5:]):
        for p in step:
            spark.read.parquet(os.path.join(arrival_files, p)).write.parquet(os.path.join(folder, p))
        stream = source.read_view_stream(spark, folder, options={"recursiveFileLookup": "true"})
        source.write_stream(stream, out, checkpoint, available_now=True).awaitTermination()
    got = spark.read.parquet(out)
    want = spark.read.option("recursiveFileLookup", "true").parquet(arrival_files)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_write_requires_checkpoint(spark):
    stream = source.read_view_stream(spark, data_dir("sf0.001"), options={"pathGlobFilter": "view_payloads.parquet"})
    with pytest.raises(ValueError):
        source.write_view_stream(stream, tempfile.mkdtemp(), "")


def test_large_ids_stay_exact_and_a_finished_replay_refuses_to_go_on(spark, tmp_path):
    big = 2**53 + 1
    ids = [(big, None), (None, big), (big + 2, big)]
    records = [
        {"app_name": DEFAULT_APP, "mid": "d", "session_id": "s", "page_start_time": 1_772_000_000_000 + i, "page_id": p, "goods_id": g}
        for i, (p, g) in enumerate(ids)
    ]
    values = wire.encode_rows([{k: v for k, v in r.items() if v is not None} for r in records], wire.VIEW_FIELDS, "MobilePage")
    arrival = dt.datetime(2026, 3, 9)
    messages = [(0, i, arrival, bytearray(v)) for i, v in enumerate(values)]
    topic, work = (tmp_path / "topic").as_uri(), (tmp_path / "work").as_uri()
    spark.createDataFrame(messages, ENVELOPE_TYPE).write.parquet(topic)
    blocked = spark.createDataFrame([], "mid string, reason string, listed_at timestamp")
    build = lambda s: views.sequence_devices(
        views.eligible_view_stream(s, blocked, [*PAGE, "goods_id"]), carry=["goods_id"]
    )
    found = replay.replay_to_end(spark, topic, build, work).collect()
    assert {(r.offset, r.page_id, r.goods_id, r.refer_page_id) for r in found} == {
        (0, big, None, 0),
        (1, None, big, big),
        (2, big + 2, big, 0),
    }
    with pytest.raises(ValueError, match="has ended"):
        replay.replay_to_end(spark, topic, build, work)
