"""The live enrichment: every message in the right sink, also across a stop, a late part and a restart."""

from __future__ import annotations

import datetime as dt
import os


from clicktrail.functions import wire
from clicktrail.operators.clean import DEFAULT_APP
from clicktrail.plans import payload_jobs, stream_jobs
from clicktrail.schema import BLOCKED_DEVICES_TYPE, ENVELOPE_TYPE
from clicktrail.streaming import live, replay
from compare import spark_rows
from conftest import data_dir

START = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
BAD = b"\x0a\xff\xff"  # cut off in the middle of a text


def _messages(spark, folder):
    """A topic of 120 views in order of time, every tenth message damaged (made up for the test)."""
    rows = []
    for i in range(120):
        at = START + dt.timedelta(seconds=40 * i)
        view = {"app_name": DEFAULT_APP if i % 7 else "other", "mid": f"d{i % 3}", "session_id": "s", "page_id": i}
        view["page_start_time"] = int(at.timestamp() * 1000)
        value = BAD if i % 10 == 9 else wire.encode_rows([view], wire.VIEW_FIELDS, "MobilePage")[0]
        rows.append((i % 2, i, at, bytearray(value)))
    tables = [f"{folder}/{name}" for name in ("first", "second", "whole")]
    for path, part in zip(tables, (rows[:60], rows[60:], rows), strict=True):
        spark.createDataFrame(part, ENVELOPE_TYPE).coalesce(1).write.parquet(path)
    return tables


def test_a_stop_and_a_restart_lose_and_repeat_nothing(spark, tmp_path):
    first, second, whole = _messages(spark, str(tmp_path))
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    blocked = spark.createDataFrame([("d2", "test", START)], BLOCKED_DEVICES_TYPE)
    sinks = {name: live.Sink(os.path.join(work, name)) for name in ("enriched", "quarantine")}
    start = lambda s: live.start_live_enrichment(s, blocked, os.path.join(work, "checkpoints"), **sinks, available_now=True)
    options = {"recursiveFileLookup": "true"}

    # The first half is read, then both queries end; a new call finds the rest.
    spark.read.parquet(first).write.parquet(f"{topic}/a")
    for query in start(live_source(spark, topic, options, work)):
        query.awaitTermination()
    halfway = stream_jobs.delivered(spark, **sinks).count()
    spark.read.parquet(second).write.parquet(f"{topic}/b")
    replay.play_to_end(spark, topic, start, work, options=options)
    got = stream_jobs.delivered(spark, **sinks)
    assert 0 < halfway < got.count()

    found = {(r.partition, r.offset): (r.sink, r.error is None) for r in got.collect()}
    assert len(found) == got.count()
    assert found == {
        (i % 2, i): ("quarantine", False) if i % 10 == 9 else ("enriched", True)
        for i in range(120)
        if i % 10 == 9 or (i % 7 and i % 3 != 2)
    }
    record = wire.message_class("MobilePageWithSession").FromString
    enriched = {r.offset: record(bytes(r.value)) for r in got.filter("sink = 'enriched'").collect()}
    for offset, view in enriched.items():
        before = [o for o in enriched if o < offset and o % 3 == offset % 3]
        assert view.pv.page_id == offset
        assert (view.refer_page_id, view.is_landing_page) == (max(before, default=0), not before)


def live_source(spark, topic, options, work):
    """The stream that a replay in ``work`` reads, before any end of input."""
    markers = os.path.join(work, "markers")
    spark.createDataFrame([], ENVELOPE_TYPE).write.parquet(markers)
    read = replay.read_view_stream
    return read(spark, topic, "parquet", options).unionByName(read(spark, markers, "parquet"))


def test_both_sinks_hold_the_stored_topic(spark):
    root = data_dir("sf0.01")
    got = stream_jobs.live_enrichment(spark, root)
    bad = payload_jobs.payload_quarantine(spark, root)
    key = ["partition", "offset"]
    assert spark_rows(got.filter("sink = 'quarantine'").select(*key, "value", "error")) == spark_rows(bad.select(*key, "value", "error"))
    good = {(r.partition, r.offset): bytes(r.value) for r in got.filter("sink = 'enriched'").collect()}
    late = {(r.partition, r.offset) for r in payload_jobs.late_view_audit(spark, root).collect()}
    every = {(r.partition, r.offset): bytes(r.value) for r in payload_jobs.enrich_payload_backfill(spark, root).collect()}
    assert every.keys() - late <= good.keys() <= every.keys()
    if good.keys() == every.keys():
        assert good == every
