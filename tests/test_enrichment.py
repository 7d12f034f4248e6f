"""Enriched views of a stream: waiting views stand alone in the state, and visits go on across micro-batches."""

from __future__ import annotations

import datetime as dt

from clicktrail.functions import wire
from clicktrail.operators.clean import DEFAULT_APP
from clicktrail.operators.scan import SplitPolicy
from clicktrail.schema import BLOCKED_DEVICES_TYPE, ENVELOPE_TYPE
from clicktrail.streaming import live, source

START = 1_772_000_000_000
GAP = 3_600_000


def test_each_waiting_view_is_a_row_of_state(spark, tmp_path):
    # Made-up views of one device, all in windows that are still open.
    fields = {"app_name": DEFAULT_APP, "mid": "busy", "session_id": "s"}
    values = wire.encode_rows([{**fields, "page_start_time": START + i} for i in range(40)], wire.VIEW_FIELDS, "MobilePage")
    topic = str(tmp_path / "topic")
    messages = [(0, i, dt.datetime(2026, 3, 9), bytearray(v)) for i, v in enumerate(values)]
    spark.createDataFrame(messages, ENVELOPE_TYPE).write.parquet(topic)
    enriched, quarantine = (live.Sink(str(tmp_path / name)) for name in ("enriched", "quarantine"))
    queries = live.start_live_enrichment(
        source.read_view_stream(spark, topic),
        spark.createDataFrame([], BLOCKED_DEVICES_TYPE),
        str(tmp_path / "checkpoint"),
        enriched,
        quarantine,
        available_now=True,
    )
    for query in queries:
        query.awaitTermination()
    states = [s["numRowsTotal"] for s in queries[0].lastProgress["stateOperators"]]
    assert states == [40]


def test_visits_go_on_across_batches_and_a_batch_played_twice_adds_nothing(spark, tmp_path):
    # Made-up views: a busy device that is cut into blocks, and a calm one with breaks of an hour and more.
    views = [(0, i, "busy", f"s{i % 3}", START + 1000 * i) for i in range(300)]
    views += [(1, i, "calm", "", START + ms) for i, ms in enumerate([0, GAP, 2 * GAP + 1, 2 * GAP + 2, 4 * GAP])]
    columns = "partition int, offset long, mid string, session_key string, event_ms long"
    rows = [(*v, 10 + v[1], "type", None, f"tab{v[1]}", bytearray(b"")) for v in views]
    schema = f"{columns}, page_id long, page_type string, page_param string, tab_page_id string, value binary"
    sink, visits = live.Sink((tmp_path / "out").as_uri()), (tmp_path / "visits").as_uri()
    policy = SplitPolicy(min_split_rows=20, block_ms=10_000, block_rows=5)
    ends = [START, START + 100_000, START + GAP + 5000, START + 2 * GAP + 2, START + 5 * GAP]
    before = 0
    for number, end in enumerate(ends):
        closed = spark.createDataFrame([r for r in rows if before <= r[4] < end], schema)
        for _ in range(2):
            live.enrich_batch(closed, number, sink, visits, size_ms=1, policy=policy)
        before = end

    want, last = {}, {}
    for partition, offset, mid, session, ms in sorted(views, key=lambda v: (v[4], v[:2])):
        seen, page = last.get((mid, session), (None, None))
        landing = seen is None or ms - seen > GAP
        want[partition, offset] = (True, 0, "", "", "") if landing else (False, 10 + page, "type", "", f"tab{page}")
        last[mid, session] = (ms, offset)
    record = wire.message_class("MobilePageWithSession").FromString
    found = live.published(spark, sink).collect()
    got = {(r.partition, r.offset): record(bytes(r.value)) for r in found}
    assert len(found) == len(want)
    assert want == {
        k: (v.is_landing_page, v.refer_page_id, v.refer_page_type, v.refer_page_param, v.refer_tab_page_id)
        for k, v in got.items()
    }
