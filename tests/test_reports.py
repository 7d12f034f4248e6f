"""Approximate reports stay within their error bounds; path-step payloads decode back."""

from __future__ import annotations

import json

from clicktrail.functions import wire
from clicktrail.operators import reports
from clicktrail.plans import batch, payload_jobs
from clicktrail.plans.batch_sql import VISIT_SUMMARY_SQL
from compare import duck
from conftest import data_dir

ELIGIBLE = """
WITH msg AS (SELECT * FROM page_views
             QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY ingest_time) = 1)
SELECT *, least(coalesce(page_start_time, 0), epoch_ms(ingest_time)) AS event_ms FROM msg
WHERE app_name = '特卖会' AND mid IS NOT NULL AND mid <> ''
  AND mid NOT IN (SELECT mid FROM blocked_devices WHERE mid IS NOT NULL)
"""


def test_approx_distinct_devices_within_five_percent(spark):
    root = data_dir("sf0.1")
    con = duck(root)
    daily = dict(
        con.execute(
            f"SELECT CAST(make_timestamp(event_ms * 1000) AS DATE), count(DISTINCT mid) FROM ({ELIGIBLE}) GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: r.devices for r in batch.approx_daily_devices(spark, root).collect()}
    assert set(got) == set(daily)
    assert all(abs(got[d] - daily[d]) <= 0.05 * daily[d] for d in daily)
    reach = dict(
        con.execute(f"SELECT coalesce(page_type, ''), count(DISTINCT mid) FROM ({ELIGIBLE}) GROUP BY 1").fetchall()
    )
    got = {r.page_type: r.devices for r in batch.approx_page_reach(spark, root).collect()}
    assert set(got) == set(reach)
    assert all(abs(got[p] - reach[p]) <= 0.05 * reach[p] for p in reach)


def test_duration_quantiles_have_allowed_rank(spark):
    root = data_dir("sf0.1")
    visits = duck(root).execute(f"WITH {VISIT_SUMMARY_SQL.split('WITH', 1)[1]}").fetch_df()
    got = batch.approx_visit_duration_quantiles(spark, root).collect()
    assert sum(r.visits for r in got) == len(visits)
    for r in got:
        durations = sorted(visits.loc[visits.landing_page_type == r.landing_page_type, "duration_ms"])
        n = len(durations)
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, d in enumerate(durations) if d == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in range(ranks[0], ranks[-1] + 1))


def test_trace_payloads_decode_to_the_steps(spark):
    root = data_dir("sf0.001")
    steps = {(r.src_partition, r.src_offset): r for r in batch.trace_steps(spark, root).collect()}
    cls = wire.message_class("MobilePageTrace")
    for row in payload_jobs.encode_trace_rows(spark, root).collect():
        step = steps[(row.src_partition, row.src_offset)]
        msg = cls()
        msg.ParseFromString(row.value)
        assert msg.mid == step.mid and msg.path_id == step.path_id and msg.path_no == step.path_no
        assert msg.HasField("page_id") == (step.page_id is not None)
        if step.session_id is not None and step.session_id.lstrip("+-").isdigit() and abs(int(step.session_id)) < 2**63:
            assert msg.session_id == int(step.session_id)
        else:
            assert not msg.HasField("session_id")
        attrs = {k[len("source_from_"):]: v for k, v in step.asDict().items() if k.startswith("source_from_") and v is not None}
        if attrs:
            assert json.loads(msg.source_from) == attrs
        else:
            assert not msg.HasField("source_from")
        assert not msg.HasField("dim_fst_source") and not msg.HasField("activity_name")


def test_repeated_records_are_found_without_moving_them(spark):
    # Made-up records: only the first three are equal, the first two of them are one message.
    records = [(1, "ab", None, 0.0), (1, "ab", None, 0.0), (2, "ab", None, -0.0), (3, "a", "b", 0.0), (4, None, "ab", 0.0), (5, "", "ab", 0.0)]
    rows = spark.createDataFrame(
        [(0, i, i, mid, tab, 7, time) for i, mid, tab, time in records],
        "src_partition int, src_offset long, ingest_time long, mid string, tab_page_id string, page_start_time long, request_time double",
    )
    found = reports.duplicate_deliveries(rows, ["mid", "tab_page_id", "page_start_time", "request_time"])
    assert [tuple(r) for r in found.collect()] == [(0, 1, "ab", None, 7, 2)]
    moved = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert moved and not any("request_time" in line or "_code" in line for line in moved)
