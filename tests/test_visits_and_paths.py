"""Visits, referrers, device runs and paths on small hand-built inputs.

The rows below are made up for the test: they exercise ties, exact gap
boundaries, sessions that collide when keys are concatenated, absent and empty
session ids, repeated deliveries and hot devices split into blocks.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import paths, purchases, sessions
from clicktrail.operators.scan import SplitPolicy
from clicktrail.plans import batch, batch_sql
from clicktrail.schema import BLOCKED_DEVICES_TYPE, PAGE_VIEWS_TYPE
from compare import duck, duck_rows, spark_rows
from conftest import data_dir

APP = "特卖会"
ARRIVAL = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)

# (offset, mid, session_id, page_start_time, page_id)
CASE_ROWS = [
    (1, "d1", "s1", 2000, 20),
    (2, "d1", "s1", 1000, 10),
    (3, "d1", "s2", 6000, 30),
    (4, "d1", "s1", 7000, None),
    (5, "d1", "s1", 7000, 50),
    (6, "d1", "s1", 3607000, 60),
    (7, "d1", "s1", 7207001, 70),
    (8, "ab", "c", 1000, 80),
    (9, "a", "bc", 2000, 90),
    (10, "d2", None, 1000, 11),
    (11, "d2", "", 2000, 12),
]

# offset -> (is_landing_page, refer_page_id, path_id, path_no)
EXPECTED = {
    1: (False, 10, 0, 1),
    2: (True, 0, 0, 0),
    3: (True, 0, 1, 0),
    4: (False, 20, 1, 1),
    5: (False, 0, 2, 0),
    6: (False, 50, 2, 1),
    7: (True, 0, 0, 0),
    8: (True, 0, 0, 0),
    9: (True, 0, 0, 0),
    10: (True, 0, 0, 0),
    11: (False, 11, 0, 1),
}


def _views(spark, rows):
    names = PAGE_VIEWS_TYPE.names
    data = []
    for offset, mid, session_id, start, page_id in rows:
        rec = dict.fromkeys(names)
        rec.update(
            src_partition=0,
            src_offset=offset,
            ingest_time=ARRIVAL,
            app_name=APP,
            mid=mid,
            session_id=session_id,
            page_start_time=start,
            page_id=page_id,
        )
        data.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(data, PAGE_VIEWS_TYPE)


def _blocked(spark):
    return spark.createDataFrame([("blocked-device", "test", ARRIVAL)], BLOCKED_DEVICES_TYPE)


def _labelled(spark, rows, cap=paths.TRACE_CAP, policy=SplitPolicy()):
    seq = sessions.sequenced_views(
        _views(spark, rows), _blocked(spark), list(sessions.REFERRER_FIELDS), app=APP, policy=policy
    )
    runs = sessions.with_device_runs(sessions.with_visits(seq))
    return paths.with_paths(paths.with_traces(runs, cap))


@pytest.mark.parametrize(
    "policy",
    [
        SplitPolicy(),
        SplitPolicy(min_split_rows=0, block_ms=1000),
        SplitPolicy(min_split_rows=0, block_ms=3_600_000, block_rows=1),
    ],
    ids=["whole", "time-split", "tie-split"],
)
def test_hand_worked_cases(spark, policy):
    got = {
        r.src_offset: (r.is_landing_page, r.refer_page_id, r.path_id, r.path_no)
        for r in _labelled(spark, CASE_ROWS, policy=policy).collect()
    }
    assert got == EXPECTED


def test_visit_and_run_counts(spark):
    lab = _labelled(spark, CASE_ROWS)
    visits = sessions.segment_ends(lab, ["mid", "session_key"], "visit_start_ms", "visit")
    runs = sessions.segment_ends(lab, ["mid"], "run_start_ms", "run")
    assert visits.count() == 6
    assert runs.count() == 5
    assert lab.filter(F.col("is_landing_page")).count() == visits.count()


def test_cap_restarts_paths(spark):
    got = {r.src_offset: (r.trace_no, r.path_id, r.path_no) for r in _labelled(spark, CASE_ROWS, cap=4).collect()}
    assert got[5] == (1, 0, 0)
    assert got[6] == (1, 0, 1)


def test_repeated_delivery_counts_once(spark):
    rows = CASE_ROWS + [CASE_ROWS[0]]  # the same message landed twice
    assert _labelled(spark, rows).count() == len(CASE_ROWS)


@pytest.mark.parametrize(
    "min_split_rows,block_ms,block_rows",
    [(0, 1000, 1_000_000), (0, 60_000, 3), (0, 86_400_000, 2), (24, 60_000, 3)],
)
def test_split_devices_match_reference(spark, min_split_rows, block_ms, block_rows):
    # With min_split_rows=24 about half of the devices are split and half are
    # scanned whole, so both branches of the scan meet in one result.
    root = data_dir("sf0.01")
    policy = SplitPolicy(min_split_rows=min_split_rows, block_ms=block_ms, block_rows=block_rows)
    lab = batch.enriched_paths(spark, root, policy=policy, refer=batch.REFERRER)
    cols = ["src_partition", "src_offset", "mid", "run_start_ms", "trace_no", "path_id", "path_no"]
    assert spark_rows(lab.select(*cols)) == duck_rows(duck(root), batch_sql.PATH_IDS_SQL)
    ref = ["src_partition", "src_offset", "refer_page_id", "refer_page_type", "refer_page_param", "refer_tab_page_id"]
    assert spark_rows(lab.select(*ref)) == duck_rows(duck(root), batch_sql.REFERRER_SQL)


def test_path_levels_detect_returns(spark):
    # Made-up path: A, B, C, B (back to B), B (reload), D.
    rows = [(i, "d9", "s", 1000 * i, page) for i, page in enumerate([1, 2, 3, 2, 2, 4], start=1)]
    lab = _labelled(spark, rows)
    lv = paths.path_levels(lab)
    got = sorted((r.src_offset, r.page_level, r.is_back) for r in lv.collect())
    assert got == [(1, 0, False), (2, 1, False), (3, 2, False), (4, 1, True), (5, 1, False), (6, 2, False)]


def test_levels_of_many_paths_take_one_pass(spark):
    # Made-up paths. The large page ids differ only in their last digit.
    big = 2**53
    pages = {0: [big, big + 1, None, big], 1: [big + 1, None, None], 2: [big]}
    steps = [
        (0, 10 * path + no, "d9", 0, 0, path, no, page, "t", None)
        for path, walked in pages.items()
        for no, page in enumerate(walked)
    ]
    columns = "src_partition int, src_offset long, mid string, run_start_ms long, trace_no int, path_id long, path_no long"
    rows = spark.createDataFrame(steps[::-1], f"{columns}, page_id long, page_type string, page_param string")
    levels = paths.path_levels(rows)
    got = {r.src_offset: (r.page_level, r.is_back, r.back_levels) for r in levels.collect()}
    assert [got[i] for i in range(4)] == [(0, False, 0), (1, False, 0), (2, False, 0), (0, True, 2)]
    assert [got[i] for i in (10, 11, 12, 20)] == [(0, False, 0), (1, False, 0), (1, False, 0), (0, False, 0)]
    plan = levels._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroups" not in plan and "Join" not in plan


@pytest.mark.parametrize("min_split_rows,block_ms,block_rows", [(0, 1000, 2), (24, 60_000, 3)])
def test_split_reorder_matches_reference(spark, min_split_rows, block_ms, block_rows):
    # Blocks far smaller than a 5 s window: positions must carry across cuts.
    root = data_dir("sf0.01")
    policy = SplitPolicy(min_split_rows=min_split_rows, block_ms=block_ms, block_rows=block_rows)
    got = batch.reorder_views(spark, root, policy=policy)
    assert spark_rows(got) == duck_rows(duck(root), batch_sql.REORDER_VIEWS_SQL)


SPLITS = [SplitPolicy(min_split_rows=0, block_ms=60_000), SplitPolicy(min_split_rows=0, block_ms=3_600_000, block_rows=3)]


@pytest.mark.parametrize("policy", SPLITS, ids=["time-split", "row-split"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (batch.brand_source_report, batch_sql.BRAND_SOURCE_REPORT_SQL),
        (batch.purchase_funnel, batch_sql.PURCHASE_FUNNEL_SQL),
        (batch.path_routes, batch_sql.PATH_ROUTES_SQL),
    ],
    ids=["sources", "funnel", "routes"],
)
def test_reports_do_not_depend_on_how_devices_are_split(spark, sf_dir, job, sql, policy):
    assert spark_rows(job(spark, sf_dir, policy=policy)) == duck_rows(duck(sf_dir), sql)


def test_funnel_follows_the_order_of_the_stages(spark):
    # Page types of one visit in order, and how many of the stages a, b, a it reaches.
    cases = {"aba": 3, "baab": 2, "bb": 0, "abba": 3, "aab": 2, "xaxbxxa": 3}
    for pages, reached in cases.items():
        hits = F.array(*[F.struct(F.lit(p).alias("page_type")) for p in pages])
        cut = len(pages) // 2
        halves = [purchases.stage_steps(F.slice(hits, *part), ["a", "b", "a"]) for part in ((1, cut), (cut + 1, len(pages)))]
        whole, first, second = spark.range(1).select(purchases.stage_steps(hits, ["a", "b", "a"]), *halves).first()
        assert whole[0] == second[first[0]] == reached
