"""Hourly runs: equal to recomputing every hour, however the hours are grouped; reruns change nothing."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clicktrail.operators import revisions
from clicktrail.operators.clean import DEFAULT_APP, MESSAGE_ID
from clicktrail.operators.scan import SplitPolicy
from clicktrail.plans import batch, batch_sql, hourly
from clicktrail.schema import BLOCKED_DEVICES_TYPE, PAGE_VIEWS_TYPE
from compare import assert_same, duck, duck_rows, spark_rows
from conftest import data_dir

PUBLISHED = ["run_hour", *MESSAGE_ID, "revision", *revisions.VALUES]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_runs_over_the_landed_views(spark, sf):
    assert_same(hourly.hourly_enrichment(spark, data_dir(sf)), duck(data_dir(sf)), batch_sql.HOURLY_ENRICHMENT_SQL)


@pytest.fixture(scope="module")
def late_views(spark, tmp_path_factory):
    """Views of few busy sessions over six hours, many of them hours late (made up for the test)."""
    rng, rows = random.Random(11), []
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for offset in range(400):
        ms = rng.randrange(0, 5 * 3_600_000, 60_000)
        late = rng.choice([0, 0, 0, 1, 3]) * 3_600_000
        row = dict.fromkeys(PAGE_VIEWS_TYPE.names)
        row |= {"src_partition": offset % 3, "src_offset": offset, "ingest_time": start + dt.timedelta(milliseconds=min(ms + late, 6 * 3_600_000 - 1))}
        row |= {"app_name": DEFAULT_APP, "mid": f"d{offset % 2}", "session_id": rng.choice(["s", None]), "page_id": offset % 4}
        row["page_start_time"] = int(start.timestamp() * 1000) + ms
        rows.append(tuple(row.values()))
    root = str(tmp_path_factory.mktemp("late"))
    spark.createDataFrame(rows + rows[:20], PAGE_VIEWS_TYPE).coalesce(1).write.parquet(f"{root}/page_views.parquet")
    spark.createDataFrame([("x", "test", start)], BLOCKED_DEVICES_TYPE).coalesce(1).write.parquet(f"{root}/blocked_devices.parquet")
    return root


@pytest.mark.parametrize(
    "at_once,policy", [(1, SplitPolicy()), (4, SplitPolicy(min_split_rows=0, block_ms=600_000)), (6, SplitPolicy())]
)
def test_hours_give_the_same_rows_in_any_grouping(spark, late_views, tmp_path, at_once, policy):
    views, blocked = batch.page_views(spark, late_views), batch.blocked_devices(spark, late_views)
    table = str(tmp_path / "enriched")
    got = spark_rows(hourly.catch_up(views, blocked, table, at_once, policy=policy).select(*PUBLISHED))
    con = duck(late_views)
    for name in ("page_views", "blocked_devices"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{late_views}/{name}.parquet/*.parquet')")
    assert got == duck_rows(con, batch_sql.HOURLY_ENRICHMENT_SQL)
    assert any(r[3] >= 2 for r in got)

    last = hourly.last_hour(spark, table)
    hourly.run_hours(views, blocked, table, last, last)
    assert spark_rows(hourly.published_rows(spark, table).select(*PUBLISHED)) == got
    current = hourly.current_views(spark, table)
    refer = [c for c in revisions.VALUES if c.startswith("refer_")]
    assert spark_rows(current.select(*MESSAGE_ID, *refer)) == spark_rows(batch.referrer(spark, late_views))
    assert spark_rows(current.select(*MESSAGE_ID, "is_landing_page")) == spark_rows(batch.landing_page(spark, late_views))
