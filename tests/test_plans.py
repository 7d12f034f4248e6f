"""Plan shape: pushed filters, pruned columns, no Python in batch labelling, partition-count invariance."""

from __future__ import annotations

from clicktrail.plans import batch
from compare import spark_rows
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_eligibility_filter_reaches_the_scan(spark):
    plan = _plan(batch.path_ids(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "src_offset" in line]
    assert scans
    for line in scans:
        assert "app_name" in line and "PushedFilters" in line and "EqualTo(app_name" in line
        assert "page_param" not in line.split("ReadSchema")[-1]


def test_wide_columns_are_read_for_eligible_views_only(spark):
    plan = _plan(batch.enrich_backfill(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "user_agent" in line.split("ReadSchema")[-1]]
    assert scans and all("EqualTo(app_name" in line for line in scans)


def test_labels_read_only_needed_columns(spark):
    plan = _plan(batch.landing_page(spark, data_dir("sf0.01")))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "ReadSchema" in line and "src_offset" in line:
            schema = line.split("ReadSchema:")[1]
            assert "user_agent" not in schema and "source_from" not in schema


def test_batch_labelling_runs_without_python(spark):
    plan = _plan(batch.enrich_backfill(spark, data_dir("sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_results_do_not_depend_on_partition_count(spark):
    root = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = spark_rows(batch.path_ids(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = spark_rows(batch.path_ids(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen


def test_write_jobs_release_their_kept_rows(spark, tmp_path):
    from clicktrail.operators import sessions
    from clicktrail.plans import payload_jobs

    root = data_dir("sf0.01")
    with sessions.releasing_kept_rows():
        rows = sessions.sequenced_views(batch.page_views(spark, root), batch.blocked_devices(spark, root))
        assert rows.storageLevel.useMemory
    assert not rows.storageLevel.useMemory

    written = payload_jobs.run_trace_backfill(spark, root, str(tmp_path / "run"))
    again = payload_jobs.trace_steps(spark, root)
    assert spark_rows(written) == spark_rows(again.select(*written.columns))
