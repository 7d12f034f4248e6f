"""Every batch job equals its DuckDB reference query over the same tables."""

from __future__ import annotations

import pytest

from clicktrail.plans import batch, batch_sql, payload_jobs
from compare import assert_same, duck
from conftest import data_dir

CASES = [
    (batch.fill_defaults, batch_sql.FILL_DEFAULTS_SQL),
    (batch.clamp_event_time, batch_sql.CLAMP_EVENT_TIME_SQL),
    (batch.filter_app, batch_sql.FILTER_APP_SQL),
    (batch.drop_blocked_devices, batch_sql.DROP_BLOCKED_DEVICES_SQL),
    (batch.drop_missing_device, batch_sql.DROP_MISSING_DEVICE_SQL),
    (batch.eligible_views, batch_sql.ELIGIBLE_VIEWS_SQL),
    (batch.activity_keys, batch_sql.ELIGIBLE_VIEWS_SQL),
    (batch.rejected_views, batch_sql.REJECTED_VIEWS_SQL),
    (batch.future_clock_views, batch_sql.FUTURE_CLOCK_VIEWS_SQL),
    (batch.duplicate_deliveries, batch_sql.DUPLICATE_DELIVERIES_SQL),
    (batch.referrer, batch_sql.REFERRER_SQL),
    (batch.landing_page, batch_sql.LANDING_PAGE_SQL),
    (batch.session_expiry, batch_sql.SESSION_EXPIRY_SQL),
    (batch.session_ends, batch_sql.SESSION_ENDS_SQL),
    (batch.device_expiry, batch_sql.DEVICE_EXPIRY_SQL),
    (batch.device_ends, batch_sql.DEVICE_ENDS_SQL),
    (batch.trace_cap, batch_sql.TRACE_CAP_SQL),
    (batch.trace_rows, batch_sql.TRACE_ROWS_SQL),
    (batch.path_ids, batch_sql.PATH_IDS_SQL),
    (batch.trace_steps, batch_sql.TRACE_BACKFILL_SQL),
    (batch.path_summary, batch_sql.PATH_SUMMARY_SQL),
    (batch.device_run_summary, batch_sql.DEVICE_RUN_SUMMARY_SQL),
    (batch.goods_path_origin, batch_sql.GOODS_PATH_ORIGIN_SQL),
    (batch.visit_summary, batch_sql.VISIT_SUMMARY_SQL),
    (batch.exit_pages, batch_sql.EXIT_PAGES_SQL),
    (batch.landing_page_counts, batch_sql.LANDING_PAGE_COUNTS_SQL),
    (batch.page_transitions, batch_sql.PAGE_TRANSITIONS_SQL),
    (batch.parent_page_agreement, batch_sql.PARENT_PAGE_AGREEMENT_SQL),
    (batch.top_devices, batch_sql.TOP_DEVICES_SQL),
    (batch.blocked_device_activity, batch_sql.BLOCKED_DEVICE_ACTIVITY_SQL),
    (batch.reorder_views, batch_sql.REORDER_VIEWS_SQL),
    (batch.latest_view, batch_sql.LATEST_VIEW_SQL),
    (batch.trace_source_dims, batch_sql.TRACE_SOURCE_DIMS_SQL),
    (batch.path_routes, batch_sql.PATH_ROUTES_SQL),
    (batch.brand_source_report, batch_sql.BRAND_SOURCE_REPORT_SQL),
    (batch.purchase_funnel, batch_sql.PURCHASE_FUNNEL_SQL),
    (batch.device_retention, batch_sql.DEVICE_RETENTION_SQL),
    (batch.person_groups, batch_sql.PERSON_GROUPS_SQL),
    (payload_jobs.repeated_payloads, batch_sql.REPEATED_PAYLOADS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf, job, sql):
    root = data_dir(sf)
    assert_same(job(spark, root), duck(root), sql)
