"""Batch jobs over landed page views.

Each job takes a ``SparkSession`` and the folder holding the tables
(``page_views.parquet``, ``blocked_devices.parquet``, ``view_payloads.parquet``)
and returns a DataFrame; nothing is collected. Jobs that share a stage, such
as the visit and path scans, build it through the same function so that a
caller can cache or write it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.time import utc_day
from clicktrail.operators import clean, ordering, paths, people, purchases, reports, sessions
from clicktrail.operators.clean import DEFAULT_APP, MESSAGE_ID, unique_messages
from clicktrail.operators.scan import SplitPolicy
from clicktrail.schema import VIEW_COLUMNS
from clicktrail.sources.tables import read_activities, read_blocked_devices, read_page_views, table_path


def page_views(spark: SparkSession, root: str) -> DataFrame:
    return read_page_views(spark, table_path(root, "page_views"))


def blocked_devices(spark: SparkSession, root: str) -> DataFrame:
    return read_blocked_devices(spark, table_path(root, "blocked_devices"))


# Cleaning -------------------------------------------------------------------


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Key and page fields with NULL read as '' or 0, one row per message."""
    return clean.fill_defaults(page_views(spark, root))


def clamp_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event time per message: the start time capped at arrival."""
    return clean.clamp_event_time(page_views(spark, root))


def filter_app(spark: SparkSession, root: str, app: str = DEFAULT_APP) -> DataFrame:
    """Messages of one app, by exact name."""
    views = page_views(spark, root).select(*MESSAGE_ID, "app_name")
    return unique_messages(clean.filter_app(views, app))


def drop_blocked_devices(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose device is not on the blocklist (NULL devices kept)."""
    views = page_views(spark, root).select(*MESSAGE_ID, "mid")
    return unique_messages(clean.drop_blocked_devices(views, blocked_devices(spark, root)))


def drop_missing_device(spark: SparkSession, root: str) -> DataFrame:
    """Messages with a device id."""
    views = page_views(spark, root).select(*MESSAGE_ID, "mid")
    return unique_messages(clean.drop_missing_device(views))


def eligible_views(spark: SparkSession, root: str, app: str = DEFAULT_APP) -> DataFrame:
    """Eligible messages with session key and capped event time."""
    return clean.eligible_views(page_views(spark, root), blocked_devices(spark, root), app)


def activity_keys(spark: SparkSession, root: str, app: str = DEFAULT_APP) -> DataFrame:
    """Eligible messages narrowed to (device, session key, raw start, event time)."""
    return clean.activity_keys(page_views(spark, root), blocked_devices(spark, root), app)


def rejected_views(spark: SparkSession, root: str, app: str = DEFAULT_APP) -> DataFrame:
    """Messages the eligibility rules drop, with the first rule each fails."""
    return clean.rejected_views(page_views(spark, root), blocked_devices(spark, root), app)


def future_clock_views(spark: SparkSession, root: str, app: str = DEFAULT_APP) -> DataFrame:
    """Eligible messages whose client clock ran ahead of arrival."""
    return clean.future_clock_views(page_views(spark, root), blocked_devices(spark, root), app)


# Visits and device runs -----------------------------------------------------

# All page fields that a view hands on as referrer.
REFERRER = tuple(sessions.REFERRER_FIELDS)


def visits(
    spark: SparkSession,
    root: str,
    columns=(),
    gap_ms: int = sessions.GAP_MS,
    app: str = DEFAULT_APP,
    policy: SplitPolicy = SplitPolicy(),
    refer=(),
    derived: dict[str, Column] | None = None,
) -> DataFrame:
    """Eligible views labelled with visit and landing flag.

    ``refer`` names the page fields to take from the view before, as
    ``refer_`` columns. ``columns`` are extra record columns to carry along
    through the scan, ``derived`` ones computed from the record; see
    ``with_record_columns`` for wide ones. The scan reads and keeps nothing else.
    """
    derived = derived or {}
    cols = list(dict.fromkeys([*refer, *columns, *derived]))
    rows = sessions.sequenced_views(
        page_views(spark, root).withColumns(derived), blocked_devices(spark, root), cols, app=app, policy=policy
    )
    return sessions.with_visits(rows, gap_ms, refer=refer)


def with_record_columns(spark: SparkSession, root: str, labelled: DataFrame, columns) -> DataFrame:
    """Attaches record columns to labelled eligible views by message id.

    The ordered scans shuffle and sort their rows several times; wide
    columns (the whole record, long page parameters, attribution) are better
    left out of them and joined once at the end: one shuffle of the wide
    rows by message id, which also removes repeated copies of a message. The
    eligibility rules go first, so no other view is shuffled.
    """
    extra = [c for c in columns if c not in labelled.columns]
    if not extra:
        return labelled
    keys = [c for c in ("app_name", "mid") if c not in extra]
    views = page_views(spark, root).select(*MESSAGE_ID, *keys, *extra)
    wide = unique_messages(clean.eligible(views, blocked_devices(spark, root)).drop(*keys))
    return labelled.join(wide, list(MESSAGE_ID))


def enrich_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every eligible landed view, untouched, plus its referrer and landing flag."""
    enriched = with_record_columns(spark, root, visits(spark, root, refer=REFERRER), VIEW_COLUMNS)
    return enriched.select(
        *MESSAGE_ID,
        *VIEW_COLUMNS,
        "refer_page_id",
        "refer_page_type",
        "refer_page_param",
        "refer_tab_page_id",
        "is_landing_page",
    )


def referrer(spark: SparkSession, root: str) -> DataFrame:
    """The page that led to each eligible view within its visit."""
    return visits(spark, root, refer=REFERRER).select(
        *MESSAGE_ID, "refer_page_id", "refer_page_type", "refer_page_param", "refer_tab_page_id"
    )


def landing_page(spark: SparkSession, root: str) -> DataFrame:
    """Whether each eligible view opens a visit."""
    return visits(spark, root).select(*MESSAGE_ID, "is_landing_page")


def session_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Each eligible view with its visit: start time and 0-based number per session key."""
    return visits(spark, root).select(*MESSAGE_ID, "mid", "session_key", "visit_start_ms", "visit_no")


def session_ends(spark: SparkSession, root: str) -> DataFrame:
    """One row per visit with its first and last event time and greatest raw start time."""
    ends = sessions.segment_ends(visits(spark, root), ["mid", "session_key"], "visit_start_ms", "visit")
    return ends.select("mid", "session_key", "visit_start_ms", "visit_end_ms", "max_page_start_time")


def device_runs(
    spark: SparkSession,
    root: str,
    columns=(),
    gap_ms: int = sessions.GAP_MS,
    policy: SplitPolicy = SplitPolicy(),
) -> DataFrame:
    """Eligible views labelled with their device run; sessions play no part."""
    rows = sessions.sequenced_views(
        page_views(spark, root), blocked_devices(spark, root), columns, policy=policy
    )
    return sessions.with_device_runs(rows, gap_ms)


def device_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Each eligible view with its device run: start time and 0-based number."""
    return device_runs(spark, root).select(*MESSAGE_ID, "mid", "run_start_ms", "run_no")


def device_ends(spark: SparkSession, root: str) -> DataFrame:
    """One row per device run with its first and last event time and greatest raw start time."""
    ends = sessions.segment_ends(device_runs(spark, root), ["mid"], "run_start_ms", "run")
    return ends.select("mid", "run_start_ms", "run_end_ms", "max_page_start_time")


def trace_cap(spark: SparkSession, root: str, cap: int = paths.TRACE_CAP) -> DataFrame:
    """Each eligible view with its trace: blocks of ``cap`` views of a device run."""
    traced = paths.with_traces(device_runs(spark, root), cap)
    return traced.select(*MESSAGE_ID, "mid", "run_start_ms", "trace_no", "trace_pos")


# Paths ----------------------------------------------------------------------


def enriched_paths(
    spark: SparkSession,
    root: str,
    columns=(),
    gap_ms: int = sessions.GAP_MS,
    cap: int = paths.TRACE_CAP,
    policy: SplitPolicy = SplitPolicy(),
    refer=("page_id",),
) -> DataFrame:
    """Eligible views with visit, referrer, device run, trace and path labels.

    ``refer`` names the referrer fields to keep; paths need ``page_id``.

    Both ordered scans run over the same (device, block) partitioning.
    """
    labelled = visits(spark, root, columns, gap_ms, policy=policy, refer=refer)
    labelled = sessions.with_device_runs(labelled, gap_ms)
    return paths.with_paths(paths.with_traces(labelled, cap))


def trace_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each enriched view projected to a path step before numbering."""
    return paths.trace_rows(with_record_columns(spark, root, visits(spark, root), paths.STEP_COLUMNS))


def path_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each eligible view with its device run, trace, path id and step number."""
    return enriched_paths(spark, root).select(
        *MESSAGE_ID, "mid", "run_start_ms", "trace_no", "path_id", "path_no"
    )


def trace_steps(spark: SparkSession, root: str) -> DataFrame:
    """Numbered path steps, one per eligible view: the path-step table."""
    return paths.path_steps(with_record_columns(spark, root, enriched_paths(spark, root), paths.STEP_COLUMNS))


def path_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per navigation path."""
    return paths.path_summary(enriched_paths(spark, root, ["page_type"]))


def device_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per device run with views, visits, traces and paths."""
    return paths.device_run_summary(enriched_paths(spark, root))


def path_routes(spark: SparkSession, root: str, policy: SplitPolicy = SplitPolicy()) -> DataFrame:
    """Every distinct sequence of page types that a path follows, and how often."""
    return paths.path_routes(enriched_paths(spark, root, ["page_type"], policy=policy))


def goods_path_origin(spark: SparkSession, root: str) -> DataFrame:
    """For each product view, the first page of its path."""
    return paths.goods_path_origin(enriched_paths(spark, root, ["goods_id", "page_type", "page_origin"]))


def path_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each path step with its page level and back-navigation flag."""
    return paths.path_levels(enriched_paths(spark, root, ["page_type", "page_param"]))


def trace_source_dims(spark: SparkSession, root: str) -> DataFrame:
    """Each path step with source dimensions and activity from the attribution in force."""
    steps = with_record_columns(spark, root, enriched_paths(spark, root), ["source_from"])
    return paths.trace_source_dims(steps, read_activities(spark, table_path(root, "activities")))


# Visit reports ----------------------------------------------------------------


def visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per visit: size, duration, landing and exit page types, product views."""
    return reports.visit_summary(visits(spark, root, ["page_type", "goods_id"]))


def exit_pages(spark: SparkSession, root: str) -> DataFrame:
    """Visits per exit page type."""
    return reports.exit_pages(visit_summary(spark, root))


def landing_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landings and distinct devices per UTC day and landing page type."""
    return reports.landing_page_counts(visits(spark, root, ["page_type"]))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often each page type follows each other within a visit."""
    return reports.page_transitions(visits(spark, root, refer=["page_type"]))


def parent_page_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per app version, agreement of the client's previous-page field with the referrer."""
    return reports.parent_page_agreement(visits(spark, root, ["app_version", "parent_page"], refer=["page_type"]))


def approx_visit_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate visit-duration quantiles per landing page type."""
    return reports.visit_duration_quantiles(visit_summary(spark, root))


def brand_source_report(spark: SparkSession, root: str, policy: SplitPolicy = SplitPolicy()) -> DataFrame:
    """Product views, visits and devices by brand and the source last named in the visit."""
    labelled = visits(spark, root, ["brand_id", "goods_id"], policy=policy, derived={"source": purchases.source()})
    return purchases.brand_sources(labelled)


def purchase_funnel(
    spark: SparkSession, root: str, stages=purchases.STAGES, policy: SplitPolicy = SplitPolicy()
) -> DataFrame:
    """How many visits and devices reach each stage of a purchase, by landing page type."""
    progress = purchases.visit_progress(visits(spark, root, ["page_type"], policy=policy), stages)
    return purchases.purchase_funnel(progress, stages)


def source_credit(spark: SparkSession, root: str, policy: SplitPolicy = SplitPolicy()) -> DataFrame:
    """The paying visits shared out among the entry sources that led to them."""
    touch = F.when(F.col("source_from").isNotNull(), F.coalesce("source_from.start", F.lit("")))
    labelled = visits(spark, root, ["page_type"], policy=policy, derived={"touch": touch})
    return purchases.source_credit(purchases.source_moves(labelled))


# Device reports ---------------------------------------------------------------


def _eligible_narrow(spark: SparkSession, root: str, columns=(), unique: bool = True) -> DataFrame:
    """Eligible messages with ``event_ms``; ``unique=False`` keeps repeated copies
    for jobs that copies cannot change (distinct counts, per-id counts)."""
    views = page_views(spark, root).select(
        *MESSAGE_ID, "app_name", "mid", "page_start_time", "ingest_time", *columns
    )
    kept = clean.eligible(views, blocked_devices(spark, root))
    if unique:
        kept = unique_messages(kept)
    return clean.with_event_time(kept)


def approx_daily_devices(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per UTC day among eligible views.

    Copies of a message carry the same device and day, so they are not removed first.
    """
    rows = _eligible_narrow(spark, root, unique=False).withColumn("day", utc_day("event_ms"))
    return rows.groupBy("day").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("devices")
    )


def approx_page_reach(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices reaching each page type."""
    rows = _eligible_narrow(spark, root, ["page_type"], unique=False)
    return rows.groupBy(F.coalesce(F.col("page_type"), F.lit("")).alias("page_type")).agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("devices")
    )


def top_devices(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` devices with the most eligible views."""
    return reports.top_devices(_eligible_narrow(spark, root, unique=False), k)


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many devices first seen on a day come back on each later day."""
    return people.device_retention(_eligible_narrow(spark, root, unique=False))


def person_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each device with the person it belongs to, by the accounts used on it."""
    return people.person_groups(_eligible_narrow(spark, root, ["ruid"], unique=False))


def blocked_device_activity(spark: SparkSession, root: str) -> DataFrame:
    """Traffic each blocklist entry removes."""
    return reports.blocked_device_activity(page_views(spark, root), blocked_devices(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Groups of distinct messages carrying identical records."""
    return reports.duplicate_deliveries(page_views(spark, root))



# Ordering -------------------------------------------------------------------


def reorder_views(
    spark: SparkSession, root: str, size_ms: int = ordering.WINDOW_MS, policy: SplitPolicy = SplitPolicy()
) -> DataFrame:
    """Each eligible view's (device, window) and its position there in event order."""
    rows = sessions.sequenced_views(page_views(spark, root), blocked_devices(spark, root), policy=policy)
    return ordering.reorder_views(rows, size_ms).select(
        *MESSAGE_ID, "mid", "window_start_ms", "release_pos"
    )


def latest_view(spark: SparkSession, root: str, size_ms: int = ordering.WINDOW_MS) -> DataFrame:
    """The last view of each device in each tumbling window."""
    return ordering.latest_view(_eligible_narrow(spark, root, ["page_id", "page_type"]), size_ms)
