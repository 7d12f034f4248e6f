"""Row-level cleaning of landed page views: defaults, event time, eligibility.

A view is *eligible* for the session and path jobs when its ``app_name`` is the
tracked app exactly, its device id ``mid`` is neither NULL nor empty, and the
device is not on the blocklist. Every comparison is exact: case, leading and
trailing spaces count, so ``'特卖会 '`` is another app and a blocklist entry with
a stray space blocks nothing.

The landed table can hold exact copies of a message (the same
``src_partition`` / ``src_offset``) from re-landed files; every job counts a
message once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import capped_event_ms, epoch_ms

# The tracked app, as its name arrives in the feed.
DEFAULT_APP = "特卖会"

MESSAGE_ID = ("src_partition", "src_offset")

# A blocklist is broadcast only when it has at most this many entries;
# a longer list goes through a shuffled anti-join instead.
BROADCAST_BLOCKLIST_ROWS = 100_000


def unique_messages(df: DataFrame, id_cols=MESSAGE_ID) -> DataFrame:
    """One row per message id. Copies of a message are identical, so any one will do.

    Select the columns a job needs before calling this, so the shuffle on the
    message id moves only those.
    """
    return df.dropDuplicates(list(id_cols))


def fill_defaults(views: DataFrame) -> DataFrame:
    """Absent key and page fields read as '' or 0, the values the jobs compute with.

    Only NULL is replaced; '', white space, -999999 and case stay as they are.
    """
    texts = ["mid", "session_id", "page_type", "page_param", "tab_page_id"]
    numbers = ["page_id", "page_start_time"]
    return unique_messages(views.select(*MESSAGE_ID, *texts, *numbers)).select(
        *MESSAGE_ID,
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in texts],
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in numbers],
    )


def with_event_time(views: DataFrame, arrival: str = "ingest_time") -> DataFrame:
    """Adds ``event_ms``: the client's start time capped at arrival (NULL counts as 0)."""
    return views.withColumn("event_ms", capped_event_ms("page_start_time", arrival))


def clamp_event_time(views: DataFrame, arrival: str = "ingest_time") -> DataFrame:
    """Event time per message, the stored start time unchanged."""
    narrow = unique_messages(views.select(*MESSAGE_ID, "page_start_time", arrival))
    return with_event_time(narrow, arrival).select(
        *MESSAGE_ID,
        "page_start_time",
        "event_ms",
        F.timestamp_millis("event_ms").alias("event_time"),
    )


def app_matches(app: str = DEFAULT_APP) -> Column:
    """True only for the exact app name; NULL and near misses are false."""
    return F.coalesce(F.col("app_name") == F.lit(app), F.lit(False))


def has_device() -> Column:
    """True when ``mid`` is neither NULL nor ''; white space is a device id."""
    return F.coalesce(F.col("mid") != F.lit(""), F.lit(False))


def app_filter(app: str = DEFAULT_APP) -> Column:
    """Filter form of ``app_matches``: a NULL name drops the row anyway, and the
    plain comparison is pushed into the Parquet scan."""
    return F.col("app_name") == F.lit(app)


def device_filter() -> Column:
    """Filter form of ``has_device``, pushed into the Parquet scan."""
    return F.col("mid").isNotNull() & (F.col("mid") != F.lit(""))


def filter_app(views: DataFrame, app: str = DEFAULT_APP) -> DataFrame:
    """Views of one app, by exact name."""
    return views.filter(app_filter(app))


def drop_missing_device(views: DataFrame) -> DataFrame:
    """Drops views with a NULL or empty device id."""
    return views.filter(device_filter())


def checked_broadcast(small: DataFrame, max_rows: int, known_rows: int | None = None) -> DataFrame:
    """``small`` marked for broadcast when a count proves it short; otherwise
    left to a shuffled join.

    ``known_rows`` is its size when the caller already has it.
    """
    n = small.count() if known_rows is None else known_rows
    if n <= max_rows:
        return F.broadcast(small)
    return small


def _blocked_ids(blocked: DataFrame) -> DataFrame:
    return blocked.select(F.col("mid").alias("_blocked_mid")).filter(
        F.col("_blocked_mid").isNotNull()
    ).distinct()


def drop_blocked_devices(
    views: DataFrame, blocked: DataFrame, max_broadcast_rows: int = BROADCAST_BLOCKLIST_ROWS
) -> DataFrame:
    """Drops views whose ``coalesce(mid, '')`` equals a blocklist entry exactly.

    The blocklist is a curated, short table: it is broadcast after a row count
    proves it short, and otherwise joined with a shuffle.
    """
    ids = checked_broadcast(_blocked_ids(blocked), max_broadcast_rows)
    key = F.coalesce(F.col("mid"), F.lit(""))
    return views.join(ids, key == F.col("_blocked_mid"), "left_anti")


def eligible(
    views: DataFrame, blocked: DataFrame, app: str = DEFAULT_APP
) -> DataFrame:
    """Views that pass all three rules; the filters commute, so their order is free.

    The app and device filters are plain predicates that Catalyst pushes into
    the Parquet scan; the blocklist is an anti-join.
    """
    return drop_blocked_devices(views.filter(app_filter(app) & device_filter()), blocked)


def eligible_views(
    views: DataFrame, blocked: DataFrame, app: str = DEFAULT_APP
) -> DataFrame:
    """The cleaned input of every session and path job, one row per message."""
    narrow = views.select(*MESSAGE_ID, "app_name", "mid", "session_id", "page_start_time", "ingest_time")
    kept = unique_messages(eligible(narrow, blocked, app))
    return with_event_time(kept).select(
        *MESSAGE_ID,
        "mid",
        F.coalesce(F.col("session_id"), F.lit("")).alias("session_key"),
        "page_start_time",
        "event_ms",
    )


def activity_keys(views: DataFrame, blocked: DataFrame, app: str = DEFAULT_APP) -> DataFrame:
    """Each eligible view narrowed to its two key columns and raw start time.

    Device and session stay separate columns: joined into one text, ('ab', 'c')
    and ('a', 'bc') would collide.
    """
    return eligible_views(views, blocked, app)


def rejected_views(
    views: DataFrame,
    blocked: DataFrame,
    app: str = DEFAULT_APP,
    max_broadcast_rows: int = BROADCAST_BLOCKLIST_ROWS,
) -> DataFrame:
    """Every view the eligibility rules drop, with the first rule it fails.

    Rules in order: 'app', 'no_device', 'blocked'. Together with
    ``eligible_views`` this splits the messages in two.
    """
    ids = checked_broadcast(_blocked_ids(blocked).withColumn("_listed", F.lit(True)), max_broadcast_rows)
    narrow = unique_messages(views.select(*MESSAGE_ID, "mid", "app_name"))
    flagged = narrow.join(ids, F.col("mid") == F.col("_blocked_mid"), "left")
    reason = (
        F.when(~app_matches(app), F.lit("app"))
        .when(~has_device(), F.lit("no_device"))
        .when(F.coalesce(F.col("_listed"), F.lit(False)), F.lit("blocked"))
    )
    return (
        flagged.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*MESSAGE_ID, "mid", "app_name", "reason")
    )


def future_clock_views(
    views: DataFrame, blocked: DataFrame, app: str = DEFAULT_APP
) -> DataFrame:
    """Eligible views stamped after their own arrival, with how far ahead the clock ran."""
    narrow = views.select(*MESSAGE_ID, "app_name", "mid", "page_start_time", "ingest_time")
    ahead = eligible(narrow, blocked, app).withColumn("ingest_ms", epoch_ms("ingest_time")).filter(
        F.col("page_start_time") > F.col("ingest_ms")
    )
    return unique_messages(ahead).select(
        *MESSAGE_ID,
        "mid",
        "page_start_time",
        "ingest_ms",
        (F.col("page_start_time") - F.col("ingest_ms")).alias("lead_ms"),
    )
