"""The enriched table, kept current as hourly files land.

The table is a folder to which every run adds one subfolder of published rows
(see ``clicktrail.operators.revisions``). Nothing in it is ever changed or
removed: a view's current values are those of its highest revision, which
``current_views`` returns. A subfolder counts once Spark has finished it, and its
name tells the hours it covers, so an interrupted run leaves no trace in the
table and an hour that is run again adds nothing.

One process at a time may add to a table, in order of the hours. Files that land
after their hour was run are not looked at again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.operators import clean, revisions, sessions
from clicktrail.operators.clean import DEFAULT_APP, MESSAGE_ID
from clicktrail.operators.scan import SplitPolicy, assign_blocks, drop_copies
from clicktrail.plans import batch
from clicktrail.sources.tables import finished_folders
from clicktrail.sources.workspace import run_folder

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
# Hours that a catch-up runs together.
AT_ONCE = 96
# Stretches of event time that a run asks the table for.
MAX_STRETCHES = 50

_PUBLISHED = T.StructType(
    [
        T.StructField("run_hour", T.TimestampType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("refer_page_id", T.LongType()),
        *[T.StructField(f"refer_{c}", T.StringType()) for c in ("page_type", "page_param", "tab_page_id")],
        T.StructField("is_landing_page", T.BooleanType()),
        T.StructField("mid", T.StringType()),
        T.StructField("session_key", T.StringType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("page_id", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in ("page_type", "page_param", "tab_page_id")],
    ]
)


def published_rows(spark: SparkSession, table: str) -> DataFrame:
    """Every row that any run has published."""
    folders = finished_folders(spark, table)
    if not folders:
        return spark.createDataFrame([], _PUBLISHED)
    return spark.read.schema(_PUBLISHED).parquet(*folders)


def current_views(spark: SparkSession, table: str) -> DataFrame:
    """The latest row of each view."""
    return revisions.latest(published_rows(spark, table))


def last_hour(spark: SparkSession, table: str) -> int | None:
    """The last hour that was run, in hours since 1970; None for a new table."""
    return max((int(os.path.basename(f).split("-")[2]) for f in finished_folders(spark, table)), default=None)


def _stretches(arrivals: DataFrame) -> list[tuple[int, int]]:
    """The days of event time, joined to few stretches, within which neighbours of ``arrivals`` lie.

    Event time is capped at arrival, so there is one row per day since 1970 at
    most; earlier times count as one day.
    """
    day = F.greatest(F.floor(F.col("event_ms") / DAY_MS), F.lit(-1))
    days = sorted(r.day for r in arrivals.select(day.alias("day")).distinct().collect())
    reach = 2
    while True:
        found: list[list[int]] = []
        for d in days:
            if found and d - found[-1][1] <= reach:
                found[-1][1] = d
            else:
                found.append([d, d])
        if len(found) <= MAX_STRETCHES:
            return [(a * DAY_MS - HOUR_MS if a >= 0 else -(1 << 62), (b + 1) * DAY_MS + HOUR_MS) for a, b in found]
        reach *= 2


def run_hours(
    views: DataFrame,
    blocked: DataFrame,
    table: str,
    first: int,
    last: int,
    app: str = DEFAULT_APP,
    policy: SplitPolicy = SplitPolicy(),
) -> None:
    """Publishes the hours of arrival from ``first`` to ``last`` (hours since 1970) that were not run yet."""
    spark = views.sparkSession
    done = last_hour(spark, table)
    first = first if done is None else max(first, done + 1)
    if first > last:
        return
    landed = views.filter(
        (F.col("ingest_time") >= F.timestamp_millis(F.lit(first * HOUR_MS)))
        & (F.col("ingest_time") < F.timestamp_millis(F.lit((last + 1) * HOUR_MS)))
    )
    columns = [*MESSAGE_ID, "ingest_time", "app_name", "mid", "session_id", "page_start_time", *sessions.REFERRER_FIELDS]
    arrivals = clean.with_event_time(clean.eligible(landed.select(*columns), blocked, app)).select(
        *MESSAGE_ID,
        "mid",
        F.coalesce("session_id", F.lit("")).alias("session_key"),
        "event_ms",
        *sessions.REFERRER_FIELDS,
        (F.floor(F.unix_millis("ingest_time") / HOUR_MS) - first + 1).cast("int").alias("run"),
    )
    near = F.lit(False)
    for start, end in _stretches(arrivals):
        near = near | F.col("event_ms").between(start, end)
    with sessions.releasing_kept_rows():
        known = sessions.materialize(revisions.published_around(published_rows(spark, table).filter(near), arrivals))
        rows = arrivals.unionByName(known.select(*arrivals.drop("run").columns, F.lit(0).alias("run")))
        order = ["event_ms", *MESSAGE_ID]
        rows = sessions.materialize(drop_copies(assign_blocks(rows, "mid", order, policy), "mid", order))
        found = revisions.revised_views(rows, known, last - first + 1)
        hour = F.timestamp_seconds((F.col("run").cast("long") + (first - 1)) * 3600)
        # In order of event time, so that later runs skip the files' other parts.
        published = found.withColumn("run_hour", hour).select(*_PUBLISHED.names).sortWithinPartitions("event_ms")
        published.write.parquet(os.path.join(table, f"hours-{first}-{last}-{uuid.uuid4().hex}"))


def catch_up(views: DataFrame, blocked: DataFrame, table: str, at_once: int = AT_ONCE, **options) -> DataFrame:
    """Runs every hour of arrival in ``views`` that ``table`` lacks, and returns all published rows."""
    ms = F.unix_millis("ingest_time")
    first, last = views.agg(F.min(ms), F.max(ms)).first()
    if first is not None:
        for hour in range(first // HOUR_MS, last // HOUR_MS + 1, at_once):
            run_hours(views, blocked, table, hour, min(hour + at_once - 1, last // HOUR_MS), **options)
    return published_rows(views.sparkSession, table)


def hourly_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """What the hourly runs over the landed views publish, in a new table under the shared folder."""
    table = run_folder(spark, "hourly-enrichment")
    rows = catch_up(batch.page_views(spark, root), batch.blocked_devices(spark, root), table)
    return rows.select("run_hour", *MESSAGE_ID, "revision", *revisions.VALUES)
