"""Aggregate reports over visits, devices and the raw feed.

Every report is a grouped aggregate whose partial (map-side) step runs before
the shuffle, so a device or page type holding a large share of the views adds
one partial row per task, not all of its views, to the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.time import utc_day
from clicktrail.operators.clean import (
    BROADCAST_BLOCKLIST_ROWS,
    MESSAGE_ID,
    checked_broadcast,
    unique_messages,
)
from clicktrail.schema import VIEW_COLUMNS



def _text(col: str):
    return F.coalesce(F.col(col), F.lit(""))


def visit_summary(labelled: DataFrame, ids: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """One row per visit from views labelled by ``with_visits``."""
    order = F.struct("event_ms", *ids)
    return labelled.groupBy("mid", "session_key", "visit_start_ms").agg(
        F.count(F.lit(1)).alias("views"),
        (F.max("event_ms") - F.min("event_ms")).alias("duration_ms"),
        F.min_by(_text("page_type"), order).alias("landing_page_type"),
        F.max_by(_text("page_type"), order).alias("exit_page_type"),
        F.count("goods_id").alias("goods_views"),
    )


def exit_pages(summary: DataFrame) -> DataFrame:
    """Visits per exit page type, from ``visit_summary``."""
    return summary.groupBy(F.col("exit_page_type").alias("page_type")).agg(
        F.count(F.lit(1)).alias("visits")
    )


def landing_page_counts(labelled: DataFrame) -> DataFrame:
    """Landings and distinct devices per UTC day and landing page type."""
    landings = labelled.filter(F.col("is_landing_page"))
    return landings.groupBy(
        utc_day("event_ms").alias("day"), _text("page_type").alias("page_type")
    ).agg(F.count(F.lit(1)).alias("landings"), F.count_distinct("mid").alias("devices"))


def page_transitions(labelled: DataFrame) -> DataFrame:
    """Views per (landing flag, referrer page type, page type)."""
    return labelled.groupBy(
        "is_landing_page", "refer_page_type", _text("page_type").alias("page_type")
    ).agg(F.count(F.lit(1)).alias("views"))


def parent_page_agreement(labelled: DataFrame) -> DataFrame:
    """Per app version, how the client's ``parent_page`` compares with the computed referrer."""
    inner = labelled.filter(~F.col("is_landing_page"))
    parent = F.col("parent_page")

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return inner.groupBy(_text("app_version").alias("app_version")).agg(
        F.count(F.lit(1)).alias("views"),
        flag(parent == F.col("refer_page_type")).alias("agree"),
        flag(parent.isNotNull() & (parent != F.col("refer_page_type"))).alias("differ"),
        flag(parent.isNull()).alias("missing"),
    )


def visit_duration_quantiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile visit duration per landing page type.

    ``percentile_approx`` keeps a bounded sketch per group, with rank error
    at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return summary.groupBy("landing_page_type").agg(
        F.count(F.lit(1)).alias("visits"), q.alias("_q")
    ).select(
        "landing_page_type",
        "visits",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p90_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def top_devices(rows: DataFrame, k: int = 20, ids: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """The ``k`` devices with the most messages; ties go to the smaller device id.

    Messages are counted by distinct id (copies count once) in one exchange on
    the device; the top ``k`` is taken per partition and merged (no global
    sort of all devices).
    """
    counts = rows.groupBy("mid").agg(F.count_distinct(F.struct(*ids)).alias("views"))
    top = counts.orderBy(F.col("views").desc(), F.col("mid").asc()).limit(k)
    w = Window.orderBy(F.col("views").desc(), F.col("mid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "mid", "views")


def blocked_device_activity(
    views: DataFrame, blocked: DataFrame, max_broadcast_rows: int = BROADCAST_BLOCKLIST_ROWS
) -> DataFrame:
    """Per blocklist entry: matching messages (any app) and their first and last arrival."""
    listed = blocked.select("mid", "reason")
    ids = checked_broadcast(listed.select(F.col("mid").alias("_listed")).distinct(), max_broadcast_rows)
    hits = views.select(*MESSAGE_ID, "mid", "ingest_time").join(
        ids, F.col("mid") == F.col("_listed"), "left_semi"
    )
    activity = unique_messages(hits).groupBy(F.col("mid").alias("_m")).agg(
        F.count(F.lit(1)).alias("_views"),
        F.min("ingest_time").alias("first_ingest"),
        F.max("ingest_time").alias("last_ingest"),
    )
    return listed.join(activity, F.col("mid") == F.col("_m"), "left").select(
        "mid",
        "reason",
        F.coalesce(F.col("_views"), F.lit(0)).cast("bigint").alias("views"),
        "first_ingest",
        "last_ingest",
    )


def _record_print(schema: T.StructType, columns: Sequence[str]) -> Column:
    """SHA-256 of the named columns; equal exactly where all of them are, NULL equal to NULL.

    Each value is written with its length, so no two records write the same text.
    """

    def texts(value: Column, kind: T.DataType) -> list[Column]:
        if isinstance(kind, T.StructType):
            fields = [text for f in kind.fields for text in texts(value[f.name], f.dataType)]
            return [value.isNull().cast("string"), *fields]
        if isinstance(kind, T.DoubleType):
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        return [value.cast("string")]

    values = F.array(*[text for c in columns for text in texts(F.col(c), schema[c].dataType)])
    sized = F.transform(values, lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")))
    return F.unhex(F.sha2(F.array_join(sized, ""), 256))


def duplicate_deliveries(views: DataFrame, record_cols: Sequence[str] = VIEW_COLUMNS) -> DataFrame:
    """Groups of two or more distinct messages whose records are equal, NULL equal to NULL.

    Copies of one message (same id) are folded by counting distinct ids.
    Records are compared by a fingerprint of all their columns, so the wide rows
    never leave the task that reads them, however many of them are repeated.
    """
    shown = ["mid", "tab_page_id", "page_start_time"]
    first = F.struct("ingest_time", *MESSAGE_ID, *shown)
    marked = views.select(_record_print(views.schema, record_cols).alias("_print"), first.alias("_message"))
    ids = F.struct(*[F.col("_message")[c].alias(c) for c in MESSAGE_ID])
    groups = marked.groupBy("_print").agg(F.count_distinct(ids).alias("copies"), F.min("_message").alias("_first"))
    return groups.filter(F.col("copies") >= 2).select(
        F.col("_first.src_partition").alias("first_partition"),
        F.col("_first.src_offset").alias("first_offset"),
        *[F.col("_first")[c].alias(c) for c in shown],
        "copies",
    )
