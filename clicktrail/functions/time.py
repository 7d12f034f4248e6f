"""Event-time expressions shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def capped_event_ms(start_time: Column | str, arrival: Column | str) -> Column:
    """The client's start time capped at arrival; an absent start time counts as 0.

    There is deliberately no lower bound: -999999 (a failed parse upstream) stays
    as it is, and NULL becomes 0, i.e. 1970-01-01. ``least`` alone would turn a
    NULL start into the arrival time, hence the ``coalesce`` first.
    """
    start = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.least(F.coalesce(start, F.lit(0).cast("bigint")), epoch_ms(arrival))


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond column, whatever the session time zone.

    Whole days since the epoch, rounded toward minus infinity, so negative times
    fall on 1969-12-31 and earlier.
    """
    col = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(col / F.lit(86_400_000)).cast("int"))
