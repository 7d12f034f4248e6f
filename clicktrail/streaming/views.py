"""Streaming page-view jobs: late-data handling, reordering, visits and paths.

Lateness follows the reorder window: a view may be dropped only once its
5 s tumbling window has closed, that is when the window ends at or before
the greatest event time seen so far minus 10 s. Only eligible views advance
event time, because the eligibility filter runs before the watermark.

* The windowed jobs (``drop_late_views``, ``latest_view_stream``, and the reordering in
  ``release`` and the referrers in ``live`` that build on them) are built-in windowed aggregates with a 10 s
  watermark on ``event_time``. Spark drops a row there exactly when its
  window has closed, which is the rule above.
* The ends of visits and device runs are session windows. A step before them
  drops late views, by a watermark that never passes a window the rule keeps open.
* Path numbering needs each device's views in order, so it runs one stateful step per device
  (``applyInPandasWithState``). Spark drops rows before such a step by their
  own event time, which would lose views whose window is still open; the
  step's watermark is therefore set on the window's close time with a 15 s
  delay, which never passes a window the rule keeps open. The step buffers
  views until their window closes, releases them in (event_ms, partition,
  offset) order, and frees a session or device once no later view can reach
  it within the idle gap.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from clicktrail.deploy import ship_package
from clicktrail.functions.time import capped_event_ms
from clicktrail.operators import clean, ordering, payloads
from clicktrail.operators.clean import DEFAULT_APP
from clicktrail.operators.paths import TRACE_CAP
from clicktrail.operators.sessions import GAP_MS
from clicktrail.schema import SOURCE_FROM_FIELDS

PAYLOAD_ID = ("partition", "offset")

# Tolerated disorder of event time, and the delay of the stateful step's
# watermark on window close time (disorder plus one window).
DISORDER = "10 seconds"
CLOSE_DELAY = "15 seconds"

# Columns a released view carries through the stateful step.
PAGE_COLUMNS = ["page_id", "page_type", "page_param", "tab_page_id"]
STEP_CARRY = [
    "session_id",
    "brand_id",
    "goods_id",
    "page_origin",
    *[f"source_from_{name}" for _, name, _ in SOURCE_FROM_FIELDS],
    "app_version",
]


def eligible_view_stream(
    envelopes: DataFrame,
    blocked: DataFrame,
    columns: Sequence[str] = (),
    app: str = DEFAULT_APP,
    size_ms: int = ordering.WINDOW_MS,
) -> DataFrame:
    """Decoded, eligible views of a payload stream with event time and window columns.

    Adds ``session_key``, ``event_ms``, ``event_time``, ``window_start_ms`` and
    ``close_time`` (the end of the view's tumbling window, as a timestamp).
    Undecodable payloads are left out here; ``payload_quarantine`` keeps them.
    """
    record = {"app_name", "mid", "session_id", "page_start_time", "source_from", *columns}
    if not any(c.startswith("source_from") for c in columns):
        record.remove("source_from")
    decoded = payloads.decode_payloads(envelopes, keep_value=True, columns=record)
    decoded = decoded.filter(F.col(payloads.ERROR).isNull())
    if any(c.startswith("source_from_") for c in columns):
        decoded = decoded.select(
            "*", *[F.col("source_from")[name].alias(f"source_from_{name}") for _, name, _ in SOURCE_FROM_FIELDS]
        )
    base = ["partition", "offset", "timestamp", "app_name", "mid", "session_id", "page_start_time"]
    kept = clean.eligible(decoded.select(*dict.fromkeys([*base, *columns])), blocked, app)
    start = ordering.window_start("event_ms", size_ms)
    return (
        kept.withColumn("event_ms", capped_event_ms("page_start_time", "timestamp"))
        .withColumn("session_key", F.coalesce(F.col("session_id"), F.lit("")))
        .withColumn("event_time", F.timestamp_millis("event_ms"))
        .withColumn("window_start_ms", start)
        .withColumn("close_time", F.timestamp_millis(start + F.lit(size_ms)))
    )


# Windowed jobs ----------------------------------------------------------------


def _windowed(views: DataFrame, size_ms: int):
    return views.withWatermark("event_time", DISORDER), F.window("event_time", f"{size_ms} milliseconds")


def drop_late_views(
    views: DataFrame, size_ms: int = ordering.WINDOW_MS, columns: Sequence[str] = ("mid", "event_ms")
) -> DataFrame:
    """The views that survive the lateness rule: partition, offset and ``columns``.

    Each view is its own group of a windowed aggregate, so it is emitted
    once its window closes, and dropped silently if it arrives after that.
    """
    timed, win = _windowed(views, size_ms)
    held = timed.groupBy(win, *PAYLOAD_ID).agg(*[F.first(c).alias(c) for c in columns])
    return held.select(*PAYLOAD_ID, *columns)


def latest_view_stream(views: DataFrame, size_ms: int = ordering.WINDOW_MS) -> DataFrame:
    """The last view of each device in each closed window."""
    timed, win = _windowed(views, size_ms)
    last = F.max_by(
        F.struct("partition", "offset", "event_ms", "page_id", "page_type"),
        F.struct("event_ms", "partition", "offset"),
    )
    return timed.groupBy("mid", win).agg(last.alias("_last")).select(
        "mid",
        F.unix_millis(F.col("window.start")).alias("window_start_ms"),
        *[F.col(f"_last.{c}").alias(c) for c in ["partition", "offset", "event_ms", "page_id", "page_type"]],
    )


# Visit and device-run ends ------------------------------------------------------


def segment_ends_stream(
    views: DataFrame,
    keys: Sequence[str],
    name: str,
    gap_ms: int = GAP_MS,
    size_ms: int = ordering.WINDOW_MS,
) -> DataFrame:
    """One row per visit or device run of ``keys``, once no later view can continue it.

    Spark's session windows keep a few numbers for each open segment, however
    many views it has. Alone they would take views up to a gap late, also next
    to a segment that was already emitted; the step before them drops late views.
    """
    # A view counts as late by the end of the longest window that can hold it.
    timed = views.withColumn("last_close", F.timestamp_millis(F.col("event_ms") + F.lit(size_ms)))
    kept = (
        timed.select(*PAYLOAD_ID, *keys, "event_ms", "page_start_time", "last_close")
        .withWatermark("last_close", CLOSE_DELAY)
        .dropDuplicatesWithinWatermark(list(PAYLOAD_ID))
    )
    # A view exactly one gap after the last still continues the segment.
    segment = F.session_window("last_close", f"{gap_ms} milliseconds")
    return kept.groupBy(*keys, segment).agg(
        F.min("event_ms").alias(f"{name}_start_ms"),
        F.max("event_ms").alias(f"{name}_end_ms"),
        F.max("page_start_time").alias("max_page_start_time"),
    ).drop("session_window")


# Stateful per-device step -------------------------------------------------------

_STATE_TYPE = T.StructType([T.StructField("state", T.StringType(), True)])

_VIEW_OUT = [
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("mid", T.StringType()),
    ("session_key", T.StringType()),
    ("event_ms", T.LongType()),
    ("page_start_time", T.LongType()),
    ("page_id", T.LongType()),
    ("page_type", T.StringType()),
    ("page_param", T.StringType()),
    ("tab_page_id", T.StringType()),
    ("is_landing_page", T.BooleanType()),
    ("refer_page_id", T.LongType()),
    ("refer_page_type", T.StringType()),
    ("refer_page_param", T.StringType()),
    ("refer_tab_page_id", T.StringType()),
    ("visit_start_ms", T.LongType()),
    ("run_start_ms", T.LongType()),
    ("trace_no", T.IntegerType()),
    ("path_id", T.LongType()),
    ("path_no", T.LongType()),
]

_VISIT_END_OUT = T.StructType(
    [
        T.StructField("mid", T.StringType()),
        T.StructField("session_key", T.StringType()),
        T.StructField("visit_start_ms", T.LongType()),
        T.StructField("visit_end_ms", T.LongType()),
        T.StructField("max_page_start_time", T.LongType()),
    ]
)

_RUN_END_OUT = T.StructType(
    [
        T.StructField("mid", T.StringType()),
        T.StructField("run_start_ms", T.LongType()),
        T.StructField("run_end_ms", T.LongType()),
        T.StructField("max_page_start_time", T.LongType()),
    ]
)


def _plain(v):
    """A JSON-safe copy of one cell (NaN and NaT as None, bytes as base64 text)."""
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray)):
        return {"b64": base64.b64encode(bytes(v)).decode("ascii")}
    if isinstance(v, float) and v != v:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _unplain(v):
    if isinstance(v, dict) and "b64" in v:
        return base64.b64decode(v["b64"])
    return v


def _max_or(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)


class DeviceSequencer:
    """The per-device state machine: buffer, release in order, label, expire.

    State (one JSON text per device):
    ``buf`` views not yet released; ``ses`` per session key the open visit
    (start, last event time, last page fields, greatest raw start time);
    ``run`` the open device run (start, last event time, position, trace,
    path id, path start, greatest raw start time).
    """

    def __init__(self, mode: str, carry: Sequence[str], gap_ms: int, cap: int, size_ms: int, integers: Sequence[str] = ()):
        self.integers = frozenset(integers)  # columns that arrive as text
        self.mode = mode
        self.carry = list(carry)
        self.gap = gap_ms
        self.cap = cap
        self.size = size_ms

    def __call__(self, key, pdfs, state):
        wm = state.getCurrentWatermarkMs()
        if state.exists:
            st = json.loads(state.get[0])
        else:
            st = {"buf": [], "ses": {}, "run": None}
        mid = key[0]
        for pdf in pdfs:
            pdf = pdf.drop(columns=["close_time"])
            cols = list(pdf.columns)
            whole = [c in self.integers for c in cols]
            for row in pdf.itertuples(index=False, name=None):
                st["buf"].append([int(v) if n and v is not None else _plain(v) for v, n in zip(row, whole)])
            st["cols"] = cols
        out = []
        cols = st.get("cols", [])
        if st["buf"]:
            ix = {c: i for i, c in enumerate(cols)}
            ready = [r for r in st["buf"] if r[ix["close_ms"]] <= wm]
            st["buf"] = [r for r in st["buf"] if r[ix["close_ms"]] > wm]
            ready.sort(key=lambda r: (r[ix["event_ms"]], r[ix["partition"]], r[ix["offset"]]))
            for r in ready:
                self._step(mid, {c: r[i] for c, i in ix.items()}, st, out)
        self._expire(mid, wm, st, out)
        wake = [st_r for st_r in self._wake_times(st, cols)]
        if not st["buf"] and not st["ses"] and st["run"] is None:
            state.remove()
        else:
            state.update((json.dumps(st),))
            state.setTimeoutTimestamp(max(min(wake) - 1, wm + 1))
        if out:
            # Python objects: pandas would turn integers beside a None into floats.
            yield pd.DataFrame(out, columns=self.out_columns(), dtype=object)

    def out_columns(self):
        if self.mode == "views":
            return [n for n, _ in _VIEW_OUT] + self.carry
        if self.mode == "visit_ends":
            return _VISIT_END_OUT.names
        return _RUN_END_OUT.names

    def _wake_times(self, st, cols):
        times = []
        if st["buf"]:
            i = cols.index("close_ms")
            times.append(min(r[i] for r in st["buf"]))
        for s in st["ses"].values():
            times.append(s["last"] + self.gap + self.size)
        if st["run"] is not None:
            times.append(st["run"]["last"] + self.gap + self.size)
        return times

    def _expire(self, mid, wm, st, out):
        # Every later view has event time above wm - size, so a visit or run
        # whose last view is gap + size before wm can no longer continue.
        for k in [k for k, s in st["ses"].items() if s["last"] + self.gap + self.size <= wm]:
            s = st["ses"].pop(k)
            if self.mode == "visit_ends":
                out.append([mid, k, s["start"], s["last"], s["mps"]])
        run = st["run"]
        if run is not None and run["last"] + self.gap + self.size <= wm:
            if self.mode == "run_ends":
                out.append([mid, run["start"], run["last"], run["mps"]])
            st["run"] = None

    def _step(self, mid, r, st, out):
        ms = r["event_ms"]
        pst = r["page_start_time"]
        run = st["run"]
        if run is None or ms - run["last"] > self.gap:
            if run is not None and self.mode == "run_ends":
                out.append([mid, run["start"], run["last"], run["mps"]])
            run = {"start": ms, "last": ms, "pos": -1, "path": 0, "pstart": 0, "mps": None}
        run["pos"] += 1
        run["last"] = ms
        run["mps"] = _max_or(run["mps"], pst)
        st["run"] = run

        key = r["session_key"]
        s = st["ses"].get(key)
        landing = s is None or ms - s["last"] > self.gap
        if landing:
            if s is not None and self.mode == "visit_ends":
                out.append([mid, key, s["start"], s["last"], s["mps"]])
            refer = [0, "", "", ""]
            s = {"start": ms, "mps": None}
        else:
            refer = [s["page"][0] or 0, *[(v or "") for v in s["page"][1:]]]
        s["last"] = ms
        s["mps"] = _max_or(s["mps"], pst)
        s["page"] = [r[c] for c in PAGE_COLUMNS]
        st["ses"][key] = s

        trace_pos = run["pos"] % self.cap
        if trace_pos == 0:
            run["path"], run["pstart"] = 0, 0
        elif refer[0] == 0:
            run["path"] += 1
            run["pstart"] = trace_pos
        if self.mode == "views":
            out.append(
                [
                    r["partition"],
                    r["offset"],
                    mid,
                    key,
                    ms,
                    pst,
                    *[r[c] for c in PAGE_COLUMNS],
                    landing,
                    *refer,
                    s["start"],
                    run["start"],
                    run["pos"] // self.cap,
                    run["path"],
                    trace_pos - run["pstart"],
                    *[_unplain(r[c]) for c in self.carry],
                ]
            )


def sequence_devices(
    views: DataFrame,
    mode: str = "views",
    carry: Sequence[str] = (),
    gap_ms: int = GAP_MS,
    cap: int = TRACE_CAP,
    size_ms: int = ordering.WINDOW_MS,
) -> DataFrame:
    """Runs the per-device stateful step over an eligible view stream.

    ``mode``: ``"views"`` emits each view once released, with referrer,
    landing flag, visit, device run, trace and path labels (and the
    ``carry`` columns); ``"visit_ends"`` and ``"run_ends"`` emit one row per
    visit or device run once it can no longer continue.
    """
    carry = list(carry)
    inputs = [
        "partition",
        "offset",
        "mid",
        "session_key",
        "event_ms",
        "page_start_time",
        *PAGE_COLUMNS,
        *carry,
    ]
    by_name = {f.name: f for f in views.schema.fields}
    if mode == "views":
        out_type = T.StructType(
            [T.StructField(n, t, True) for n, t in _VIEW_OUT] + [by_name[c] for c in carry]
        )
    elif mode == "visit_ends":
        out_type = _VISIT_END_OUT
    else:
        out_type = _RUN_END_OUT
    ship_package(views.sparkSession)
    # pandas has no integer column with NULLs, so nullable integers travel as text.
    integers = [c for c in inputs if isinstance(by_name[c].dataType, (T.LongType, T.IntegerType))]
    fn = DeviceSequencer(mode, carry, gap_ms, cap, size_ms, integers)
    timed = views.withWatermark("close_time", CLOSE_DELAY).select(
        *[F.col(c).cast("string").alias(c) if c in integers else F.col(c) for c in inputs],
        "close_time",
        F.unix_millis("close_time").alias("close_ms"),
    )
    return timed.groupBy("mid").applyInPandasWithState(
        fn, out_type, _STATE_TYPE, "append", GroupStateTimeout.EventTimeTimeout
    )
