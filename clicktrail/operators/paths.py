"""Navigation paths: each device's views split into traces and numbered paths.

Within a device run, every block of ``cap`` consecutive views is a *trace*
(path state is restarted once it holds ``cap`` steps). Inside a trace a new
*path* starts at the trace's first view and at every later view without a
referrer page (``refer_page_id = 0``); ``path_id`` counts paths from 0 and
``path_no`` is the 0-based step within the path. Referrers are per session but
paths per device, so one path can cross sessions.

Paths are numbered with the same ordered scan as visits and device runs,
keyed by (device, run, trace), so it reuses the rows' partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.operators.clean import MESSAGE_ID, checked_broadcast
from clicktrail.operators.scan import ordered_scan
from clicktrail.schema import SOURCE_FROM_FIELDS

# Path state is restarted after this many steps.
TRACE_CAP = 3000

# A list of activities is broadcast up to this length.
MAX_ACTIVITIES = 100_000

# Record columns a path step copies from its view.
STEP_COLUMNS = [
    "session_id",
    "page_id",
    "page_param",
    "page_type",
    "brand_id",
    "goods_id",
    "page_origin",
    "tab_page_id",
    "source_from",
    "app_version",
]

# The path-step attributes that have no rule to fill them yet.
OPEN_DIMENSIONS = ["dim_fst_source", "dim_sec_source", "dim_thr_source", "activity_name"]


def with_traces(runs: DataFrame, cap: int = TRACE_CAP) -> DataFrame:
    """Adds ``trace_no`` and ``trace_pos`` from the position in the device run."""
    return runs.withColumns(
        {
            "trace_no": F.floor(F.col("run_pos") / F.lit(cap)).cast("int"),
            "trace_pos": F.pmod(F.col("run_pos"), F.lit(cap)).cast("int"),
        }
    )


def with_paths(traced: DataFrame, ids: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Adds ``path_id`` and ``path_no`` within each trace.

    Runs the ordered scan keyed by (device, run, trace): its windows reuse the
    (device, block) partitioning of the rows, so numbering paths moves only
    the per-block summaries, not the views.
    """

    def path_start(cur, prev, has_prev):
        return ~has_prev | (cur("refer_page_id") == F.lit(0))

    scanned = ordered_scan(
        traced,
        keys=["mid", "run_start_ms", "trace_no"],
        order=["event_ms", *ids],
        start_rule=path_start,
        current=["refer_page_id"],
        prefix="_p_",
    )
    out = scanned.withColumns(
        {
            "path_id": F.col("_p_seg_no").cast("bigint"),
            "path_no": (F.col("_p_pos") - F.col("_p_seg_start_pos")).cast("bigint"),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith("_p_")])


def source_from_columns(col: str = "source_from") -> list:
    """The 13 attribution fields as flat ``source_from_<field>`` columns."""
    return [F.col(col)[name].alias(f"source_from_{name}") for _, name, _ in SOURCE_FROM_FIELDS]


def step_columns(ids: Sequence[str] = MESSAGE_ID, numbered: bool = True) -> list:
    """Columns of one path step in output order; ``numbered`` adds the run and trace."""
    head = [*ids, "mid"]
    if numbered:
        head += ["run_start_ms", "trace_no"]
    return [
        *[F.col(c) for c in head],
        F.col("path_id"),
        F.col("path_no"),
        F.col("session_id"),
        F.col("page_start_time").alias("start_time"),
        F.col("page_id"),
        F.col("page_param"),
        F.col("is_landing_page"),
        F.col("page_type"),
        F.col("brand_id"),
        F.col("goods_id"),
        F.col("page_origin"),
        F.col("tab_page_id"),
        *source_from_columns(),
        F.col("app_version"),
        *[F.lit(None).cast("string").alias(c) for c in OPEN_DIMENSIONS],
    ]


def trace_rows(enriched: DataFrame, ids: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Each enriched view as a path step before numbering: path_id = path_no = 0."""
    return enriched.withColumns(
        {"path_id": F.lit(0).cast("bigint"), "path_no": F.lit(0).cast("bigint")}
    ).select(*step_columns(ids, numbered=False))


def path_steps(paths: DataFrame, ids: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Numbered path steps, one per view, in the path-step layout."""
    return paths.select(*step_columns(ids, numbered=True))


def path_summary(paths: DataFrame) -> DataFrame:
    """One row per path: steps, first and last event time and page type."""
    first = F.struct("trace_pos", "event_ms", F.coalesce(F.col("page_type"), F.lit("")).alias("pt"))
    return paths.groupBy("mid", "run_start_ms", "trace_no", "path_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.min(first).alias("_first"),
        F.max(first).alias("_last"),
    ).select(
        "mid",
        "run_start_ms",
        "trace_no",
        "path_id",
        "steps",
        F.col("_first.event_ms").alias("start_ms"),
        F.col("_last.event_ms").alias("end_ms"),
        F.col("_first.pt").alias("first_page_type"),
        F.col("_last.pt").alias("last_page_type"),
    )


def path_routes(paths: DataFrame) -> DataFrame:
    """Every distinct sequence of page types that a path follows, with its paths and devices.

    A path has at most ``cap`` steps, so its route fits in one row. Routes are
    counted by fingerprint, which keeps the long lists out of the counting
    shuffles; each distinct list is then attached once.
    """
    steps = F.sort_array(F.collect_list(F.struct("path_no", F.coalesce("page_type", F.lit("")).alias("page"))))
    followed = paths.groupBy("mid", "run_start_ms", "trace_no", "path_id").agg(steps.alias("steps"))
    routes = followed.select("mid", F.transform("steps", lambda s: s["page"]).alias("route"))
    marked = routes.withColumn("print", F.unhex(F.sha2(F.to_json(F.struct("route")), 256)))
    per_device = marked.groupBy("print", "mid").agg(F.count(F.lit(1)).alias("paths"))
    counts = per_device.groupBy("print").agg(F.sum("paths").alias("paths"), F.count(F.lit(1)).alias("devices"))
    lists = marked.groupBy("print", "route").agg(F.lit(True)).select("print", "route")
    return counts.join(lists, "print").select("route", F.size("route").alias("steps"), "paths", "devices")


def goods_path_origin(paths: DataFrame, ids: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """For each product view, the first step of the path that led to it."""
    w = Window.partitionBy("mid", "run_start_ms", "trace_no", "path_id")
    origin = F.min_by(
        F.struct("page_id", "page_type", "page_origin"), F.col("trace_pos")
    ).over(w)
    return (
        paths.withColumn("_origin", origin)
        .filter(F.col("goods_id").isNotNull())
        .select(
            *ids,
            "goods_id",
            "path_no",
            F.col("_origin.page_id").alias("origin_page_id"),
            F.col("_origin.page_type").alias("origin_page_type"),
            F.col("_origin.page_origin").alias("origin_page_origin"),
        )
    )


def device_run_summary(paths: DataFrame) -> DataFrame:
    """One row per device run: views, visits, traces and paths.

    Aggregated per trace first (at most ``cap`` views each), then per run.
    """
    per_trace = paths.groupBy("mid", "run_start_ms", "trace_no").agg(
        F.count(F.lit(1)).alias("_views"),
        F.max("event_ms").alias("_end"),
        F.sum(F.col("is_landing_page").cast("int")).alias("_visits"),
        (F.max("path_id") + 1).alias("_paths"),
    )
    return per_trace.groupBy("mid", "run_start_ms").agg(
        F.max("_end").alias("run_end_ms"),
        F.sum("_views").cast("bigint").alias("views"),
        F.sum("_visits").cast("bigint").alias("visits"),
        F.count(F.lit(1)).alias("traces"),
        F.sum("_paths").cast("bigint").alias("paths"),
    ).select("mid", "run_start_ms", "run_end_ms", "views", "visits", "traces", "paths")



# Page levels ------------------------------------------------------------------

_PATH = ["mid", "run_start_ms", "trace_no", "path_id"]
_PAGE = ["page_id", "page_type", "page_param"]
_LEVEL_TYPES = {"page_level": T.IntegerType(), "is_back": T.BooleanType(), "back_levels": T.IntegerType()}


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walks paths, each in step order and one after the other, with a stack of pages.

    A page already on the stack below the top is a return to it: the stack is
    cut back to it and the step is a back-navigation. The page on top again
    is a reload (same level). Any other page is pushed one level deeper.
    """
    current = None
    stack: list = []
    depth: dict = {}  # level of each page on the stack
    for batch in batches:
        rows = [zip(*(batch.column(c).to_pylist() for c in names)) for names in (_PATH, _PAGE)]
        levels, popped = [], []
        for path, page in zip(*rows):
            if path != current:
                current, stack, depth = path, [], {}
            level = depth.setdefault(page, len(stack))
            if level == len(stack):
                stack.append(page)
            levels.append(level)
            popped.append(len(stack) - 1 - level)
            while len(stack) > level + 1:
                del depth[stack.pop()]
        steps = batch.drop_columns(_PAGE)
        found = [pa.array(levels, pa.int32()), pa.array([n > 0 for n in popped], pa.bool_()), pa.array(popped, pa.int32())]
        yield pa.RecordBatch.from_arrays([*steps.columns, *found], names=[*steps.schema.names, *_LEVEL_TYPES])


def path_levels(paths: DataFrame) -> DataFrame:
    """Each path step with its page level and whether it navigates back.

    Paths are dealt to tasks and sorted there, and each task walks its paths in
    one pass. Most paths are short, so a Python call for each would cost far
    more than the walk.
    """
    from clicktrail.deploy import ship_package

    ship_package(paths.sparkSession)
    steps = paths.select(*MESSAGE_ID, *_PATH, "path_no", *_PAGE)
    found = T.StructType([f for f in steps.schema.fields if f.name not in _PAGE])
    for name, kind in _LEVEL_TYPES.items():
        found = found.add(name, kind)
    return steps.repartition(*_PATH).sortWithinPartitions(*_PATH, "path_no").mapInArrow(_levels, found)


# Source dimensions ----------------------------------------------------------------


def trace_source_dims(paths: DataFrame, activities: DataFrame) -> DataFrame:
    """Each path step with source dimensions and activity from the attribution in force.

    The client sends ``source_from`` mostly on a visit's first view, so the
    attribution in force for a step is the latest non-NULL one of its path up
    to it. The dimensions read it from broad to narrow: the channel
    (``channel_name``, else ``channel_id``), the kind of origin
    (``origin_type``) and its sub-kind (``sub_type``). ``activities`` gives the
    activity's name by the attribution's ``wap_id``, compared exactly; an
    unlisted id has none. A path holds at most ``cap`` steps, so the window is
    bounded.
    """
    w = (
        Window.partitionBy("mid", "run_start_ms", "trace_no", "path_id")
        .orderBy("path_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    src = F.last(F.col("source_from"), ignorenulls=True).over(w)
    names = activities.groupBy(F.col("wap_id").alias("_wap_id")).agg(F.min("activity_name").alias("activity_name"))
    named = checked_broadcast(names, MAX_ACTIVITIES)
    with_src = paths.withColumn("_src", src).join(named, F.col("_src.wap_id") == F.col("_wap_id"), "left")
    return with_src.select(
        "src_partition",
        "src_offset",
        "mid",
        "run_start_ms",
        "trace_no",
        "path_id",
        "path_no",
        F.coalesce(F.col("_src.channel_name"), F.col("_src.channel_id")).alias("dim_fst_source"),
        F.col("_src.origin_type").alias("dim_sec_source"),
        F.col("_src.sub_type").alias("dim_thr_source"),
        "activity_name",
    )
