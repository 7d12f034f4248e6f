"""Enriched views that are published by the hour and revised when late views arrive.

A view's referrer and landing flag depend on the view before it, and that view
may arrive hours later. Each hourly *run* therefore publishes the views that
arrived in it, and again those whose values its arrivals change.

Only a view at most an idle gap away can change another one's values. So a run
needs the published views around its arrivals, not the whole history: the view
before an arrival gives the arrival's values, and the view after it may take
the arrival as its new referrer. Several hours can be run at once; every view
then looks for neighbours among those that had arrived by its own hour, and the
rows are the same as from one run after another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.clean import MESSAGE_ID
from clicktrail.operators.scan import last_so_far
from clicktrail.operators.sessions import GAP_MS, REFERRER_FIELDS, materialize

SESSION = ["mid", "session_key"]
# What a published row keeps of the view itself, to serve as a neighbour later.
VIEW = [*SESSION, "event_ms", *REFERRER_FIELDS]
VALUES = [*[f"refer_{c}" for c in REFERRER_FIELDS], "is_landing_page"]


def around(arrivals: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """The stretches of sessions, one gap long each, whose views can matter to ``arrivals``."""
    slot = F.floor(F.col("event_ms") / gap_ms)
    return arrivals.select(*SESSION, F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot")).distinct()


def published_around(published: DataFrame, arrivals: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """The latest row of each published view that lies around ``arrivals``."""
    slotted = published.withColumn("slot", F.floor(F.col("event_ms") / gap_ms))
    return latest(slotted.join(around(arrivals, gap_ms), [*SESSION, "slot"], "left_semi").drop("slot"))


def latest(published: DataFrame, ids: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """The row with the highest revision of each view."""
    rest = [c for c in published.columns if c not in ids]
    newest = published.groupBy(*ids).agg(F.max_by(F.struct(*rest), "revision").alias("row"))
    return newest.select(*ids, "row.*")


def _predecessors(rows: DataFrame, n_runs: int, gap_ms: int, ids: Sequence[str]) -> DataFrame:
    """Per view and run in which it may change: the view before it at that time, NULL if none is near enough.

    The neighbours are kept before they are filtered: Spark derives new filters
    from a filter and all columns that it is made of, which takes for ever with
    one column for each run.
    """
    order = ["event_ms", *ids]
    # The nearest view on either side among those that had arrived by each run.
    by_run = {f"_by{k}": F.when(F.col("run") <= k, F.struct(*order, "run")) for k in range(n_runs + 1)}
    nearest = F.get(F.array(*by_run), F.col("run"))
    narrow = rows.drop(*REFERRER_FIELDS)
    new = F.col("run") > 0
    own = materialize(last_so_far(narrow, SESSION, order, by_run).select(*ids, "run", "event_ms", nearest.alias("before"))).filter(new)
    own = own.withColumn("before", F.when(F.col("event_ms") - F.col("before.event_ms") <= gap_ms, F.col("before")))
    after = last_so_far(narrow, SESSION, order, by_run, backwards=True)
    pushed = materialize(after.select("run", F.struct(*order, "run").alias("before"), nearest.alias("view"))).filter(new)
    pushed = pushed.filter((F.col("view.run") < F.col("run")) & (F.col("view.event_ms") - F.col("before.event_ms") <= gap_ms))
    pairs = own.select(*ids, "run", "before").unionByName(pushed.select(*[f"view.{c}" for c in ids], "run", "before"))
    return pairs.select(*ids, "run", *[F.col("before")[c].alias(f"before_{c}") for c in ids])


def revised_views(
    rows: DataFrame, known: DataFrame, n_runs: int, gap_ms: int = GAP_MS, ids: Sequence[str] = MESSAGE_ID
) -> DataFrame:
    """The rows that ``n_runs`` runs publish: run (from 1), revision, the values, and the view's own fields.

    ``rows`` holds the arrivals of each run and, as run 0, the published views
    around them, cut into blocks (see ``assign_blocks``); ``known`` holds the
    latest published row of the latter.
    """
    pages = rows.select(*[F.col(c).alias(f"before_{c}") for c in ids], *REFERRER_FIELDS)
    pairs = _predecessors(rows, n_runs, gap_ms, ids).join(pages, [f"before_{c}" for c in ids], "left")
    landing = F.col(f"before_{ids[0]}").isNull()
    refer: list[Column] = [F.coalesce(F.col(c), F.lit(d)).alias(f"refer_{c}") for c, d in REFERRER_FIELDS.items()]
    values = F.struct(*refer, landing.alias("is_landing_page")).alias("new")
    published = known.select(*ids, F.lit(0).alias("run"), F.struct(*VALUES).alias("new"), "revision")
    timeline = pairs.select(*ids, "run", values, F.lit(None).cast("int").alias("revision")).unionByName(published)
    steps = Window.partitionBy(*ids).orderBy("run")
    last = F.lag("new").over(steps)
    marked = timeline.withColumn("changed", (F.col("run") > 0) & (last.isNull() | (last != F.col("new"))))
    so_far = steps.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revision = F.coalesce(F.max("revision").over(so_far), F.lit(-1)) + F.count(F.when(F.col("changed"), 1)).over(so_far)
    found = marked.withColumn("revision", revision.cast("int")).filter("changed").select(*ids, "run", "revision", "new.*")
    return found.join(rows.select(*ids, *VIEW), list(ids))
