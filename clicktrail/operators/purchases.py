"""What leads to a purchase: the sources credited with views and payments, and how far visits get.

These reports need a visit's views in order. A visit can hold a large share of
all views, so each is computed per block of the visit (see
``clicktrail.operators.scan``) and put together from one small row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.clean import MESSAGE_ID
from clicktrail.operators.scan import BLOCK, last_so_far
from clicktrail.sources.workspace import stored

VISIT = ["mid", "session_key", "visit_start_ms"]
SOURCE = ["start", "origin_type", "sub_type"]

# The pages of a purchase, from the product to the payment.
STAGES = ("page_goods_detail", "page_cart", "page_checkout", "page_pay_result")

# Entry sources are a short list that the shop keeps.
MAX_SOURCES = 2000


def source(attribution: str = "source_from") -> Column:
    """The fields that name a source; NULL without attribution, a struct of NULLs with an empty one."""
    fields = [F.col(attribution)[c].alias(c) for c in SOURCE]
    return F.when(F.col(attribution).isNotNull(), F.struct(*fields))


def brand_sources(labelled: DataFrame, ids: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Views of products, visits and devices by brand and source.

    ``labelled`` carries goods_id, brand_id and the view's own ``source``. A
    product view is credited to the last source named in its visit so far,
    taken whole; without one, to ('', '', '').

    Visits and devices are counted by grouping first by visit, then by device,
    so no distinct count sees all rows of a large brand.
    """
    credited = last_so_far(labelled, VISIT, ["event_ms", *ids], {"credit": F.col("source")}, including=True)
    goods = credited.filter(F.col("goods_id").isNotNull()).select(
        *VISIT,
        F.coalesce("brand_id", F.lit(0).cast("long")).alias("brand_id"),
        *[F.coalesce(F.col("credit")[c], F.lit("")).alias(c) for c in SOURCE],
    )
    keys = ["brand_id", *SOURCE]
    per_visit = goods.groupBy(*keys, *VISIT).agg(F.count(F.lit(1)).alias("views"))
    per_device = per_visit.groupBy(*keys, "mid").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("visits"))
    return per_device.groupBy(*keys).agg(
        F.sum("views").alias("goods_views"), F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("devices")
    )


def stage_steps(hits: Column, stages: Sequence[str]) -> Column:
    """What a run of views does to a visit's progress: for every number of stages
    reached before it (0 to all), the number reached after it.

    Such steps can be combined in any grouping that keeps their order, so a
    visit may be cut anywhere.
    """
    start = F.array(*[F.lit(k) for k in range(len(stages) + 1)])
    wanted = F.array(*[F.lit(s) for s in stages])
    onward = lambda page: lambda k: F.when(F.get(wanted, k) == page, k + 1).otherwise(k)
    return F.aggregate(hits, start, lambda reached, hit: F.transform(reached, onward(hit["page_type"])))


def visit_progress(labelled: DataFrame, stages: Sequence[str] = STAGES, ids: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """One row per visit: its landing page type and how many stages it reached in order."""
    hit = F.when(F.col("page_type").isin(*stages), F.struct("event_ms", *ids, "page_type"))
    landing = F.when(F.col("is_landing_page"), F.coalesce("page_type", F.lit("")))
    blocks = labelled.groupBy(*VISIT, BLOCK).agg(
        F.max(landing).alias("landing"), F.sort_array(F.collect_list(hit)).alias("hits")
    )
    steps = blocks.select(*VISIT, "landing", F.struct(BLOCK, stage_steps(F.col("hits"), stages).alias("steps")).alias("part"))
    return steps.groupBy(*VISIT).agg(
        F.max("landing").alias("landing_page_type"),
        F.aggregate(
            F.sort_array(F.collect_list("part")), F.lit(0), lambda reached, part: F.get(part["steps"], reached)
        ).alias("reached"),
    )


def purchase_funnel(progress: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Visits and devices that reached each stage, by landing page type; 0 where none did."""
    n = range(1, len(stages) + 1)
    per_device = progress.groupBy("landing_page_type", "mid").agg(
        *[F.count(F.when(F.col("reached") >= k, 1)).alias(f"v{k}") for k in n]
    )
    totals = per_device.groupBy("landing_page_type").agg(
        *[F.sum(f"v{k}").alias(f"v{k}") for k in n], *[F.count(F.when(F.col(f"v{k}") > 0, 1)).alias(f"d{k}") for k in n]
    )
    rows = [
        F.struct(
            F.lit(k).alias("stage_no"), F.lit(page).alias("page_type"), F.col(f"v{k}").alias("visits"), F.col(f"d{k}").alias("devices")
        )
        for k, page in zip(n, stages, strict=True)
    ]
    return totals.select("landing_page_type", F.explode(F.array(*rows)).alias("s")).select("landing_page_type", "s.*")


def source_moves(labelled: DataFrame, payment: str = STAGES[-1], ids: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """How often visits moved from one entry source to the next.

    ``labelled`` carries page_type and ``touch``, the source that the view itself
    names, if any. A visit walks through its touches up to its first payment.
    The columns are came_from (NULL for the beginning), went_to (NULL for the
    end), paid (at the end alone) and ``moves``.
    """
    place = ["event_ms", *ids]
    pays = F.col("page_type") == payment
    seen = {"came_from": F.col("touch"), "paid_before": F.when(pays, F.lit(True))}
    walked = last_so_far(labelled, VISIT, place, seen).filter(F.col("paid_before").isNull() & (F.col("touch").isNotNull() | pays))
    between = walked.filter("touch is not null").groupBy("came_from", F.col("touch").alias("went_to")).agg(F.count(F.lit(1)).alias("moves"))
    last = F.max_by("touch", F.when(F.col("touch").isNotNull(), F.struct(*place)))
    ends = walked.groupBy(*VISIT).agg(last.alias("came_from"), F.coalesce(F.max(pays), F.lit(False)).alias("paid"))
    ends = ends.filter("came_from is not null").groupBy("came_from", "paid").agg(F.count(F.lit(1)).alias("moves"))
    return between.unionByName(ends, allowMissingColumns=True)


def source_credit(moves: DataFrame, max_sources: int = MAX_SOURCES) -> DataFrame:
    """The paying visits shared out among the sources by how many payments would be lost without each.

    Visits are taken as a Markov chain over their sources. A source's ``effect``
    is the share of payments that pass through it: the chance that a visit ever
    comes to the source, times the chance of a payment from there, over the
    chance of a payment at all. Both come from the expected number of visits to
    each state (the chain's fundamental matrix).

    That matrix is solved on the driver. It has a row for each source and does
    not grow with the views; a feed that names more than ``max_sources`` of them
    is an error, as the field then holds something else than entry sources.
    """
    spark = moves.sparkSession
    kept = stored(moves, "source-moves")
    touches = kept.filter("went_to is not null").groupBy("went_to").agg(F.sum("moves").alias("touches"))
    found = touches.limit(max_sources + 1).collect()
    if len(found) > max_sources:
        raise ValueError(f"more than {max_sources} entry sources")
    at = {r.went_to: i for i, r in enumerate(found)}
    onward, begin, paid = np.zeros((len(at), len(at))), np.zeros(len(at)), np.zeros(len(at))
    leaving = np.array([r.touches for r in found], float)  # each touch is left once
    for r in kept.toLocalIterator():
        if r.came_from is None:
            begin[at[r.went_to]] += r.moves
        elif r.went_to is not None:
            onward[at[r.came_from], at[r.went_to]] += r.moves
        elif r.paid:
            paid[at[r.came_from]] += r.moves
    effect = credit = np.zeros(len(at))
    if paid.sum():
        times = np.linalg.inv(np.eye(len(at)) - onward / leaving[:, None])
        start = begin / begin.sum()
        pays = times @ (paid / leaving)
        effect = (start @ times) / np.diag(times) * pays / (start @ pays)
        credit = paid.sum() * effect / effect.sum()
    rows = [(r.went_to, r.touches, round(float(e), 9), round(float(c), 9)) for r, e, c in zip(found, effect, credit, strict=True)]
    return spark.createDataFrame(rows, "start string, touches long, effect double, credit double")
