"""Temperature mixing: repeat small sources until the mixture meets a target.

A source's weight is its share of all tokens raised to an exponent between 0
(every source alike) and 1 (as found), then normalised. The exponent is found
by bisection, either as the largest that reaches a target entropy or as the
smallest that keeps every source within a repetition limit.

The budget is set so that the source with the fewest passes is read exactly
once: no document is dropped, and the others are repeated. A source that is due
2.3 passes gives every document twice and, for the last 0.3, the documents that
come first in a fixed random order of it.

The mixture is laid out in blocks. Each pass through a source spreads evenly
over its part of the blocks, so every block holds all sources at their weights,
and each block is a random permutation of its documents.

Per-source totals and a histogram of at most ``CUTS`` cells per source are the
only aggregates; documents are never moved to find their place in a source.

Odd rows: documents without a source form one source named ''. A NULL or empty
text counts as one token, so it can be placed. Repeated rows (same id, same
text) draw the same place and are repeated alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.columns import WORD
from clicktrail.llm.store import ensure_checkpoints

CUTS = 4096


def with_place(docs: DataFrame) -> DataFrame:
    """Adds ``mix``: the source, its tokens and the document's place in [0, 1) of a random order."""
    text = F.coalesce(docs["text"], F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64(docs["doc_id"], F.lit(7)), 11) / F.lit(float(2**53))
    return docs.withColumn(
        "mix",
        F.struct(
            F.coalesce(docs["source"], F.lit("")).alias("source"),
            F.greatest(F.regexp_count(text, F.lit(WORD)), F.lit(1)).cast("long").alias("n_tokens"),
            place.alias("place"),
        ),
    )


def mixture_at(shares: DataFrame, exponents: list[float]) -> list[dict]:
    """For each exponent the entropy (nats) of the weights and the most passes any source needs."""
    columns: list[Column] = [F.min(F.log("share")).alias("low"), F.max(F.log("share")).alias("high")]
    for i, a in enumerate(exponents):
        power = F.exp(F.log("share") * a)
        columns += [F.sum(power).alias(f"z{i}"), F.sum(power * F.log("share")).alias(f"l{i}")]
    row = shares.agg(*columns).first()
    return [
        {
            "entropy": math.log(row[f"z{i}"]) - a * row[f"l{i}"] / row[f"z{i}"],
            "passes": math.exp((1 - a) * (row["high"] - row["low"])),
        }
        for i, a in enumerate(exponents)
    ]


def find_exponent(shares: DataFrame, entropy: float | None = None, max_passes: float | None = None) -> float:
    """Bisects the exponent in [0, 1]; four halvings are evaluated in one pass over the sources.

    With ``entropy`` (nats): the largest exponent that reaches it, or 0 if none
    does. With ``max_passes``: the smallest exponent that keeps to it.
    """
    if (entropy is None) == (max_passes is None):
        raise ValueError("give either entropy or max_passes")
    flat_enough = lambda m: m["entropy"] >= entropy if max_passes is None else m["passes"] > max_passes
    low, high = 0.0, 1.0  # flat enough at low, and not at high
    ends = mixture_at(shares, [low, high])
    if not flat_enough(ends[0]):
        return low
    if flat_enough(ends[1]):
        return high
    for _ in range(6):
        inner = [low + (high - low) * k / 16 for k in range(1, 16)]
        flat = [x for x, m in zip(inner, mixture_at(shares, inner), strict=True) if flat_enough(m)]
        step = (high - low) / 16
        low = max(flat, default=low)
        high = low + step
    return low if max_passes is None else high


def mixing_plan(placed: DataFrame, entropy: float | None = None, max_passes: float | None = None) -> DataFrame:
    """One row per source: tokens, weight, passes, and the place up to which the last pass goes."""
    ensure_checkpoints(placed.sparkSession)
    cell = F.floor(F.col("mix.place") * CUTS).cast("int").alias("cell")
    cells = placed.groupBy("mix.source", cell).agg(F.sum("mix.n_tokens").alias("n")).checkpoint()
    totals = cells.groupBy("source").agg(F.sum("n").alias("tokens"))
    total = totals.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.select("source", *[F.lit(0.0).alias(c) for c in ("tokens", "weight", "passes", "last_until")])
    shares = totals.withColumn("share", F.col("tokens") / F.lit(float(total)))
    exponent = find_exponent(shares, entropy, max_passes)
    power = F.exp(F.log("share") * exponent)
    sums = shares.agg(F.sum(power).alias("z"), F.max("share").alias("top")).first()
    passes = F.exp((exponent - 1) * (F.log("share") - F.lit(math.log(sums["top"]))))
    plan = shares.select("source", "tokens", (power / sums["z"]).alias("weight"), passes.alias("passes"))
    so_far = F.sum("n").over(Window.partitionBy("source").orderBy("cell"))
    last = (
        cells.select("source", "cell", so_far.alias("so_far"))
        .join(plan, "source")
        .filter("so_far <= (passes - floor(passes)) * tokens")
        .groupBy("source")
        .agg(((F.max("cell") + 1) / F.lit(float(CUTS))).alias("last_until"))
    )
    return plan.join(last, "source", "left").fillna(0.0, ["last_until"])


def repeated(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """Every document once for each pass it is due in; ``pass`` counts from 0."""
    per_source = plan.select(F.col("source").alias("mix_source"), F.struct("passes", "last_until").alias("due"))
    whole = F.floor("due.passes").cast("int")
    extra = (F.col("mix.place") < F.col("due.last_until")).cast("int")
    return placed.join(per_source, F.col("mix.source") == F.col("mix_source")).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), whole + extra - 1))
    )


def mixed_order(
    docs: DataFrame, entropy: float | None = None, max_passes: float | None = None, block_tokens: int = 4_000_000
) -> DataFrame:
    """The training order: doc_id, source, n_tokens, pass, block and slot (from 0 in each block)."""
    placed = with_place(docs.select("doc_id", "source", "text")).select("doc_id", "mix")
    plan = mixing_plan(placed, entropy, max_passes)
    budget = plan.agg(F.sum(F.col("tokens") * F.col("passes"))).first()[0] or 0
    n_blocks = max(1, math.ceil(budget / block_tokens))
    at = (F.col("pass") + F.col("mix.place")) / F.greatest(F.col("due.passes"), F.col("pass") + F.lit(1.0) * F.col("due.last_until"))
    rows = repeated(placed, plan).select(
        "doc_id",
        "mix.source",
        "mix.n_tokens",
        "pass",
        F.least(F.floor(at * n_blocks), F.lit(n_blocks - 1)).cast("long").alias("block"),
    )
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("doc_id", "pass", F.lit(11)), "doc_id", "pass")
    return rows.withColumn("slot", F.row_number().over(shuffled).cast("long") - 1)


def mix_documents(docs: DataFrame, entropy: float | None = None, max_passes: float | None = None) -> DataFrame:
    """The documents in the columns of ``docs``, each as often as the mixture asks for."""
    placed = with_place(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("d"), "doc_id", "source", "text"))
    placed = placed.select("d", "mix")
    plan = mixing_plan(placed, entropy, max_passes)
    return repeated(placed, plan).select(*[F.col("d")[c].alias(c) for c in docs.columns])
