"""Ordered per-key scans that keep working when one key holds a large share of rows.

Sessions, device runs and paths all ask the same question of an ordered
sequence: where does each segment start, what came just before a row, and how
far into its key and segment is it? A window ``partitionBy(key)`` answers that,
but sends every row of a key to one task; one device can hold a tenth or more
of the feed, which at cluster scale is more than a task can hold.

The scan here splits each heavy key's sequence into *blocks*, contiguous
ranges of the order, and works in two levels:

1. Inside each block (window partitioned by key and block), compute what the
   block can know alone: its row numbers, each row's in-block predecessor, and
   running counts of segment starts after its first row.
2. One summary row per block (first and last row, counts) is scanned per key
   in block order. It gives each block its true predecessor row, whether its
   first row opens a segment, and the counts carried in from earlier blocks.

The summaries are joined back on (key, block). A key that is not split is
one block, so step 1 already sees all of it: its rows skip step 2, and the
summaries cover only the blocks of split keys. Only keys with more than
``min_split_rows`` rows are split: their rows are cut by event-time buckets,
and a bucket that still holds more than ``block_rows`` rows (a burst, or many
views sharing one timestamp, such as views with no client time) is cut
further at sampled points of the full order (event time, message id). No
block of a split key and no unsplit key exceeds about ``block_rows`` or
``min_split_rows`` rows, and the split list and cut table grow with
``total / block_rows``, which keeps them small enough to broadcast.

All rows are first hash-partitioned by (device, block) once; the windows of
the session, device and path scans group by supersets of those columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.clean import checked_broadcast

BLOCK = "_block"
# True on the rows of keys whose sequence is cut into several blocks.
SPLIT = "_split"


@dataclass(frozen=True)
class SplitPolicy:
    """When and how finely to split a key's ordered sequence.

    ``min_split_rows``: keys with at most this many rows are never split.
    ``block_ms``: event-time width of the buckets of a split key.
    ``block_rows``: a bucket holding more rows is cut at sampled points of
    the order into pieces of about this many rows.
    ``oversample``: sampled rows per cut point.
    ``max_broadcast_rows``: the split list and cut table are broadcast when
    they have at most this many rows, otherwise joined with a shuffle.
    """

    min_split_rows: int = 2_000_000
    block_ms: int = 60_000
    block_rows: int = 2_000_000
    oversample: int = 20
    max_broadcast_rows: int = 1_000_000


# Sub-blocks per event-time bucket; the block id is bucket * SUB + piece.
_SUB = 1 << 16


def _unit_hash(ids: Sequence[str]) -> Column:
    """A deterministic number in [0, 1) per message, for sampling."""
    return F.pmod(F.xxhash64(*ids), F.lit(1 << 31)).cast("double") / F.lit(float(1 << 31))


def assign_blocks(
    rows: DataFrame, device: str, order: Sequence[str], policy: SplitPolicy = SplitPolicy()
) -> DataFrame:
    """Adds the block column and hash-partitions the rows by (device, block).

    ``order`` is the strict total order within a device, event time first.
    Copies of a message have equal order values and so share a block.
    """
    order = list(order)
    ms, ids = order[0], order[1:]
    key = F.struct(*[F.col(c) for c in order])
    counts = rows.groupBy(device).agg(F.count(F.lit(1)).alias("_rows"))
    split = counts.filter(F.col("_rows") > F.lit(policy.min_split_rows)).select(
        F.col(device).alias("_split_key"), F.lit(True).alias(SPLIT)
    )
    n_split = split.count()
    if n_split == 0:
        # No key is heavy enough to split: each key is one block. The block
        # is a constant here, so partitioning by the device alone is the
        # same split of rows and is what the windows' keys reduce to.
        return rows.withColumns({BLOCK: F.lit(0).cast("bigint"), SPLIT: F.lit(False)}).repartition(device)
    split = checked_broadcast(split, policy.max_broadcast_rows, n_split)
    tagged = rows.join(split, F.col(device) == F.col("_split_key"), "left").withColumn(
        SPLIT, F.coalesce(F.col(SPLIT), F.lit(False))
    )
    bucket = F.when(F.col(SPLIT), F.floor(F.col(ms) / F.lit(policy.block_ms))).otherwise(F.lit(0))
    tagged = tagged.withColumn("_bucket", bucket.cast("bigint")).drop("_split_key")

    # Buckets of split keys that are still too heavy, cut at sampled points.
    heavy = (
        tagged.filter(F.col(SPLIT))
        .groupBy(device, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > F.lit(policy.block_rows))
        .select(
            F.col(device).alias("_hk"),
            F.col("_bucket").alias("_hb"),
            F.least(F.ceil(F.col("_n") / F.lit(policy.block_rows)), F.lit(_SUB - 1)).cast("int").alias("_parts"),
            "_n",
        )
        .withColumn("_p", F.least(F.lit(1.0), F.col("_parts") * F.lit(policy.oversample) / F.col("_n")))
    )
    n_heavy, n_cuts = heavy.agg(F.count(F.lit(1)), F.sum("_parts")).first()
    if n_heavy == 0:
        # Every bucket of the split keys is light enough to be one block.
        blocked = tagged.withColumn(BLOCK, (F.col("_bucket") * F.lit(_SUB)).cast("bigint"))
        return blocked.drop("_bucket").repartition(device, BLOCK)
    heavy = checked_broadcast(heavy, policy.max_broadcast_rows, n_heavy)
    on = (F.col(device) == F.col("_hk")) & (F.col("_bucket") == F.col("_hb"))
    sample = (
        tagged.filter(F.col(SPLIT))
        .join(heavy, on)
        .filter(_unit_hash(ids) < F.col("_p"))
        .groupBy("_hk", "_hb", "_parts")
        .agg(F.sort_array(F.collect_list(key)).alias("_s"))
    )
    cuts = sample.select(
        "_hk",
        "_hb",
        F.when(
            (F.size("_s") > 0) & (F.col("_parts") > 1),
            F.transform(
                F.sequence(F.lit(1), F.col("_parts") - 1),
                lambda j: F.element_at(
                    F.col("_s"), (j * F.size("_s") / F.col("_parts")).cast("int") + 1
                ),
            ),
        ).alias("_cuts"),
    )
    # A row holds all cuts of its bucket, so these are what is counted.
    cuts = checked_broadcast(cuts, policy.max_broadcast_rows, n_cuts)
    piece = F.coalesce(F.size(F.filter(F.col("_cuts"), lambda c: c <= key)), F.lit(0))
    blocked = (
        tagged.join(cuts, on, "left")
        .withColumn(BLOCK, (F.col("_bucket") * F.lit(_SUB) + piece).cast("bigint"))
        .drop("_bucket", "_hk", "_hb", "_cuts")
    )
    return blocked.repartition(device, BLOCK)


def drop_copies(rows: DataFrame, device: str, order: Sequence[str]) -> DataFrame:
    """Keeps one row of each run of rows equal in ``order``.

    ``order`` ends with the message id, so copies of a message are adjacent in
    it; this dedups inside the (device, block) partitions without a shuffle.
    """
    w = Window.partitionBy(device, BLOCK).orderBy(*order)
    same = F.lit(True)
    for c in order:
        same = same & F.coalesce(F.lag(c).over(w) == F.col(c), F.lit(False))
    return rows.withColumn("_copy", same).filter(~F.col("_copy")).drop("_copy")


StartRule = Callable[[Callable[[str], Column], Callable[[str], Column], Column], Column]


def ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    start_rule: StartRule,
    current: Sequence[str],
    previous: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Segments each key's ordered rows and numbers them.

    ``rows`` must carry the block column (see ``assign_blocks``); ``order`` must
    be a strict total order within a key whose first column is the event time
    the blocks were cut from.

    ``start_rule(cur, prev, has_prev)`` says whether a row opens a segment:
    ``cur(name)`` reads the row's column (one of ``current``), ``prev(name)``
    its predecessor's (one of ``previous``), and ``has_prev`` is false on a
    key's first row.

    Adds, with ``prefix``:
    ``prev_<c>`` the predecessor's value of each ``previous`` column (NULL on
    the key's first row), ``has_prev``, ``seg_start``, ``seg_no`` (0-based
    index of the row's segment within its key), ``pos`` (0-based position in
    the key), ``seg_start_pos`` and ``seg_start_ms`` (position and ``order[0]``
    value of the segment's first row).
    """
    keys = list(keys)
    ms = order[0]
    w1 = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    running = w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def level_one(part: DataFrame) -> DataFrame:
        local = part.select(
            "*",
            F.row_number().over(w1).alias("_ln"),
            *[F.lag(c).over(w1).alias(f"_lp_{c}") for c in previous],
        )
        local_start = F.when(
            F.col("_ln") > 1,
            start_rule(F.col, lambda c: F.col(f"_lp_{c}"), F.lit(True)),
        )
        local = local.withColumn("_ls", local_start)
        return local.select(
            "*",
            F.sum(F.when(F.col("_ls"), 1).otherwise(0)).over(running).alias("_lc"),
            F.max(F.when(F.col("_ls"), F.col("_ln"))).over(running).alias("_lsp"),
            F.max(F.when(F.col("_ls"), F.col(ms))).over(running).alias("_lsm"),
        )

    # Keys that were not split are one block: the in-block window sees the
    # whole key and needs nothing from other blocks. Only the rows of split
    # keys go through the summaries below, so their shuffles grow with the
    # number of heavy keys' blocks, not with the number of keys.
    local = level_one(rows.filter(F.col(SPLIT)))
    whole = level_one(rows.filter(~F.col(SPLIT)))

    # Level 2: one summary row per (key, block), scanned in block order per key.
    first_cols = list(dict.fromkeys([ms, *current]))
    summary = local.groupBy(*keys, BLOCK).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct(*[F.col(c) for c in first_cols]), F.col("_ln")).alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in previous] or [F.lit(0).alias("_")]), F.col("_ln")).alias("_last"),
        F.max("_lc").alias("_bc"),
        F.max("_lsp").alias("_bsp"),
        F.max("_lsm").alias("_bsm"),
    )
    w2 = Window.partitionBy(*keys).orderBy(BLOCK)
    before = w2.rowsBetween(Window.unboundedPreceding, -1)
    pred = F.lag("_last").over(w2)
    first_start = start_rule(lambda c: F.col("_first")[c], lambda c: pred[c], pred.isNotNull())
    summary = summary.select("*", pred.alias("_pred"), first_start.alias("_fs"))
    summary = summary.select(
        "*",
        F.coalesce(
            F.sum(F.col("_bc") + F.when(F.col("_fs"), 1).otherwise(0)).over(before), F.lit(0)
        ).cast("bigint").alias("_starts_before"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_rows_before"),
    )
    summary = summary.withColumns(
        {
            "_blast_ms": F.coalesce(F.col("_bsm"), F.when(F.col("_fs"), F.col("_first")[ms])),
            "_blast_pos": F.coalesce(
                F.col("_rows_before") + F.col("_bsp") - 1,
                F.when(F.col("_fs"), F.col("_rows_before")),
            ),
        }
    )
    summary = summary.select(
        *keys,
        BLOCK,
        "_pred",
        "_fs",
        F.col("_first")[ms].alias("_first_ms"),
        "_starts_before",
        "_rows_before",
        F.max("_blast_ms").over(before).alias("_carry_ms"),
        F.max("_blast_pos").over(before).alias("_carry_pos"),
    )
    # Co-partition the summaries with the rows, which are hash-partitioned by
    # (device, block); the join then moves only the summaries.
    summary = summary.repartition(keys[0], BLOCK)

    joined = local.join(summary, [*keys, BLOCK], "inner")
    key_start = start_rule(F.col, lambda c: F.lit(None), F.lit(False))
    whole = whole.select(
        "*",
        F.lit(None).cast(summary.schema["_pred"].dataType).alias("_pred"),
        F.first(key_start).over(running).alias("_fs"),
        F.first(F.col(ms)).over(running).alias("_first_ms"),
        F.lit(0).cast("bigint").alias("_starts_before"),
        F.lit(0).cast("bigint").alias("_rows_before"),
        F.lit(None).cast(summary.schema["_carry_ms"].dataType).alias("_carry_ms"),
        F.lit(None).cast("bigint").alias("_carry_pos"),
    )
    joined = joined.unionByName(whole)
    first_row = F.col("_ln") == 1
    out = joined.withColumns(
        {
            **{
                f"{prefix}prev_{c}": F.when(first_row, F.col("_pred")[c]).otherwise(F.col(f"_lp_{c}"))
                for c in previous
            },
            f"{prefix}has_prev": ~first_row | F.col("_pred").isNotNull(),
            f"{prefix}seg_start": F.when(first_row, F.col("_fs")).otherwise(F.col("_ls")),
            f"{prefix}seg_no": (
                F.col("_starts_before") + F.when(F.col("_fs"), 1).otherwise(0) + F.col("_lc") - 1
            ).cast("bigint"),
            f"{prefix}pos": (F.col("_rows_before") + F.col("_ln") - 1).cast("bigint"),
            f"{prefix}seg_start_pos": F.coalesce(
                F.col("_rows_before") + F.col("_lsp") - 1,
                F.when(F.col("_fs"), F.col("_rows_before")),
                F.col("_carry_pos"),
            ).cast("bigint"),
            f"{prefix}seg_start_ms": F.coalesce(
                F.col("_lsm"), F.when(F.col("_fs"), F.col("_first_ms")), F.col("_carry_ms")
            ),
        }
    )
    produced = {f"{prefix}{name}" for name in ("has_prev", "seg_start", "seg_no", "pos", "seg_start_pos", "seg_start_ms")}
    produced |= {f"{prefix}prev_{c}" for c in previous}
    helpers = [c for c in out.columns if c.startswith("_") and c != BLOCK and c not in produced and c not in rows.columns]
    return out.drop(*helpers)


def last_so_far(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    backwards: bool = False,
    including: bool = False,
) -> DataFrame:
    """Adds, for each of ``values``, its last non-NULL value among the rows before a row of its key.

    ``including`` lets the row itself count; ``backwards`` looks at the rows
    after it and takes the nearest. ``rows`` must carry the block column (see
    ``assign_blocks``). As in ``ordered_scan``, a block is looked through
    alone; for keys of several blocks, what each block hands on goes through
    one summary row per block.
    """
    keys = list(keys)
    turned = [F.col(c).desc() if backwards else F.col(c).asc() for c in order]
    inside = Window.partitionBy(*keys, BLOCK).orderBy(*turned)
    inside = inside.rowsBetween(Window.unboundedPreceding, 0 if including else -1)

    def found(part: DataFrame) -> DataFrame:
        return part.select("*", *[F.last(v, ignorenulls=True).over(inside).alias(n) for n, v in values.items()])

    split = rows.filter(F.col(SPLIT))
    place = F.struct(*order)
    latest = F.min_by if backwards else F.max_by
    summary = split.groupBy(*keys, BLOCK).agg(*[latest(v, F.when(v.isNotNull(), place)).alias(n) for n, v in values.items()])
    block = F.col(BLOCK).desc() if backwards else F.col(BLOCK).asc()
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, BLOCK, *[F.last(n, ignorenulls=True).over(before).alias(f"_c_{n}") for n in values])
    joined = found(split).join(carried.repartition(keys[0], BLOCK), [*keys, BLOCK])
    joined = joined.withColumns({n: F.coalesce(n, f"_c_{n}") for n in values}).drop(*[f"_c_{n}" for n in values])
    return found(rows.filter(~F.col(SPLIT))).unionByName(joined)
