"""Packing documents into shards of nearly equal size, equal texts together.

Best-fit decreasing: the groups, largest first, each go into the shard with the
least room that still holds them. The open shards stand in a balanced search
tree ordered by room. The capacity is the smallest, to within a small step, for
which the groups fit into the number of shards asked for. Where large groups
leave shards part empty, these take groups from the fullest ones.

A group is all documents with the same text, and it is never split. A group
larger than a shard's share has a shard to itself, and the share is what the
other groups then have on average in the other shards. Groups of at least
1/``FINE`` of a share are packed one by one; there are at most
``FINE`` times the shards of them, whatever the input. All smaller groups are
gathered by their hash into ``FINE`` parcels per shard, which are packed like
groups. So the packing itself always works on a small list, and documents are
only counted, summed and numbered by Spark.

Odd rows: a NULL text is packed with the empty texts. Repeated rows count as
often as they occur.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.store import written

FINE = 64
ROW_BYTES = 16


class RoomTree:
    """Shards ordered by (room, shard) in a treap, a search tree balanced by random priorities."""

    def __init__(self) -> None:
        self.root: list | None = None
        self.seed = 1

    def add(self, key: tuple[int, int]) -> None:
        self.seed = self.seed * 48271 % 2147483647
        low, high = self._split(self.root, key)
        self.root = self._merge(self._merge(low, [key, self.seed, None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the shard with the least room that holds ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        node = high
        while node[2]:
            node = node[2]
        key = node[0]
        self.root = self._merge(low, self._split(high, (key[0], key[1] + 1))[1])
        return key

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """The nodes below ``key`` and the rest."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each size (given largest first); a new shard opens when none has room."""
    tree, shards, opened = RoomTree(), [], 0
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            found = (max(capacity, size), opened)
            opened += 1
        tree.add((found[0] - size, found[1]))
        shards.append(found[1])
    return shards


def oversized(ranked: list[int], total: int, n_shards: int) -> int:
    """How many of the largest sizes exceed the average that the sizes after them leave for a shard."""
    alone = 0
    while alone < len(ranked) and ranked[alone] * (n_shards - alone) > total:
        total -= ranked[alone]
        alone += 1
    return alone


def levelled(ranked: list[int], shards: list[int], n_shards: int) -> list[int]:
    """Moves the smallest sizes of the fullest shards to the emptiest, as long as that brings the two closer."""
    shards, loads, inside = list(shards), [0] * n_shards, [[] for _ in range(n_shards)]
    for i, (size, shard) in enumerate(zip(ranked, shards, strict=True)):
        loads[shard] += size
        inside[shard].append(i)
    emptiest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(emptiest)
    for shard in sorted(range(n_shards), key=lambda k: -loads[k]):
        while inside[shard] and emptiest[0][0] + ranked[inside[shard][-1]] < loads[shard]:
            i, (load, to) = inside[shard].pop(), emptiest[0]
            heapq.heapreplace(emptiest, (load + ranked[i], to))
            loads[shard] -= ranked[i]
            loads[to] += ranked[i]
            shards[i] = to
    return shards


def pack(sizes: list[int], n_shards: int) -> list[int]:
    """Best-fit decreasing at the least capacity, to within 1/4096, that needs ``n_shards`` at most.

    Sizes above the average have a shard each, and the others share the rest.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    ranked = [sizes[i] for i in order]
    alone = oversized(ranked, sum(ranked), n_shards)
    found, ranked, left = list(range(alone)), ranked[alone:], n_shards - alone
    if ranked:
        fits = lambda c: max(best_fit(ranked, c), default=0) < left
        low = math.ceil(sum(ranked) / left)
        high = low * 2
        while not fits(high):
            high *= 2
        while high - low > low // 4096 + 1:
            middle = (low + high) // 2
            low, high = (low, middle) if fits(middle) else (middle, high)
        found += [alone + shard for shard in levelled(ranked, best_fit(ranked, high), left)]
    shards = [0] * len(sizes)
    for i, shard in zip(order, found, strict=True):
        shards[i] = shard
    return shards


def assign_shards(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot (from 0 in each shard)."""
    spark = docs.sparkSession
    text = F.coalesce(docs["text"], F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        F.xxhash64(text).alias("same"),
    )
    groups = written(narrow.groupBy("same").agg(F.sum("size").alias("size")), "text-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    largest = [size for (size,) in groups.select("size").orderBy(F.desc("size")).limit(n_shards).collect()]
    alone = oversized(largest, total, n_shards)
    large = (total - sum(largest[:alone])) / max(1, n_shards - alone) / FINE
    parcel = F.pmod(F.col("same"), F.lit(n_shards * FINE))
    unit = F.when(F.col("size") >= large, F.struct(F.lit(True).alias("large"), F.col("same").alias("id"))).otherwise(
        F.struct(F.lit(False).alias("large"), parcel.alias("id"))
    )
    units = groups.groupBy(unit.alias("unit")).agg(F.sum("size").alias("size")).select("unit.*", "size")
    found = sorted(tuple(r) for r in units.collect())  # at most 2 * FINE * n_shards rows
    packed = pack([size for *_, size in found], n_shards)
    shards = [(large, key, shard) for (large, key, _), shard in zip(found, packed, strict=True)]
    where = spark.createDataFrame(shards, "large boolean, id long, shard int")
    alone = F.broadcast(where.filter("large").select(F.col("id").alias("same"), F.col("shard").alias("own_shard")))
    shared = F.broadcast(where.filter("not large").select(F.col("id").alias("parcel"), F.col("shard").alias("parcel_shard")))
    placed = (
        narrow.withColumn("parcel", parcel)
        .join(alone, "same", "left")
        .join(shared, "parcel", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "parcel_shard").alias("shard"))
    )
    return numbered(placed, n_shards)


def numbered(placed: DataFrame, n_shards: int) -> DataFrame:
    """Adds ``slot``, gapless from 0 in each shard.

    Rows are numbered in many small parts of a shard at once, and the counts of
    the parts before give each part its first slot.
    """
    spark = placed.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) * 4 // n_shards)
    cut = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).cast("int"))
    counts = cut.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    first = F.broadcast(counts.select("shard", "part", before.alias("first")))  # parts * n_shards rows
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    return (
        cut.withColumn("place", place)
        .join(first, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))
    )
