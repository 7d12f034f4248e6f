"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

A document is the set of its distinct five-word shingles. Its signature keeps,
for each of ``COORDINATES`` hash functions, the least value over the set; two
documents agree at a coordinate with a probability equal to their similarity.

* Documents with equal sets become one entry, named by the smallest id.
* Every (coordinate, value) pair gets a posting list. Pairs that must agree in
  at least ``needed`` coordinates share one of the ``COORDINATES - needed + 1``
  rarest of either side, so only those are posted; values from passages that
  many documents share are thereby skipped. How rare a value is comes from
  counts in a table of fixed size.
* In each list, every entry is first compared with the list's smallest entry.
  What is linked through it needs no further comparison.
* That comparison also tells how many shingles the two share and, as bitmaps,
  which others each has. Two entries of a list can share no more than these
  allow. So the entries outside a list's largest component are held against the
  others by their bitmaps, in blocks of bounded size, and distant copies of one
  text are ruled out without reading the texts again.
* What may still be similar, and agrees in enough coordinates, is confirmed on
  the full shingle sets. No pair is left out.

``needed`` lies 4.5 standard deviations below the agreement expected at the
similarity asked for, so that about one link in 100,000 at exactly that
similarity goes unseen, and fewer above it.

Odd rows: a document without words has an empty set, is linked with nothing and
is kept. A document without id is never linked and is kept. Rows that share an
id are copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.deploy import ship_package
from clicktrail.llm.components import connected_components
from clicktrail.llm.shingles import mixed, shingle_sets
from clicktrail.llm.store import ensure_checkpoints, written

COORDINATES = 64
CELLS = 1 << 20
BITS = 1024
BLOCK = 2048
_FACTORS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SALTS = mixed(np.arange(1001, COORDINATES + 1001, dtype=np.uint64))


def needed_matches(percent: int) -> int:
    s = percent / 100
    return math.floor(COORDINATES * s - 4.5 * math.sqrt(COORDINATES * s * (1 - s)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash per coordinate, each marked with its coordinate."""
    least = np.full(COORDINATES, ~np.uint64(0), np.uint64)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at : at + 4096, None] ^ _SALTS) * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    return mixed(least ^ _SALTS)


def packed_rows(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    return pa.array([r.tobytes() for r in rows], pa.binary())


def unpacked_rows(column: pa.ChunkedArray) -> np.ndarray:
    """The inverse of ``packed_rows`` for values of one length."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def profiles(docs: DataFrame) -> DataFrame:
    """Per document: the size and a 128-bit hash of its shingle set, its signature, and a byte of each coordinate."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, marks = [], [], [], []
            for found in shingle_sets(batch.column("text")):
                sizes.append(len(found))
                one.append(int(found.sum(dtype=np.uint64).view(np.int64)) if len(found) else 0)
                two.append(int(np.bitwise_xor.reduce(mixed(found)).view(np.int64)) if len(found) else 0)
                marks.append(signature(found) if len(found) else np.zeros(COORDINATES, np.uint64))
            values = np.concatenate([np.zeros(0, np.uint64), *marks]).reshape(-1, COORDINATES)
            numbers = [pa.array(c, pa.int64()) for c in (sizes, one, two)]
            full = pa.array(list(values.view(np.int64)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *numbers, full, packed_rows(values.astype(np.uint8))],
                names=["doc_id", "size", "set_a", "set_b", "signature", "outline"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        profile, "doc_id long, size long, set_a long, set_b long, signature array<long>, outline binary"
    )


def postings(sets: DataFrame, needed: int) -> DataFrame:
    """For each entry its rarest signature values: value, id, size."""
    cell = F.col("value").bitwiseAND(F.lit(CELLS - 1))
    counted = sets.select(F.explode("signature").alias("value")).groupBy(cell.cast("int").alias("cell")).count().toArrow()
    counts = np.zeros(CELLS, np.uint64)  # at most CELLS rows came back
    counts[counted.column("cell").to_numpy()] = counted.column("count").to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(np.minimum(counts, 0xFFFFFFFF).astype(np.uint32))
    kept = COORDINATES - needed + 1

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("signature").flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, COORDINATES)
            common = shared.value[(values & np.uint64(CELLS - 1)).astype(np.int64)].astype(np.uint64)
            order = (common << np.uint64(32)) | (values >> np.uint64(32))
            rarest = np.argpartition(order, kept - 1, axis=1)[:, :kept]
            chosen = np.take_along_axis(values, rarest, axis=1).reshape(-1).view(np.int64)
            repeated = np.repeat(np.arange(len(values)), kept)
            yield pa.RecordBatch.from_arrays(
                [pa.array(chosen), batch.column("id").take(pa.array(repeated)), batch.column("size").take(pa.array(repeated))],
                names=["value", "id", "size"],
            )

    return sets.select("signature", "id", "size").mapInArrow(post, "value long, id long, size long")


def compared(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) by their full shingle sets.

    ``linked``: they are similar enough; ``common``: shingles in both; ``rest``
    and ``lacks``: bitmaps of ``BITS`` bits of those that only b has and of those
    that only a has.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                linked, common, maps = [], [], np.zeros((2, len(part), BITS), np.uint8)
                both = zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b")), strict=True)
                for i, (x, y) in enumerate(both):
                    shared = np.intersect1d(x, y, assume_unique=True)
                    n = len(shared)
                    linked.append(100 * n >= percent * (len(x) + len(y) - n))
                    common.append(n)
                    for table, own in zip(maps, (y, x), strict=True):
                        table[i, (np.setdiff1d(own, shared, assume_unique=True) % np.uint64(BITS)).astype(np.int64)] = 1
                bits = [packed_rows(np.packbits(m, axis=1)) for m in maps]
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), pa.array(linked, pa.bool_()), pa.array(common, pa.int64()), *bits],
                    names=["a", "b", "linked", "common", "rest", "lacks"],
                )

    side = lambda name: docs.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    texts = pairs.join(side("a"), "a").join(side("b"), "b")
    return texts.mapInArrow(compare, "a long, b long, linked boolean, common long, rest binary, lacks binary")


def most_shared(few: dict[str, np.ndarray], others: dict[str, np.ndarray]) -> np.ndarray:
    """The most shingles that two entries can share, given how each differs from the same third one.

    A bit that only one of two bitmaps has stands for at least one shingle in
    which the entries differ. One row per entry of ``few``, one column per other.
    """
    shared = {bits: few[bits] @ others[bits].T for bits in ("lacks", "rest")}
    ones = {bits: (few[bits].sum(axis=1)[:, None], others[bits].sum(axis=1)[None, :]) for bits in shared}
    # Of the third's shingles an entry cannot share those that the other lacks, of the rest those that only it has.
    with_third = np.minimum(few["common"][:, None] - ones["lacks"][1], others["common"][None, :] - ones["lacks"][0])
    without = np.minimum(few["own"][:, None] - ones["rest"][0], others["own"][None, :] - ones["rest"][1])
    return with_third + shared["lacks"] + without + shared["rest"]


def possible_pairs(entries: dict[str, np.ndarray], few: np.ndarray, others: np.ndarray, needed: int, percent: int) -> Iterator[np.ndarray]:
    """Pairs of ids from ``few`` and ``others``, places in ``entries``, that may be similar and are not connected."""
    size, ids, component = entries["size"], entries["id"], entries["component"]
    for at in range(0, len(few), 256):
        i = few[at : at + 256]
        small, large = np.minimum.outer(size[i], size[others]), np.maximum.outer(size[i], size[others])
        once = entries["settled"][others][None, :] | (ids[i][:, None] < ids[others][None, :])
        open_ = once & (component[i][:, None] != component[others][None, :]) & (small * 100 >= large * percent)
        if not open_.any():
            continue
        sides = []
        for rows in (i, others):
            side = {name: np.unpackbits(entries[name][rows], axis=1).astype(np.float32) for name in ("rest", "lacks")}
            sides.append(side | {"size": size[rows], "common": entries["common"][rows], "own": size[rows] - entries["common"][rows]})
        open_ &= most_shared(*sides) * (100 + percent) >= (small + large) * percent
        x, y = np.nonzero(open_)
        agree = (entries["outline"][i[x]] == entries["outline"][others[y]]).sum(axis=1) >= needed
        yield np.stack((ids[i[x[agree]]], ids[others[y[agree]]]))


def unsettled_pairs(
    lists: DataFrame, components: DataFrame, sets: DataFrame, with_leader: DataFrame, needed: int, percent: int
) -> DataFrame:
    """Pairs that share a posting list, may be similar, lie in different components and were not compared yet.

    In each list the entries outside its largest component are paired with the
    others, so lists that became one component cost nothing. ``with_leader``
    holds the comparisons with the lists' smallest entries. Both sides of a
    long list are dealt into blocks, and every block of one side meets every
    block of the other in a task of its own.
    """
    named = lists.filter("id != leader").join(components.withColumnRenamed("node", "id"), "id", "left")
    named = named.withColumn("component", F.coalesce("component", "id"))
    parts = named.groupBy("value", "component").count()
    largest = parts.groupBy("value").agg(
        F.max_by("component", "count").alias("largest"), F.max("count").alias("most"), F.sum("count").alias("n"), F.count("*").alias("parts")
    )
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    open_lists = largest.filter("parts > 1").select("value", "largest", blocks(F.col("n") - F.col("most")).alias("f"), blocks(F.col("n")).alias("o"))
    known = with_leader.select(F.col("a").alias("leader"), F.col("b").alias("id"), "common", "rest", "lacks")
    rows = named.join(open_lists, "value").withColumn("settled", F.col("component") == F.col("largest"))
    rows = written(rows.join(known, ["leader", "id"]).join(sets.select("id", "outline"), "id"), "open-postings")
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = rows.select("*", F.lit(False).alias("few"), own(F.col("o")).alias("column"), every("f").alias("row")).unionByName(
        rows.filter("not settled").select("*", F.lit(True).alias("few"), own(F.col("f")).alias("row"), every("o").alias("column"))
    )
    groups = 1 + rows.count() // BLOCK
    names = ["id", "component", "size", "common", "settled"]

    def search(found: pa.Table) -> pa.Table:
        entries = {name: found.column(name).to_numpy() for name in names}
        entries |= {name: unpacked_rows(found.column(name)) for name in ("rest", "lacks", "outline")}
        value, row, column, few = (found.column(c).to_numpy() for c in ("value", "row", "column", "few"))
        order = np.lexsort((few, column, row, value))
        cuts = np.flatnonzero((np.diff(value[order]) != 0) | (np.diff(row[order]) != 0) | (np.diff(column[order]) != 0)) + 1
        pairs = [np.zeros((2, 0), np.int64)]
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(order)], strict=True):
            middle = b - int(few[order[a:b]].sum())
            pairs.extend(possible_pairs(entries, order[middle:b], order[a:middle], needed, percent))
        one, two = np.unique(np.sort(np.concatenate(pairs, axis=1), axis=0), axis=1)
        return pa.table({"a": one, "b": two})

    shard = F.pmod(F.xxhash64("value", "row", "column"), F.lit(groups)).alias("shard")
    columns = ["value", "row", "column", "few", *names, "rest", "lacks", "outline"]
    return dealt.select(shard, *columns).groupBy("shard").applyInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets have a similarity of at least
    ``percent``; ``component_id`` is the smallest id that links lead to.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoints(spark)
    needed = needed_matches(percent)
    every = written(profiles(docs), "document-profiles")
    filled = every.filter("size > 0 and doc_id is not null")
    sets = filled.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("size", "signature", "outline")]
    )
    sets = written(sets, "document-sets")
    posted = written(postings(sets, needed), "signature-postings")
    leaders = posted.groupBy("value").agg(F.min("id").alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n")
    lists = written(posted.join(leaders, "value"), "shared-postings")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter("id is not null")

    near_leader = lists.filter("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    with_leader = compared(near_leader, texts, percent).checkpoint()
    links = with_leader.filter("linked").select("a", "b")
    rest = unsettled_pairs(lists, connected_components(links), sets, with_leader, needed, percent)
    links = links.unionByName(compared(rest, texts, percent).filter("linked").select("a", "b"))
    components = connected_components(links)

    named = sets.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component_id")
    )
    return every.join(named, ["set_a", "set_b"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce((F.col("size") == 0) | (F.col("component_id") == F.col("doc_id")), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    gone = near_duplicates(docs, percent).filter("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
