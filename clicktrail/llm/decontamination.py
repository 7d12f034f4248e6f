"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a test item when enough of the item's words can
be tiled with passages of the document, in whatever order they stand there.

1. Seeds: every five-word run of an item. A table of fixed size tells where a
   document may hold a seed; only those stretches leave the scan.
2. The stretches are joined with the items on the seeds they share.
3. For each document and item, the longest passage common to both is marked,
   then the longest among what is unmarked, and so on down to five words. Equal
   passages are found by Karp-Rabin hashes of all runs of one length.
4. The marked share of the item's words is its coverage.

Odd rows: NULL texts and items of fewer than five words share nothing. Items
with the same words count as one item, named by the smallest id. Repeated
documents are reported alike; documents without an id are never reported.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.deploy import ship_package
from clicktrail.llm.shingles import spans, text_bytes, word_hashes
from clicktrail.llm.store import written

SEED = 5
CELLS = 1 << 22
STRETCHES = 20_000  # for each task that tiles


def item_words(items: DataFrame) -> DataFrame:
    """The distinct items as arrays of word hashes, with their distinct seeds."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(*text_bytes(batch.column("text")))
            rows = [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item_id"),
                    pa.array([r.view(np.int64) for r in rows], pa.list_(pa.int64())),
                    pa.array([np.unique(spans(r, SEED)).view(np.int64) for r in rows], pa.list_(pa.int64())),
                ],
                names=["item_id", "item", "seeds"],
            )

    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null")
    hashed_items = rows.mapInArrow(hashed, "item_id long, item array<long>, seeds array<long>")
    return hashed_items.groupBy("item", "seeds").agg(F.min("item_id").alias("item_id"))


def stretches(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Stretches of documents in which every word belongs to a possible seed."""
    cell = F.col("seed").bitwiseAND(F.lit(CELLS - 1)).cast("int")
    cells = seeds.select(cell.alias("cell")).distinct().toArrow().column("cell").to_numpy()  # at most CELLS rows
    table = np.zeros(CELLS, bool)
    table[cells] = True
    known = docs.sparkSession.sparkContext.broadcast(np.packbits(table, bitorder="little"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(known.value, bitorder="little").view(bool)
        for batch in batches:
            words, first = word_hashes(*text_bytes(batch.column("text")))
            every = spans(words, SEED)
            hits = np.flatnonzero(table[(every & np.uint64(CELLS - 1)).astype(np.int64)])
            row = np.searchsorted(first, hits, side="right") - 1
            inside = hits + SEED <= first[row + 1]
            hits, row = hits[inside], row[inside]
            if not len(hits):
                continue
            new = np.flatnonzero(np.concatenate(([True], (np.diff(hits) > SEED) | (np.diff(row) > 0))))
            last = np.concatenate((new[1:], [len(hits)])) - 1
            pieces = list(zip(new.tolist(), last.tolist(), strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row[new])),
                    pa.array(hits[new] - first[row[new]], pa.int64()),
                    pa.array([words[hits[a] : hits[b] + SEED].view(np.int64) for a, b in pieces], pa.list_(pa.int64())),
                    pa.array([np.unique(every[hits[a : b + 1]]).view(np.int64) for a, b in pieces], pa.list_(pa.int64())),
                ],
                names=["doc_id", "at", "words", "seeds"],
            )

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    return named.mapInArrow(cut, "doc_id long, at long, words array<long>, seeds array<long>")


def common_runs(
    item: np.ndarray, text: np.ndarray, free_item: np.ndarray, free_text: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unmarked runs of ``size`` words that item and text share.

    Returns the places in the item and, for each, a range of the last array,
    which lists the places in the text, equal runs side by side.
    """
    a, b = spans(item, size), spans(text, size)
    none = np.zeros(0, np.int64)
    if not len(a) or not len(b):
        return none, none, none, none
    open_runs = lambda free: np.convolve(~free, np.ones(size, np.int64), "valid") == 0
    in_item = np.flatnonzero(open_runs(free_item))
    in_text = np.flatnonzero(open_runs(free_text))
    order = in_text[np.argsort(b[in_text], kind="stable")]
    first = np.searchsorted(b[order], a[in_item])
    last = np.searchsorted(b[order], a[in_item], side="right")
    shared = last > first
    return in_item[shared], first[shared], last[shared], order


def tile(item: np.ndarray, text: np.ndarray, joints: np.ndarray, shortest: int = SEED) -> list[tuple[int, int, int]]:
    """The tiles of an item in a text, longest first: (place in the item, place in the text, words).

    ``joints`` is False at words of ``text`` that no tile may cover.
    """
    free_item, free_text = np.ones(len(item), bool), joints.copy()
    tiles, size = [], min(len(item), len(text))
    while size >= shortest:
        low, high = shortest - 1, size  # a common run of some length has one of every shorter length
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common_runs(item, text, free_item, free_text, middle)[0]) else (low, middle - 1)
        size = low
        if size < shortest:
            break
        places, first, last, order = common_runs(item, text, free_item, free_text, size)
        tried: dict[int, int] = {}  # a place in the text that is marked stays so, and is passed over once
        for i, x, y in zip(places.tolist(), first.tolist(), last.tolist(), strict=True):
            if not free_item[i : i + size].all():
                continue
            at = tried.get(x, x)
            while at < y and not free_text[order[at] : order[at] + size].all():
                at += 1
            tried[x] = at
            if at < y:
                t = int(order[at])
                free_item[i : i + size] = free_text[t : t + size] = False
                tiles.append((i, t, size))
    return tiles


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.6) -> DataFrame:
    """Documents and the test items that they cover to at least ``least``.

    Returns doc_id, item_id, coverage, n_tiles and item_words.
    """
    ship_package(docs.sparkSession)
    tests = written(item_words(items), "test-items")
    seeds = tests.select("item_id", F.explode("seeds").alias("seed"))
    found = written(stretches(docs, seeds), "seeded-stretches")
    shared = found.select("doc_id", "at", F.explode("seeds").alias("seed")).join(seeds, "seed")
    shared = shared.select("doc_id", "at", "item_id").distinct()
    pieces = (
        shared.join(found.select("doc_id", "at", "words"), ["doc_id", "at"])
        .groupBy("doc_id", "item_id")
        .agg(F.sort_array(F.collect_set(F.struct("at", "words"))).alias("pieces"))  # within one document
        .select("doc_id", "item_id", F.transform("pieces", lambda p: p["words"]).alias("pieces"))
        .join(tests.select("item_id", "item"), "item_id")
    )
    # Tiling takes long for few bytes, so the tasks are counted by rows.
    n_tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(found.count() / STRETCHES))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coverage, counts, sizes = [], [], []
            for item, parts in zip(batch.column("item"), batch.column("pieces"), strict=True):
                words = np.array(item.values).view(np.uint64)
                joined = [np.append(np.array(p.values).view(np.uint64), np.uint64(0)) for p in parts]
                text = np.concatenate(joined)
                joints = np.ones(len(text), bool)
                joints[np.cumsum([len(p) for p in joined]) - 1] = False
                tiles = tile(words, text, joints)
                coverage.append(sum(size for *_, size in tiles) / len(words))
                counts.append(len(tiles))
                sizes.append(len(words))
            columns = [pa.array(coverage, pa.float64()), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), *columns],
                names=["doc_id", "item_id", "coverage", "n_tiles", "item_words"],
            )

    measured = pieces.repartition(n_tasks, "doc_id", "item_id").mapInArrow(measure, "doc_id long, item_id long, coverage double, n_tiles long, item_words long")
    return measured.filter(F.col("coverage") >= least)


def without_contaminated(docs: DataFrame, items: DataFrame, least: float = 0.6) -> DataFrame:
    """``docs`` less those that a test item contaminates."""
    gone = contaminated(docs, items, least).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
