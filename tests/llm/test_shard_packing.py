"""Best-fit-decreasing packing against a plain search, and the assignment of documents."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from clicktrail.llm import shard_packing


@pytest.mark.parametrize("seed", range(5))
def test_best_fit(seed):
    rng = random.Random(seed)
    sizes = sorted((rng.randrange(1, 60) for _ in range(200)), reverse=True)
    room: list[int] = []
    want = []
    for size in sizes:
        fitting = [(r, k) for k, r in enumerate(room) if r >= size]
        if not fitting:
            room.append(100)
            fitting = [(100, len(room) - 1)]
        _, k = min(fitting)
        room[k] -= size
        want.append(k)
    assert shard_packing.best_fit(sizes, 100) == want


@pytest.mark.parametrize("large", [[640_000], [142_000], [640_000, 43_000], []])
def test_no_shard_stays_empty(large):
    rng = random.Random(2)
    sizes = [*large, *(rng.randrange(50, 750) for _ in range(3200))]
    loads = [0] * 40
    for size, shard in zip(sizes, shard_packing.pack(sizes, 40), strict=True):
        loads[shard] += size
    shared = sorted(loads)[: 40 - sum(size > 40_000 for size in large)]
    assert max(shared) < 1.03 * min(shared)


def test_large_groups_are_spread_over_all_shards():
    shards = shard_packing.pack([10] * 60, 40)
    assert sorted(shards.count(k) for k in range(40)) == [1] * 20 + [2] * 20


def test_large_group_of_equal_texts(spark):
    texts = ["the same text " * 40] * 900 + ["%d " % i * 60 for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    loads, places = defaultdict(int), set()
    for r in shard_packing.assign_shards(docs, 8).collect():
        loads[r.shard] += r.size
        places |= {r.shard} if r.doc_id < 900 else set()
    (own,) = places
    others = [load for shard, load in loads.items() if shard != own]
    assert len(others) == 7
    assert max(others) < 1.02 * min(others)


def test_documents(spark):
    rng = random.Random(1)
    texts = [("t%d " % i) * rng.randrange(1, 80) for i in range(700)]
    rows = [(i, t) for i, t in enumerate([*texts, *texts[:200], *[texts[5]] * 30])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, shard string")
    found = shard_packing.assign_shards(docs, 8).collect()
    wanted = {i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == wanted
    shards, places, slots = defaultdict(int), defaultdict(set), defaultdict(list)
    for r in found:
        shards[r.shard] += r.size
        places[r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(p) == 1 for p in places.values())
    assert sorted(shards) == list(range(8))
    assert max(shards.values()) < 1.02 * min(shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "a"), (3, "long " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shard_packing.assign_shards(docs, 3).collect()
    assert len({r.shard for r in found if r.size == 16}) == 1
    assert sorted((str(r.doc_id), r.size) for r in found) == [("1", 16), ("2", 16), ("2", 16), ("3", 25016), ("None", 17)]
    assert shard_packing.assign_shards(docs.limit(0), 3).count() == 0
