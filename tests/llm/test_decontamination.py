"""Benchmark decontamination: tiling against a plain search, and whole documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clicktrail.llm import decontamination


def longest_first_tiles(item: list[int], text: list[int], shortest: int) -> int:
    """Words covered by greedy tiling, found by comparing every pair of places."""
    used_item, used_text, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while (
                    i + n < len(item)
                    and t + n < len(text)
                    and item[i + n] == text[t + n]
                    and i + n not in used_item
                    and t + n not in used_text
                ):
                    n += 1
                best = max(best, (n, -i, -t))
        n, i, t = best[0], -best[1], -best[2]
        if n < shortest:
            return covered
        used_item |= set(range(i, i + n))
        used_text |= set(range(t, t + n))
        covered += n


@pytest.mark.parametrize("seed", range(12))
def test_tiles(seed):
    rng = random.Random(seed)
    item = rng.choices(range(12), k=30)
    text = [*item[15:], *rng.choices(range(12), k=10), *item[:12], *item[4:9]]
    pieces = lambda words: np.array(words, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    tiles = decontamination.tile(pieces(item), pieces(text), np.ones(len(text), bool), 3)
    assert sum(n for *_, n in tiles) == longest_first_tiles(item, text, 3)
    for i, t, n in tiles:
        assert item[i : i + n] == text[t : t + n]


def test_documents(spark):
    words = lambda kind, n: [f"{kind}{i}" for i in range(n)]
    item, filler = words("q", 40), words("f", 500)
    text = lambda *parts: " ".join(w for p in parts for w in p)
    rows = [
        (1, text(filler, item, filler)),
        (2, text(item[20:], filler, item[:20]).upper()),
        (3, text(filler[:50], item[:15])),
        (4, text(filler)),
        (5, None),
        (6, ""),
        (None, text(item)),
        (7, text(item)),
        (7, text(item)),
        (8, text(*[[w, "x"] for w in item])),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id int, text string, seeds int")
    items = [(10, text(item)), (12, text(item).title()), (13, None), (14, "too short"), (None, text(filler))]
    tests = spark.createDataFrame(items, "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in decontamination.contaminated(docs, tests).collect()}
    assert found == {(1, 10, 1.0, 1), (2, 10, 1.0, 2), (7, 10, 1.0, 1)}
    clean = decontamination.without_contaminated(docs, tests)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == ["3", "4", "5", "6", "8", "None"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert decontamination.contaminated(docs, items).count() == 1
    assert decontamination.contaminated(docs.limit(0), items).count() == 0
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_coverage_equals_tiling_whole_documents(spark):
    # Few different words, so passages repeat within items and documents.
    rng = random.Random(2)
    word = [f"w{i}" for i in range(9)]
    items = [(i, rng.choices(word, k=rng.choice([12, 21, 30]))) for i in range(6)]
    items.append((6, [*items[0][1][:10], "x", *items[0][1][:10]]))
    docs = []
    for i in range(40):
        own = rng.choice(items)[1]
        half = len(own) // 2
        docs.append((i, [*rng.choices(word, k=rng.choice([0, 9])), *own[half:], "-", *own[:half], *rng.choices(word, k=7)]))
    docs.append((40, [*items[0][1][:10], "y", "y", *items[0][1][:10]]))
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{name} long, text string")
    got = decontamination.contaminated(table(docs, "doc_id"), table(items, "item_id"))
    want = {
        (d, i, covered)
        for d, text in docs
        for i, item in items
        for covered in [longest_first_tiles(item, text, 5)]
        if covered >= 0.6 * len(item)
    }
    assert {(r.doc_id, r.item_id, round(r.coverage * r.item_words)) for r in got.collect()} == want
    assert (40, 6, 20) in want


def test_one_word_over_and_over():
    item, text = np.full(400, 7, np.uint64), np.full(60_000, 7, np.uint64)
    joints = np.ones(len(text), bool)
    joints[100::101] = False  # runs of 100 words
    assert [n for *_, n in decontamination.tile(item, text, joints)] == [100] * 4
