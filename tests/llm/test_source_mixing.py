"""Temperature mixing: the exponent, the repeats and the layout of the blocks."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from clicktrail.llm import jobs, source_mixing

TOKENS = {"web": 6000, "books": 1500, "code": 400, "": 100}


@pytest.fixture(scope="module")
def docs(spark):
    rows, at = [], 0
    for source, tokens in TOKENS.items():
        for _ in range(tokens // 10):
            rows.append((at, "w " * 10, source or None, "x"))
            at += 1
    return spark.createDataFrame(rows, "doc_id long, text string, source string, passes string")


def test_repetition_limit(docs):
    passes = Counter()
    for r in source_mixing.mixed_order(docs, max_passes=3.0).collect():
        passes[r.source] += r.n_tokens
    due = {s: passes[s] / n for s, n in TOKENS.items()}
    assert due["web"] == 1
    assert due[""] == pytest.approx(3, abs=0.11)
    assert 1 < due["books"] < due["code"] < due[""]


def test_entropy(docs):
    weights = source_mixing.mixing_plan(source_mixing.with_place(docs), entropy=1.2).collect()
    assert sum(r.weight for r in weights) == pytest.approx(1)
    assert -sum(r.weight * math.log(r.weight) for r in weights) == pytest.approx(1.2, abs=1e-3)
    exponents = {math.log(r.weight / weights[0].weight) / math.log(r.tokens / weights[0].tokens) for r in weights[1:]}
    assert max(exponents) - min(exponents) < 1e-6


def test_stored_tables_limit_evens_out_skewed_sources(spark):
    rows = [(i, "w " * 10, f"s{max(9, i // 20)}") for i in range(580)]  # one source with a third, 19 with the rest
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mixing.mixing_plan(source_mixing.with_place(docs), max_passes=jobs.MAX_PASSES).collect()
    largest = max(plan, key=lambda r: r.tokens)
    assert largest.tokens > 0.33 * sum(r.tokens for r in plan)
    assert largest.weight < 0.15
    assert max(r.passes for r in plan) <= jobs.MAX_PASSES


def test_every_block_holds_the_mixture(docs):
    blocks = defaultdict(list)
    for r in source_mixing.mixed_order(docs, max_passes=2.0, block_tokens=1000).collect():
        blocks[r.block].append(r)
    assert sorted(blocks) == list(range(len(blocks)))
    shares = []
    for rows in blocks.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        shares.append(sum(r.source == "web" for r in rows) / len(rows))
    assert max(shares) - min(shares) < 0.35


def test_no_document_is_lost(docs):
    mixed = source_mixing.mix_documents(docs, max_passes=1.5)
    assert mixed.columns == docs.columns
    times = Counter(r.doc_id for r in mixed.collect())
    assert len(times) == docs.count()
    assert set(times.values()) == {1, 2}


def test_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, "", None), (2, "x y", "a"), (3, "z", "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = source_mixing.mixed_order(docs, max_passes=1.0).collect()
    assert sorted((str(r.doc_id), r.source, r.n_tokens) for r in found) == [
        ("1", "a", 1),
        ("1", "a", 1),
        ("2", "a", 2),
        ("3", "", 1),
        ("None", "", 1),
    ]
    assert source_mixing.mixed_order(docs.limit(0), max_passes=1.0).count() == 0
    assert source_mixing.mix_documents(docs.limit(0), entropy=1.0).count() == 0
    with pytest.raises(ValueError, match="either"):
        source_mixing.mixed_order(docs)
