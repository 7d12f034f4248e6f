"""Ranked search against a version that scores every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from clicktrail.llm import jobs, lexical_search
from conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def brute(docs: list, items: list, k: int = 10) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n_docs, length = len(counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c, n in counts:
            m = 100 - 75 + (75 * n * n_docs) // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text)
                if t in c
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, r, d, -s) for r, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def rows(df) -> list[tuple]:
    return sorted((tuple(r)[:4] for r in df.collect()), key=repr)


@pytest.mark.parametrize("postings,query_bytes", [(4_000_000, 4 << 20), (300, 500)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, postings, query_bytes):
    monkeypatch.setattr(lexical_search, "POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(lexical_search, "FIRST_VISIT", 12)
    rng = random.Random(3)
    words = [f"w{int(40 * rng.random() ** 3)}" for _ in range(200)] + ["Über", "ÜBER", "x-y", "3.14", "漢字", "A_b"]
    docs = [(i, " ".join(rng.choices(words, k=int(60 * rng.random() ** 2)))) for i in range(300)]
    # Odd rows: no text, no terms, no id, a repeated row, ties, one very long text.
    docs += [(900, None), (901, "-- !"), (None, "w1 w2 Über"), (5, docs[5][1]), (902, docs[7][1]), (903, "w1 w39 über " * 20_000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(40)] + [(50, None), (51, "absent"), (52, "w3 w3 W3")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, terms string")
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string").withColumn("query", lexical_search.F.lit("x"))
    assert rows(lexical_search.rank_documents(table, queries)) == brute(docs, items)
    assert lexical_search.rank_documents(table.limit(0), queries).count() == 0
    assert lexical_search.rank_documents(table, queries.limit(0)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ranking_of_the_stored_documents(spark, sf):
    read = lambda name: spark.read.parquet(f"{data_dir(sf)}/{name}.parquet")
    docs = [tuple(r) for r in read("documents").select("doc_id", "text").collect()]
    items = list(dict.fromkeys(tuple(r) for r in read("benchmark").select("item_id", "text").collect()))
    assert rows(jobs.benchmark_rankings(spark, data_dir(sf))) == brute(docs, items)
