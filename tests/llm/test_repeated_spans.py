"""Removal of repeated passages against a search of every window, and the suffix array alone."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from brute import without_repeats

from clicktrail.llm import repeated_spans


def made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz äß你\n", k=n))
    passages = [letters(n) for n in (70, 99, 100, 101, 150, 400)]
    texts: list[str | None] = []
    for _ in range(60):
        parts = [letters(rng.randrange(200))]
        for p in rng.choices(passages, k=rng.randrange(4)):
            cut = rng.randrange(0, 40)
            parts += [p[cut:], letters(rng.randrange(60))]
        texts.append("".join(parts))
    texts += [None, "", "short", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, texts[0], texts[0], letters(5000)]
    return [(3 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_removed_bytes(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows[::-1]], "doc_id int, text string, first int")
    found = repeated_spans.remove_repeats(docs.repartition(5)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found}
    assert got == without_repeats(rows)


def test_texts_longer_than_a_stretch(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "STRETCH", 500)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in repeated_spans.remove_repeats(docs).collect()}
    assert found == {i: r[1:3] for i, r in without_repeats(rows).items()}


@pytest.mark.parametrize("stretch", [1 << 20, 500])
def test_repeated_rows_are_one_document(spark, monkeypatch, stretch):
    monkeypatch.setattr(repeated_spans, "STRETCH", stretch)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows + rows[::2] + rows[::3], "doc_id long, text string")
    found = repeated_spans.remove_repeats(docs.coalesce(2)).collect()
    assert len(found) == len(rows + rows[::2] + rows[::3])
    want = {(i, *r) for i, r in without_repeats(rows).items()}
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found} == want


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "z" * 300), (1, "y" * 120)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in repeated_spans.remove_repeats(docs).collect()) == [("1", 119), ("None", 0)]
    assert repeated_spans.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [b"banana", b"aaaaaaaaaaaaaaaaaaaaaaaa", b"abcabcabcabcabcabcabcx", bytes(range(256)) * 2, b"\0a\0\0a" + bytes(20)])
def test_suffix_order(text):
    order = repeated_spans.suffix_order(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
