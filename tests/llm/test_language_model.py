"""The backoff automaton against a plain bigram model, in one block and in many."""

from __future__ import annotations

import random

import pytest
from brute import bigram_scores
from pyspark.sql import functions as F

from clicktrail.llm import language_model


def made_up_texts() -> list[tuple[int, str | None, bool]]:
    rng = random.Random(3)
    texts: list[str | None] = [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " \n", "Unseen words only", "A b A b", texts[0], "x" * 100_000, "a b " * 20_000]
    return [(i, t, i % 7 == 2) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block_bytes", [1 << 24, 3000])
def test_scores(spark, block_bytes):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, held boolean, block string")
    found = language_model.score_documents(docs, F.col("held"), block_bytes).collect()
    want = bigram_scores(rows, language_model.PRIOR)
    assert len(found) == len(rows)
    for r in found:
        *counts, base, score = want[r.doc_id]
        assert [r.n_tokens, r.n_known, r.train_tokens] == counts
        assert (r.base_score, r.score) == (pytest.approx(base), pytest.approx(score))


def test_held_out_texts_gain_from_the_pairs(spark):
    rng = random.Random(5)
    follows = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}

    def text() -> str:
        words = ["a"]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(), i % 5 == 0) for i in range(200)], "doc_id long, text string, held boolean")
    held = language_model.score_documents(docs, F.col("held")).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.7 * held[1]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", None), (1, "a b", True), (1, "a b", True)], "doc_id long, text string, held boolean")
    found = language_model.score_documents(docs, F.col("held")).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_known, r.train_tokens) for r in found) == [
        ("1", True, 3, 3),
        ("1", True, 3, 3),
        ("None", False, 3, 3),
    ]
    assert language_model.score_documents(docs.limit(0), F.col("held")).count() == 0
