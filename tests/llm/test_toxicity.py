"""The classifier chain on held-out documents, and its odd rows."""

from __future__ import annotations

import random

import numpy as np

from clicktrail.llm import toxicity


def made_up_documents(n: int) -> list[tuple[int, str, int, int]]:
    """Sentences of neutral words; rude ones hold invented insults, and most of these also a threat."""
    rng = random.Random(2)
    neutral = [f"neutral{i}" for i in range(400)]
    rows = []
    for i in range(n):
        rude = rng.random() < 0.3
        threat = rude and rng.random() < 0.7
        words = rng.choices(neutral, k=30) + rude * rng.choices(["blorgface", "snarkle", "gumpheads"], k=2)
        words += threat * ["zaptrons"]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(rude), int(threat)))
    return rows


def test_held_out_documents(spark):
    rows = made_up_documents(1200)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, *_ in rows], "doc_id int, text string, p_rude double")
    labels = spark.createDataFrame([(i, r, t) for i, _, r, t in rows[:800]], "doc_id int, rude int, threat int")
    found = {r.doc_id: r for r in toxicity.score_documents(docs, labels, ("rude", "threat")).collect()}
    assert len(found) == len(rows)
    wrong = [i for i, _, rude, threat in rows[800:] if (found[i].p_rude >= 0.5) != rude or found[i].is_threat != threat]
    assert len(wrong) < 0.03 * 400


def test_later_models_see_earlier_probabilities():
    rng = np.random.default_rng(0)
    x = rng.random((600, 4)).astype(np.float32)
    first = (x[:, 0] + x[:, 1] > 1).astype(np.int64)
    models = toxicity.fit_chain(x, np.stack([first, first], axis=1))
    assert [len(w) for w in models] == [5, 6]
    assert models[1][4] > 0.5
    assert (toxicity.run_chain(x, models)[:, 1].round() == first).mean() > 0.95


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a word"), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, 1), (2, 0, 0), (9, 1, 1)], "doc_id long, a int, b int")
    found = toxicity.score_documents(docs, labels, ("a", "b")).collect()
    assert len(found) == 4
    assert all(0 <= r.p_b <= 1 for r in found)
    assert {r.p_b for r in toxicity.score_documents(docs, labels.limit(0), ("a", "b")).collect()} == {0.0}
    assert toxicity.score_documents(docs.limit(0), labels, ("a", "b")).count() == 0
