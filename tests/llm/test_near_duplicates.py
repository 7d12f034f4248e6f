"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from brute import near_duplicate_groups as expected_groups
from brute import shingle_set

from clicktrail.llm import near_duplicates


def made_up_corpus(seed: int) -> list[tuple[int, str | None]]:
    """Texts with exact copies, near copies at every distance, chains of edits and shared passages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    text = lambda n: rng.choices(vocabulary, k=n)
    shared = text(60)
    found: list[list[str]] = []
    for size in (6, 30, 120, 400):
        for edits in (0, 1, 2, 3, 5, 8):
            base = text(size)
            found.append(base)
            for _ in range(4):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                found.append(copy)
                if edits == 1:
                    base = copy  # a chain: neighbours are alike, its ends need not be
    found += [text(40) + shared for _ in range(20)]
    found += [["Only", "Four", "Words", "Here"], ["only", "four", "words", "HERE"], ["one"], ["one", "one"]]
    texts: list[str | None] = [" ".join(words) for words in found] + ["", None, " \n\t", " "]
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("percent", [80, 85])
def test_groups(spark, percent):
    rows = made_up_corpus(percent)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id int, text string, size int")
    found = near_duplicates.near_duplicates(docs, percent).collect()
    want = expected_groups(rows, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len(found) == len(rows)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(4, text, "a"), (2, text.upper(), "b"), (9, "another text of six words here", "c"), (None, text, "d"), (1, None, "e"), (0, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.id for r in kept.collect()} == {"b", "c", "d", "e", "f"}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 0


def test_shingles_are_those_of_whole_texts():
    import numpy as np
    import pyarrow as pa

    from clicktrail.llm import shingles

    texts = [t for _, t in made_up_corpus(1)] + [" ".join(map(str, range(300_000))), "y" * (3 << 20)]
    sizes = [len(s) for s in shingles.shingle_sets(pa.array(texts))]
    assert sizes == [len(shingle_set(t)) for t in texts]
    one, other = shingles.shingle_sets(pa.array(["a b c d e f", "x A b c D e"]))
    assert len(np.intersect1d(one, other)) == 1
