"""The stages from raw documents to token ids over tables that the test builds."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, sentences: int = 8) -> str:
    rng = random.Random(seed)
    vocabulary = [f"word{i}" for i in range(2000)]
    return "\n".join(" ".join(rng.choices(vocabulary, k=12)).capitalize() + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    item = " ".join(f"question{i}" for i in range(30))
    texts = {i: prose(i) for i in range(20)}
    texts |= {20: prose(3), 21: prose(4) + " More.", 22: "Menu | Home | Login\n" * 9, 23: None, 24: ""}
    texts |= {25: prose(25) + "\nAsk: " + item + ".", 26: prose(26) + "\nSUBSCRIBE TO OUR NEWS"}
    rows = [(i, t, "en" if i % 3 else None, "web" if i % 4 else None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_stages(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.dtypes == [(c, t.replace("long", "bigint")) for c, t in (f.split() for f in COLUMNS.split(", "))]
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["quality_rules"] == {*range(22), 25, 26}
    assert kept["near_duplicate_removal"] == {*range(20), 25, 26}
    assert kept["benchmark_decontamination"] == {*range(20), 26}
    assert kept["source_mixture"] == {*range(20), 26}
    assert "SUBSCRIBE" not in docs.filter("doc_id = 26").first().text


def test_run(spark, root):
    found = corpus_pipeline.run(spark, root).orderBy("start").collect()
    assert {r.doc_id for r in found} == {*range(20), 26}
    assert [r.start for r in found[1:]] == [r.start + r.n_tokens for r in found[:-1]]


def test_no_documents(spark, root):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
