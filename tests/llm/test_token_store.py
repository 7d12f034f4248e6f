"""The token table against the tokenizer itself, and its coded number sequences."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clicktrail.llm import jobs, token_store

END = 2
TEXTS = [
    "two  spaces, a tab\tand a\n new line ",
    "",
    None,
    "Grüße — 你好 <|endoftext|> don't",
    " leading",
    "word " * 3000,
    "x" * 5000,
    "two  spaces, a tab\tand a\n new line ",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digests(spark, docs, tokenizer_path, folder, **options):
    path = str(folder / "tokens")
    token_store.token_blocks(docs, tokenizer_path, END, **options).write.parquet(path)
    found = token_store.document_digests(spark, path).orderBy("start").collect()
    return [tuple(r) for r in found]


@pytest.mark.parametrize("block_ids", [1 << 20, 50])
def test_round_trip(spark, tmp_path, tokenizer_path, block_ids):
    rows = [(3 * i - 4, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, start string")
    tokenizer, want, start = Tokenizer.from_file(tokenizer_path), [], 0
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert digests(spark, docs, tokenizer_path, tmp_path, block_ids=block_ids) == want


def test_odd_ids(spark, tmp_path, tokenizer_path):
    docs = spark.createDataFrame([(5, "b"), (None, "c"), (5, "a"), (None, None)], "doc_id int, text string")
    found = digests(spark, docs, tokenizer_path, tmp_path)
    assert [r[0] for r in found] == [None, None, 5, 5]
    assert [r[1] for r in found] == [0, 1, 3, 5]


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch):
    def batch_sizes(docs, *_):
        def sizes(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

        return docs.coalesce(1).mapInArrow(sizes, "size long")

    monkeypatch.setattr(token_store, "token_blocks", batch_sizes)
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    docs = spark.range(0, 2000, 1, 1).selectExpr("id AS doc_id", "repeat('long text ', 1000) AS text")
    sizes = [r.size for r in spark.read.parquet(jobs.write_tokens(docs)).collect()]
    assert sum(sizes) > 20_000_000
    assert max(sizes) < 5_000_000
    assert spark.conf.get(name) == before


def test_words_with_marks_and_few_kept(tokenizer_path, monkeypatch):
    monkeypatch.setattr(token_store, "_ENCODERS", {})
    monkeypatch.setattr(token_store.WordIds, "limit", 3)
    text = "a word, word... (word) don' don't über?! x_ 3$ a.\nB a.\n\nB 你好!! *** word*** end.\t word<|endoftext|> -"
    with open(tokenizer_path, encoding="utf-8") as file:
        description = file.read()
    encode, width, _ = token_store.encoder(description)
    for part in (text, text.replace("\t", ""), *text.split("\t")):
        want = Tokenizer.from_str(description).encode(part, add_special_tokens=False).ids
        assert np.frombuffer(encode(part), f"<u{width}").tolist() == want


def test_each_word_is_encoded_once_and_with_others(tokenizer_path):
    calls = []

    class Counted:
        def __init__(self):
            self.tokenizer = Tokenizer.from_file(tokenizer_path)

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            calls.append(sum(map(len, texts)))
            return self.tokenizer.encode_batch_fast(texts, **options)

    texts = [f"The word{i % 700} and word{i % 900}, in  text\n {i}." for i in range(3000)]
    ids = token_store.WordIds(Counted())
    want = [ids.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for most in (45_000, 9_000):  # the second time only the first words, which have no space before them
        calls.clear()
        assert [np.frombuffer(x, "<u2").tolist() for x in ids.pack_texts(pa.array(texts))] == want
        assert len(calls) <= 3
        assert sum(calls) <= most


def test_cuts_around_white_space(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    blanks = ["", " ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u3000", "\u200b"]
    runs = [a + b + c for a in blanks for b in blanks for c in blanks]
    texts = [text for run in runs for text in (f"a{run}b", f"{run}a", f"a{run}")]
    ids = token_store.WordIds(tokenizer)
    want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(x, "<u2").tolist() for x in ids.pack_texts(pa.array(texts))] == want


def test_no_documents(spark, tmp_path, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert digests(spark, docs, tokenizer_path, tmp_path) == []


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], [0, 1, 1 << 40], list(range(0, 90_000, 13)), [(1 << 63) + 5]])
def test_sorted_ints(values):
    coded = token_store.SortedInts(token_store.SortedInts.pack(np.array(values, np.uint64)))
    assert coded.all().tolist() == values
    assert [coded[i] for i in range(len(values))] == values


def test_sorted_ints_are_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 10_000))
    assert len(token_store.SortedInts.pack(ends)) < 2 * len(ends)
