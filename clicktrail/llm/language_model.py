"""Scoring texts with a bigram model in the form of a weighted backoff automaton.

The automaton has a root and one state for each word seen in training. From the
state of word u an arc for each word w seen after u leads to the state of w;
when there is none, a failure arc leads to the root, which has an arc for every
word. With counts c and a prior weight m the arcs are

* root to w:        p(w)   = (c(w) + 1) / (N + V + 1)
* u to w:           p(w|u) = (c(u, w) + m * p(w)) / (c(u) + m)
* failure from u:   m / (c(u) + m)

so the probabilities of each state add up to one. A text is read once from left
to right, carrying the state and adding the logarithms of the arcs taken. The
state after a word is the word's own, or the root if it was never seen; so all
texts of a block take their steps at once, in numpy.

The model is as large as its corpus and is never held in one place. Documents
are dealt into blocks. Each block asks for the corpus counts of its own words
and pairs, as sorted hashes cut into ranges; each range is added up over all
blocks and answers every block in the order it asked. A block thus receives
the part of the automaton that its own texts can reach.

Odd rows: a NULL or empty text has the end token alone. A document without an
id counts as training text. Repeated rows count, and are scored, each by itself.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.deploy import ship_package
from clicktrail.llm.shingles import mixed, text_bytes, word_hashes
from clicktrail.llm.store import written

BLOCK_BYTES = 16 << 20
PRIOR = 200.0
PAIR_BITS = 40
END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
WORDS, PAIRS = 0, 1


def packed(keys: np.ndarray) -> bytes:
    """Sorted unsigned integers as their differences, in 4 bytes each if these suffice."""
    steps = np.diff(keys, prepend=keys[:1] * np.uint64(0))
    return steps.astype("<u4" if not len(steps) or steps.max() < 1 << 32 else "<u8").tobytes()


def unpacked(raw: bytes, n: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(raw, "<u4" if len(raw) == 4 * n else "<u8"), dtype=np.uint64)


class BlockTexts:
    """The tokens of a block of documents and its distinct words and pairs."""

    def __init__(self, docs: pa.Table, n_ranges: int) -> None:
        docs = docs.combine_chunks()
        texts = docs.column("text")
        column = texts.chunk(0) if texts.num_chunks else pa.array([], pa.string())
        words, first = word_hashes(*text_bytes(column))
        n = len(first) - 1
        self.ends = first[1:] + np.arange(n)
        self.lengths = np.diff(first) + 1
        tokens = np.full(len(words) + n, END, np.uint64)
        inside = np.ones(len(tokens), bool)
        inside[self.ends] = False
        tokens[inside] = words
        before = np.concatenate(([START], tokens[:-1]))
        before[self.ends[:-1] + 1] = START
        training = np.repeat(~docs.column("held_out").to_numpy(), self.lengths)
        short = np.uint64(max(0, 64 - PAIR_BITS - n_ranges.bit_length()))
        pairs = mixed(before * np.uint64(3) + tokens) >> short
        self.keys, self.places, self.own, self.cuts = [], [], [], []
        for hashes, bits in ((tokens, 64), (pairs, 64 - int(short))):
            keys, places = np.unique(hashes, return_inverse=True)
            self.keys.append(keys)
            self.places.append(places)
            self.own.append(np.bincount(places, weights=training, minlength=len(keys)).astype(np.int64))
            limits = np.array([(k << bits) // n_ranges for k in range(1, n_ranges)], np.uint64)
            self.cuts.append(np.concatenate(([0], np.searchsorted(keys, limits), [len(keys)])).tolist())


def corpus_counts(blocks: DataFrame, n_ranges: int) -> DataFrame:
    """For each block and range, the training counts of the words and pairs that the block holds."""

    def ask(key: tuple, docs: pa.Table) -> pa.Table:
        texts, rows = BlockTexts(docs, n_ranges), []
        for kind in (WORDS, PAIRS):
            for k, (a, b) in enumerate(zip(texts.cuts[kind][:-1], texts.cuts[kind][1:], strict=True)):
                if b > a:
                    counts = zlib.compress(texts.own[kind][a:b].tobytes(), 1)
                    rows.append((k, kind, key[0].as_py(), b - a, packed(texts.keys[kind][a:b]), counts))
        names = ["range", "kind", "block", "n", "keys", "counts"]
        return pa.Table.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names).cast(asked)

    def answer(key: tuple, rows: pa.Table) -> pa.Table:
        found = rows.select(["block", "n", "keys", "counts"]).to_pylist()
        keys = np.concatenate([unpacked(r["keys"], r["n"]) for r in found])
        counts = np.concatenate([np.frombuffer(zlib.decompress(r["counts"]), np.int64) for r in found])
        distinct, places = np.unique(keys, return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, places, counts)
        parts = np.split(totals[places], np.cumsum([r["n"] for r in found])[:-1])
        rest = [0] * (len(found) - 1)
        return pa.table(
            {
                "block": [r["block"] for r in found],
                "kind": [key[1].as_py()] * len(found),
                "range": [key[0].as_py()] * len(found),
                "totals": [zlib.compress(p.tobytes(), 1) for p in parts],
                "n_tokens": [int(totals.sum()), *rest],
                "n_types": [int((totals > 0).sum()), *rest],
            }
        ).cast(answered)

    asked = pa.schema(
        [("range", pa.int32()), ("kind", pa.int32()), ("block", pa.int64()), ("n", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]
    )
    answered = pa.schema(
        [("block", pa.int64()), ("kind", pa.int32()), ("range", pa.int32()), ("totals", pa.binary()), ("n_tokens", pa.int64()), ("n_types", pa.int64())]
    )
    questions = blocks.groupBy("block").applyInArrow(ask, "range int, kind int, block long, n long, keys binary, counts binary")
    return questions.groupBy("range", "kind").applyInArrow(
        answer, "block long, kind int, range int, totals binary, n_tokens long, n_types long"
    )


def score_documents(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES, prior: float = PRIOR) -> DataFrame:
    """One row per document: counts, its unigram score and its score by the automaton (log10).

    The model learns from the documents for which ``held_out`` is false.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    blocks = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n)).alias("block"),
    )
    answers = written(corpus_counts(blocks, n), "corpus-counts")
    totals = answers.filter(F.col("kind") == WORDS).agg(F.sum("n_tokens"), F.sum("n_types")).first()
    n_tokens, n_types = totals[0] or 0, totals[1] or 0

    def walk(docs: pa.Table, replies: pa.Table) -> pa.Table:
        texts = BlockTexts(docs, n)
        counts = []
        for kind in (WORDS, PAIRS):
            rows = sorted((r["range"], r["totals"]) for r in replies.to_pylist() if r["kind"] == kind)
            found = [np.frombuffer(zlib.decompress(raw), np.int64) for _, raw in rows]
            counts.append(np.concatenate(found)[texts.places[kind]].astype(np.float64))
        seen, seen_after = counts
        root = (seen + 1) / (n_tokens + n_types + 1)
        starts = texts.ends - texts.lengths + 1
        state = np.concatenate(([0.0], seen[:-1]))  # how often training left the state that each step leaves
        state[starts] = seen[texts.ends]  # every training text starts once and ends once
        step = np.where(seen_after > 0, (seen_after + prior * root) / (state + prior), prior / (state + prior) * root)
        add = lambda x: np.add.reduceat(x, starts)
        return pa.table(
            {
                "doc_id": docs.column("doc_id"),
                "held_out": docs.column("held_out"),
                "n_tokens": texts.lengths.astype(np.int64),
                "n_known": add((seen > 0).astype(np.int64)),
                "train_tokens": np.full(len(starts), n_tokens, np.int64),
                "base_score": add(np.log10(root)),
                "score": add(np.log10(step)),
            }
        )

    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            walk,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
