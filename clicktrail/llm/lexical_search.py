"""Ranking documents for a set of queries by the terms they share.

Terms are runs of letters, digits and all characters beyond ASCII; only A-Z
have a lower case. With N documents that hold a term, L terms in them, n terms
in one document, df documents that hold a term and tf of its occurrences, a
document scores for every term of the query, repeats included,

    w * ((10**9 * tf) div (1000 * tf + 8 * m))
    w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m = 25 + (75 * n * N) div L

in whole numbers. A document's length enters through m alone, so the index is
stratified by it: documents with equal m form a stratum, and a stratum lists
each term's documents in order of tf. What a term adds is thus computed once
for each m and tf, not for each document, and the last entry of a list is
the most that the term can add in that stratum. The sum of these is a bound for
the stratum. A query visits strata in falling order of their bounds and leaves
out those that cannot reach the scores it already has; the result is that of
scoring every document.

Spark deals the documents out by m, so a task holds neighbouring strata; a
stratum with very many documents is spread over several tasks. Each task
returns its best documents for every query, and these are ranked together.
Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.deploy import ship_package
from clicktrail.llm.shingles import text_bytes, word_hashes
from clicktrail.llm.store import written

QUERY_BYTES = 4 << 20  # text of the queries that are searched for together
POSTINGS = 4_000_000  # entries of the index that a task holds at a time
FIRST_VISIT = 1000  # documents in the strata that a query visits first


def _term_bytes() -> np.ndarray:
    """Every byte as the tokenizer reads it: a gap, or part of a term in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for first, last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
        table[first : last + 1] = 32
    return table


_BYTES = _term_bytes()


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of a text column, and each row's first term among them (one more at the end)."""
    data, bounds = text_bytes(column)
    return word_hashes(_BYTES[data], bounds)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _grouped(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in sorted ``keys``, and the end."""
    return np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)])) if len(keys) else np.zeros(1, np.int64)


class Strata:
    """The index of some documents: for every term its strata, in each the documents by tf."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, counts: np.ndarray, terms: np.ndarray, tf: np.ndarray, n_terms: int) -> None:
        self.ids = ids
        self.m, self.stratum = np.unique(m, return_inverse=True)
        self.sizes = np.bincount(self.stratum, minlength=len(self.m))
        docs = np.repeat(np.arange(len(ids)), counts)
        lists = terms.astype(np.int64) * len(self.m) + self.stratum[docs]
        order = np.lexsort((tf, lists))
        self.docs, lists, tf = docs[order], lists[order], tf[order]
        # What a term adds, once for each stratum and tf.
        at = _grouped(lists * (int(tf.max(initial=0)) + 1) + tf)
        once, height = tf[at[:-1]], self.m[lists[at[:-1]] % len(self.m)]
        self.adds = np.repeat(10**9 * once // (1000 * once + 8 * height), np.diff(at))
        # One entry for each term and stratum: its range of postings and the most it adds.
        self.first = _grouped(lists)
        keys = lists[self.first[:-1]]
        self.list_stratum, self.most = keys % len(self.m), self.adds[self.first[1:] - 1]
        self.of_term = np.searchsorted(keys, np.arange(n_terms + 1) * len(self.m))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the documents found so far (``scores``, ``ids``) and those of this index."""
        n_lists = self.of_term[terms + 1] - self.of_term[terms]
        lists, weight = _ranges(self.of_term[terms], n_lists), np.repeat(weights, n_lists)
        strata = self.list_stratum[lists]
        bounds = np.zeros(len(self.m), np.int64)
        np.add.at(bounds, strata, weight * self.most[lists])
        order = np.argsort(-bounds, kind="stable")
        visit = np.zeros(len(self.m), bool)
        visit[order[: int(np.searchsorted(np.cumsum(self.sizes[order]), FIRST_VISIT)) + 1]] = True
        rest = ~visit
        for wave in (0, 1):
            if wave:
                visit = rest & (bounds >= (scores[-1] if len(scores) == k else 1))
            chosen = np.flatnonzero(visit[strata])
            starts = self.first[lists[chosen]]
            lengths = self.first[lists[chosen] + 1] - starts
            postings = _ranges(starts, lengths)
            found = np.zeros(len(self.ids), np.int64)
            np.add.at(found, self.docs[postings], np.repeat(weight[chosen], lengths) * self.adds[postings])
            hits = np.flatnonzero(found)
            if len(hits) > k:
                hits = hits[found[hits] >= np.partition(found[hits], -k)[-k]]
            scores, ids = np.concatenate((scores, found[hits])), np.concatenate((ids, self.ids[hits]))
            top = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[top], ids[top]
        return scores, ids


def _matches(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For every document with a term: id, number of terms, and which of the vocabulary it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, first = term_hashes(batch.column("text"))
            n = np.diff(first)
            place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            known = vocabulary[place] == terms
            rows = np.repeat(np.arange(len(n)), n)[known]
            keys, tf = np.unique(rows * len(vocabulary) + place[known], return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(len(n) + 1) * len(vocabulary)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (keys % len(vocabulary), tf)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), *lists], names=["doc_id", "n", "terms", "tf"]
            ).filter(pa.array(n > 0))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<int>")


def _search(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """``rank_documents`` for queries that fit into a task's memory together."""
    spark = docs.sparkSession
    terms, first = term_hashes(pa.array([q.text for q in queries], pa.string()))
    vocabulary, place = np.unique(terms, return_inverse=True)
    if not len(vocabulary):
        return spark.createDataFrame([], "query int, doc_id long, score long")
    index = written(_matches(docs, vocabulary), "term-matches")
    n_docs, length, n_postings = index.agg(F.count(F.lit(1)), F.sum("n"), F.sum(F.size("terms"))).first()
    holding = index.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in holding.collect():  # one row for each term of the queries at most
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    wanted = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        own, repeats = np.unique(place[a:b], return_counts=True)
        wanted.append((own, weights[own] * repeats))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]

        def search(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            lists = [rows.column(c).combine_chunks() for c in ("terms", "tf")]
            strata = Strata(
                rows.column("doc_id").to_numpy(),
                rows.column("m").to_numpy(),
                lists[0].value_lengths().to_numpy(),
                *(x.flatten().to_numpy().astype(np.int64) for x in lists),
                len(vocabulary),
            )
            for i, (own, weight) in enumerate(wanted):
                best[i] = strata.best(own, weight, k, *best[i])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= POSTINGS:
                search(held)
                held, size = [], 0
        if size:
            search(held)
        query = np.repeat(np.arange(len(best), dtype=np.int32), [len(s) for s, _ in best])
        scores, ids = (np.concatenate(x) for x in zip(*best, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    found = index.filter((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    strata = found.select("doc_id", F.expr(f"25 + (75 * n * {n_docs}L) div {length or 1}L").alias("m"), "terms", "tf")
    dealt = strata.repartitionByRange(max(1, math.ceil((n_postings or 0) / POSTINGS)), "m", "doc_id")
    return dealt.mapInArrow(visit, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query (item_id, text): item_id, rank (from 1), doc_id and score.

    Only documents that score above 0 are returned; equal scores are ranked by
    doc_id. Queries are searched for in blocks of about ``QUERY_BYTES`` of
    text, each against all documents.

    Odd rows: a NULL text has no terms, and a document without terms counts for
    nothing. A document without an id counts for the statistics but is never
    returned. Repeated documents are ranked one by one; equal queries are
    searched for once. Long texts are read whole. Other columns play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = queries.select("item_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).distinct()
    n_blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / QUERY_BYTES))
    w = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    number = T.StructField("query", T.IntegerType())
    names_type = T.StructType([number, queries.schema["item_id"]])
    ranked = spark.createDataFrame([], names_type).select(
        "item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")
    )
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        if rows:
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], names_type)
            best = _search(docs, rows, k).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            ranked = ranked.unionByName(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return ranked
