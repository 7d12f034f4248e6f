"""Toxicity by a classifier chain over the categories of a labelled table.

The categories are predicted one after the other by logistic regressions. Each
later model also sees the probabilities of the earlier categories. In training
these come from models that have not seen the document (out-of-fold), so a
later model learns to trust them only as far as they can be trusted.

A document's features are the words it holds and their beginnings of four and
five letters, which also catch new endings of a known stem. The models learn
from at most ``MAX_TRAINED`` labelled documents, chosen by a hash of their id
before any text is read: on these the ``PER_LABEL`` features that best tell each
category apart are found and the small regressions fitted. Every document is
scored, over its whole text.

Odd rows: a NULL or empty text has no features and gets the models' base rate.
A label that is NULL counts as 0. Labelled ids without a document are ignored;
with no labelled document at all, every probability is 0. Repeated rows get
equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.deploy import ship_package
from clicktrail.llm.store import written

MAX_TRAINED = 12_000
PER_LABEL = 256
FOLDS = 5
STEMS = (4, 5)
_EDGES = ".,;:!?\"'()[]"


def word_features(word: str) -> set[str]:
    """A word and its beginnings; these end in ``*``."""
    word = word.strip(_EDGES)
    return {word, *(word[:n] + "*" for n in STEMS if len(word) > n)} if len(word) > 2 else set()


def document_features(text: str | None) -> set[str]:
    return set().union(*map(word_features, set((text or "").lower().split())))


def feature_counts(labelled: DataFrame, labels: Sequence[str]) -> DataFrame:
    """For each feature the labelled documents that hold it, in all and by category."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[str, list[int]] = {}
            marks = list(zip(*[batch.column(c).to_pylist() for c in labels], strict=True))
            for text, mark in zip(batch.column("text").to_pylist(), marks, strict=True):
                for feature in document_features(text):
                    row = held.setdefault(feature, [0] * (len(labels) + 1))
                    row[-1] += 1
                    for k, on in enumerate(mark):
                        row[k] += on
            columns = list(zip(*held.values(), strict=True)) or [()] * (len(labels) + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.string()), *[pa.array(c, pa.int64()) for c in columns]], names=["feature", *labels, "n"]
            )

    kinds = ", ".join(f"{c} long" for c in labels)
    found = labelled.select("text", *labels).mapInArrow(count, f"feature string, {kinds}, n long")
    return found.groupBy("feature").agg(*[F.sum(c).alias(c) for c in [*labels, "n"]])


def telling_features(counts: DataFrame, labels: Sequence[str], totals: dict[str, int], per_label: int) -> list[str]:
    """The features whose share of each category differs most from the average (chi-square)."""
    chosen: set[str] = set()
    for label in labels:
        rate = totals[label] / max(totals["n"], 1)
        if not 0 < rate < 1:
            continue
        expected = F.col("n") * rate
        score = F.pow(F.col(label) - expected, 2) / (expected * (1 - rate))
        best = counts.filter("n > 1").select("feature", score.alias("score")).orderBy(F.desc("score"), "feature")
        chosen.update(r["feature"] for r in best.limit(per_label).collect())
    return sorted(chosen)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.2, rounds: int = 25) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = probability(x[:, :-1], weights)
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p))[:, None].astype(x.dtype)).T @ x
        curve = curve.astype(np.float64) + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1].astype(x.dtype) + weights[-1], -30, 30)))


def fit_chain(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """One model per column of ``y``; model k takes the features and k earlier probabilities."""
    fold = np.arange(len(x)) % FOLDS
    models = []
    for k in range(y.shape[1]):
        models.append(fit_logistic(x, y[:, k]))
        unseen = np.zeros(len(x), x.dtype)
        for f in range(FOLDS):
            if (fold == f).any() and (fold != f).any():
                unseen[fold == f] = probability(x[fold == f], fit_logistic(x[fold != f], y[fold != f, k]))
        x = np.hstack([x, unseen[:, None]])
    return models


def run_chain(x: np.ndarray, models: list[np.ndarray]) -> np.ndarray:
    found = np.zeros((len(x), 0), x.dtype)
    for weights in models:
        found = np.hstack([found, probability(np.hstack([x, found]), weights)[:, None].astype(x.dtype)])
    return found


class KnownFeatures(dict):
    """The kept features of each word, worked out once per word; bounded in size."""

    limit = 500_000

    def __init__(self, features: Sequence[str]) -> None:
        super().__init__()
        self.places = {f: i for i, f in enumerate(features)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = tuple(self.places[f] for f in word_features(word) if f in self.places)
        return found

    def rows(self, texts: Sequence[str | None]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.places)), np.float32)
        for i, text in enumerate(texts):
            for places in filter(None, map(self.__getitem__, (text or "").lower().split())):
                x[i, list(places)] = 1
        return x


def training_marks(docs: DataFrame, labels: DataFrame, categories: Sequence[str], most: int) -> DataFrame:
    """The labels of at most ``most`` documents, those with the smallest hashes of their ids."""
    marks = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in categories]
    order = F.xxhash64("doc_id")
    known = labels.select("doc_id", *marks).join(docs.select("doc_id"), "doc_id", "left_semi")
    # A hash below this limit has about twice the rows that are wanted, so the exact cut sorts few rows.
    limit = -(1 << 63) + min((1 << 64) - 1, (2 * most + 1000) * (1 << 64) // max(known.count(), 1))
    return known.filter(order <= F.lit(limit)).orderBy(order, "doc_id").limit(most)


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str]) -> tuple[list[str], list[np.ndarray]]:
    """The kept features and the chain of models."""
    chosen = F.broadcast(written(training_marks(docs, labels, categories, MAX_TRAINED), "training-marks"))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
    labelled = written(texts, "labelled-documents")
    totals = labelled.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first().asDict()
    if not totals["n"]:
        return [], []
    counts = written(feature_counts(labelled, categories), "feature-counts")
    features = telling_features(counts, categories, totals, PER_LABEL)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownFeatures(features)
        for batch in batches:
            x = known.rows(batch.column("text").to_pylist())
            held = pa.array([np.flatnonzero(r).astype(np.int32) for r in x], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([held, *[batch.column(c) for c in categories]], names=["held", *categories])

    kinds = ", ".join(f"{c} long" for c in categories)
    found = labelled.select("text", *categories).mapInArrow(rows, f"held array<int>, {kinds}")
    table = found.toArrow()  # short rows, one for each training document
    x = np.zeros((table.num_rows, len(features)), np.float32)
    for i, held in enumerate(table.column("held").to_pylist()):
        x[i, held] = 1
    return features, fit_chain(x, np.stack([table.column(c).to_numpy() for c in categories], axis=1))


def score_documents(docs: DataFrame, labels: DataFrame, categories: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """One row per document: doc_id, a probability per category, and whether the last one reaches ``threshold``.

    ``labels`` has doc_id and a 0/1 column per category, in the order of the chain.
    """
    spark = docs.sparkSession
    ship_package(spark)
    features, models = train(docs, labels, categories)
    names = [f"p_{c}" for c in categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownFeatures(features)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                found = run_chain(known.rows(part.column("text").to_pylist()), models)
                if not models:
                    found = np.zeros((len(part), len(names)))
                columns = [pa.array(found[:, k].astype(np.float64)) for k in range(len(names))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", *names])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = rows.mapInArrow(score, ", ".join(["doc_id long", *[f"{n} double" for n in names]]))
    return scored.withColumn(f"is_{categories[-1]}", F.col(names[-1]) >= threshold)
