"""Credit of entry sources against a chain solved anew with each source taken out."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.operators import purchases
from clicktrail.operators.scan import SplitPolicy
from clicktrail.plans import batch
from clicktrail.plans.batch_sql import REFERRER_SQL
from compare import duck
from conftest import data_dir


def walks_of(views: list[tuple]) -> list[list[str]]:
    """The walk of each visit from its (visit, page type, touch) rows in order."""
    visits: dict = {}
    for visit, page, touch in views:
        walk = visits.setdefault(visit, [])
        if walk[-1:] != ["paid!"]:
            walk += [] if touch is None else [touch]
            walk += ["paid!"] if page == "page_pay_result" else []
    return [w if w[-1] == "paid!" else [*w, "lost!"] for w in visits.values() if w and w != ["paid!"]]


def chance(moves: Counter, states: list[str], without: str | None = None) -> float:
    """The chance of a payment when every move into ``without`` is lost."""
    left = Counter()
    for (a, _), n in moves.items():
        left[a] += n
    inner = np.array([[0.0 if b == without else moves[a, b] / left[a] for b in states] for a in states])
    return np.linalg.solve(np.eye(len(states)) - inner, [moves[a, "paid!"] / left[a] for a in states])[0]


def expected(walks: list[list[str]]) -> dict[str, tuple]:
    moves = Counter(pair for w in walks for pair in zip(["begin!", *w[:-1]], w, strict=True))
    touches = Counter(t for w in walks for t in w[:-1])
    states, paying = ["begin!", *touches], sum(w[-1] == "paid!" for w in walks)
    whole = chance(moves, states)
    effects = {s: 1 - chance(moves, states, s) / whole if paying else 0.0 for s in touches}
    total = sum(effects.values()) or 1.0
    return {s: (n, pytest.approx(effects[s], abs=2e-9), pytest.approx(paying * effects[s] / total, abs=1e-6)) for s, n in touches.items()}


@pytest.mark.parametrize("policy", [SplitPolicy(), SplitPolicy(min_split_rows=0, block_ms=60_000)])
def test_stored_views(spark, policy):
    root = data_dir("sf0.01")
    rows = duck(root).execute(f"""
        WITH {REFERRER_SQL.split("WITH", 1)[1].rsplit("SELECT", 1)[0]}
        SELECT (mid, session_key, visit_start_ms)::VARCHAR, page_type,
            CASE WHEN source_from IS NOT NULL THEN coalesce(source_from.start, '') END
        FROM visits ORDER BY mid, session_key, event_ms, src_partition, src_offset
    """).fetchall()
    found = {r.start: tuple(r)[1:] for r in batch.source_credit(spark, root, policy).collect()}
    walks = walks_of(rows)
    assert found == expected(walks)
    assert sum(r[2] for r in found.values()) == pytest.approx(sum(w[-1] == "paid!" for w in walks))


def moves(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "came_from string, went_to string, paid boolean, moves long")


def test_without_payments_without_visits_and_with_too_many_sources(spark):
    lost = moves(spark, [(None, "a", None, 3), ("a", "b", None, 1), ("a", None, False, 2), ("b", None, False, 1)])
    assert {tuple(r) for r in purchases.source_credit(lost).collect()} == {("a", 3, 0.0, 0.0), ("b", 1, 0.0, 0.0)}
    assert purchases.source_credit(lost.filter(F.lit(False))).count() == 0
    with pytest.raises(ValueError, match="more than 1 entry"):
        purchases.source_credit(lost, max_sources=1)
