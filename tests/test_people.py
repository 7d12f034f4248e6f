"""Persons over chains of shared accounts, on made-up devices and accounts."""

from __future__ import annotations

import random

from clicktrail.operators import people


def test_chains_and_odd_ids(spark):
    chain = [(f"c{i:03}", a) for i in range(60) for a in (i + 1, i + 2)]  # each device shares an account with the next
    hot = [(f"h{i:03}", 900) for i in range(300)]
    odd = [("lone", None), ("zero", 0), ("minus", -5), ("other", -5), (" ", 1), ("A", 950), ("a", 951), ("a", 951)]
    rows = chain + hot + odd
    random.Random(1).shuffle(rows)
    found = {r.mid: tuple(r)[1:] for r in people.person_groups(spark.createDataFrame(rows, "mid string, ruid long")).collect()}
    want = {m: ("c000", 60, 61) for m, _ in chain} | {m: ("h000", 300, 1) for m, _ in hot}
    want |= {m: (m, 1, 0) for m in ("lone", "zero", "minus", "other")} | {"A": ("A", 1, 1), "a": ("a", 1, 1)}
    assert found == want


def test_no_views(spark):
    assert people.person_groups(spark.createDataFrame([], "mid string, ruid long")).count() == 0
