"""Arrival-order audits against a row-by-row model."""

from __future__ import annotations

import numpy as np
import pytest

from clicktrail.operators import arrival
from clicktrail.plans import payload_jobs
from conftest import data_dir


def _views(spark, root):
    v = payload_jobs.eligible_payload_views(spark, root).select(
        "partition", "offset", "timestamp", "mid", "event_ms"
    ).toPandas()
    return v.sort_values(["timestamp", "partition", "offset"]).reset_index(drop=True)


def test_late_view_audit_matches_model(spark):
    root = data_dir("sf0.01")
    v = _views(spark, root)
    want = []
    for r in v.itertuples():
        earlier = v[v.timestamp < r.timestamp]
        if earlier.empty:
            continue
        w = earlier.event_ms.max()
        if (r.event_ms // 5000) * 5000 + 5000 <= w - 10000:
            want.append((r.partition, r.offset, r.mid, r.event_ms, w - 10000, w - r.event_ms))
    got = sorted(tuple(x) for x in payload_jobs.late_view_audit(spark, root).collect())
    assert got == sorted(want)


@pytest.mark.parametrize("width_ms", [None, 1, 3_600_000])
def test_arrival_disorder_matches_model(spark, width_ms):
    # The bucket width only changes how the work is split, never the result.
    root = data_dir("sf0.01")
    v = _views(spark, root)
    want = []
    for mid, g in v.groupby("mid"):
        prev = g.event_ms.cummax().shift(1)
        short = np.where(g.event_ms < prev, prev - g.event_ms, np.nan)
        has = ~np.isnan(short)
        want.append((mid, len(g), int(has.sum()), int(np.nanmax(short)) if has.any() else 0))
    if width_ms is None:
        audit = payload_jobs.arrival_disorder(spark, root)
    else:
        audit = arrival.arrival_disorder(payload_jobs.eligible_payload_views(spark, root), width_ms)
    got = sorted(tuple(x) for x in audit.collect())
    assert got == sorted(want)
