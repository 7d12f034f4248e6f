"""Fill-in-the-middle: cuts against plain slicing, exact round trip, odd rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from clicktrail.llm import infilling, jobs
from conftest import data_dir

# Made up for the test: several scripts, marks inside texts, odd gaps.
TEXTS = ["", None, "a", "ä", "one two\nthree", "  lead\n\n x", "é𝄞漢字 ü\n", "has <P> inside", "<S", "\n", "word " * 3000, "漢" * 70]


def unit_starts(text: str, unit: str) -> list[int]:
    if unit == "char":
        return list(range(len(text)))
    if unit == "word":
        return [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    return [i for i in range(len(text)) if i == 0 or text[i - 1] == "\n"]


@pytest.mark.parametrize("unit", list(infilling.UNITS))
def test_cuts_fall_where_slicing_puts_them(unit):
    rng = np.random.default_rng(5)
    draws = tuple(rng.integers(0, 1 << 32, len(TEXTS)) for _ in range(2))
    n, places, cuts = infilling.cut_points(pa.array(TEXTS, pa.string()), draws, unit)
    at = 0
    for i, text in enumerate(t or "" for t in TEXTS):
        starts = unit_starts(text, unit)
        assert n[i] == len(starts)
        for row, k in ((1, places[0][i]), (2, places[1][i])):
            char = 0 if k == 0 else len(text) if k == len(starts) else starts[k]
            assert cuts[row][i] == at + len(text[:char].encode())
        at += len(text.encode())


def brute(doc_id, text: str | None) -> tuple:
    text, h = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[8 * i : 8 * i + 8], 16) for i in range(4))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return doc_id, n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_outputs_and_round_trip_match_a_plain_version(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS * 4)] + [(None, "no id"), (3, "ä"), (3, "ä")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, form string, n int")
    out = infilling.fill_in_middle(docs)
    got = out.withColumn("back", infilling.restored(out["output"], out["form"])).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted((brute(*r) for r in rows), key=repr)
    assert sorted(r.back for r in got) == sorted(t or "" for _, t in rows)
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_digests_of_the_stored_documents(spark, sf):
    docs = spark.read.parquet(f"{data_dir(sf)}/documents.parquet").select("doc_id", "text").collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(*b[:5], sha(b[5]), sha(t or "")) for (i, t) in docs for b in [brute(i, t)]]
    got = [tuple(r) for r in jobs.infilled_texts(spark, data_dir(sf)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
