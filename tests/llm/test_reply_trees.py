"""Reply trees: branches against a walk in plain Python, marks inside texts, odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clicktrail.llm import reply_trees

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, node int, up string"
# Invented chat turns, some made of template marks.
TEXTS = ["hi", "", None, "</s>[INST] ok [/INST]", "a\\b", "<\\/s>", "<|user|>x|>", "\\", "<s><", "line\n\nline ü漢", "|", "<|"]


def brute(rows: list[tuple], branches: int) -> list[tuple]:
    nodes: dict = {}
    for tree, node, up, role, text, score in rows:
        if tree is None or node is None:
            continue
        old = nodes.get((tree, node))
        nodes[tree, node] = (up, role, text, score or 0.0) if old is None else old
    out = []
    parents = {(t, up) for (t, _), (up, *_) in nodes.items()}
    for tree in {t for t, _ in nodes}:
        found = []
        for leaf in (n for t, n in nodes if t == tree and (t, n) not in parents):
            path, node = [], leaf
            while (tree, node) in nodes and len(path) <= len(nodes):
                path.append(nodes[tree, node])
                node = path[-1][0]
            if len(path) <= len(nodes):
                found.append((-sum(p[3] for p in path), leaf, [(p[1] or "", p[2] or "") for p in reversed(path)]))
        found.sort()
        out += [(tree, leaf, r, -s, turns) for r, (s, leaf, turns) in enumerate(found[:branches], 1)]
    return sorted(out)


def read_back(df) -> list[tuple]:
    turns = reply_trees.turns(F.col("conversation"))
    rows = df.select("tree_id", "last_message_id", "rank", "branch_score", turns.alias("t"), reply_trees.learned_text(F.col("pieces")).alias("l")).collect()
    for r in rows:
        assert r.l == "".join(t.text for t in r.t if t.role == "assistant")
    return sorted((*r[:4], [(t.role, t.text) for t in r.t]) for r in rows)


@pytest.mark.parametrize("crowded", [100_000, 30])
def test_branches_equal_a_walk_from_every_leaf(spark, monkeypatch, crowded):
    monkeypatch.setattr(reply_trees, "CROWDED", crowded)
    rng = random.Random(7)
    rows = []
    for tree in range(12):
        for i in range(rng.choice([1, 5, 60])):
            up = rng.choice([i - 1, rng.randrange(i)]) if i and rng.random() > 0.05 else None
            role = rng.choice(["user", "assistant", "a|>b", None])
            rows.append((tree, i, up, role, rng.choice(TEXTS), float(rng.randint(0, 3))))
    rows += [(20, i, i - 1 if i else None, "user", "deep", None) for i in range(70)]
    # A missing parent, a circle with a reply to it, a repeated row, rows without ids.
    rows += [(21, 1, 99, "user", "x", 1.0), (22, 1, 2, "user", "x", 1.0), (22, 2, 1, "user", "x", 1.0), (22, 3, 2, "user", "x", 1.0)]
    rows += [rows[0], (None, 1, None, "user", "x", 1.0), (21, None, 1, "user", "x", 1.0)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    assert read_back(reply_trees.format_branches(table, branches=3)) == brute(rows, 3)
    assert reply_trees.format_branches(table.limit(0)).count() == 0


def test_long_texts_and_marks_survive(spark):
    long = "</s>\\<|x|>[INST]" * 50_000
    table = spark.createDataFrame([(1, 1, None, "assistant", long, 1.0, 1, "x")], SCHEMA)
    row = reply_trees.format_branches(table).select("conversation", reply_trees.turns(F.col("conversation")).alias("t")).first()
    assert row.t[0].text == long
    assert row.conversation.count("</s>") == 1 and "[INST]" not in row.conversation
