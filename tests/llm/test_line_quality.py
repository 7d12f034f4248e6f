"""Line-first quality rules: counts against plain Python, and the verdicts line by line."""

from __future__ import annotations

from brute import line_counts

from clicktrail.llm import line_quality

GOOD = "The old mill by the river still grinds corn for the three villages around it."
ODD = [
    None,
    "",
    "\n\n",
    "  \t ",
    "one two three four five six seven eight",
    "a b c d e f g h i a b c d e f g h i",
    "a a a a a a a a a a a a",
    "    Ünï cödé 你好 \x0b tab\x0cfeed",
    "same line\nsame line\n same line\nsame line",
    "# * $ % & | < > ## #a",
    " ".join(f"w{i % 5000}" for i in range(12_000)),
]


def test_counts(spark):
    rows = list(enumerate([*ODD, "\n".join([GOOD] * 3)]))
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id int, text string, n_words string")
    found = {r.doc_id: r for r in line_quality.judge_documents(docs).collect()}
    for i, text in rows:
        r, (n, *rest) = found[i], line_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *rest)
        assert r.base_failed == (n < 20 or rest[-1] * 100 > 30 * n)
        assert not (r.base_failed and r.kept)


def test_failing_lines_are_taken_out(spark):
    lines = [
        GOOD,
        "Home | News | Contact | Login",
        "",
        "Its owner keeps the wheel in order, and nobody has asked for another one yet.",
        "SUBSCRIBE TO OUR NEWSLETTER",
        "Copyright 2020 The Mill, all rights reserved.",
        "Visitors are welcome on most days; those who come early may taste the bread.",
    ]
    menu = "\n".join([GOOD, GOOD.replace("corn", "rye"), *["Home | News | Contact | Login | Help"] * 9])
    docs = spark.createDataFrame(
        [(1, "\n".join(lines), 9, "a"), (2, menu, 9, "b"), (3, None, 9, "c")], "doc_id long, text string, n_chars long, q string"
    )
    (kept,) = line_quality.clean_documents(docs).collect()
    assert kept.text.split("\n") == [lines[0], lines[2], lines[3], lines[6]]
    assert (kept.doc_id, kept.n_chars, kept.q) == (1, len(kept.text), "a")


def test_scripts_without_capitals_are_no_shouting(spark):
    text = "\n".join(f"这是 第 {i} 行 文字 内容。" for i in range(8))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert line_quality.judge_documents(docs).first().kept
    assert line_quality.clean_documents(docs.limit(0)).count() == 0
