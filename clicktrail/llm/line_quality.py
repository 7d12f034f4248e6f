"""Line-first quality rules: clean a document line by line, then judge what is left.

Every line that holds a word is judged alone. It is removed when it is

* symbol-ridden or a menu: more than one of ``#*$%&|<>`` for every five words,
* shouted: three words or more and no small letter,
* boilerplate: under forty words, with a licence, rights or cookie notice, or
* unpunctuated: forty words or more without a sentence mark.

A document is rejected when the removed lines held more than ``max_lost`` of
its words. Documents that are too short or that mostly repeat themselves are
rejected whatever their lines look like.

Everything is a column expression over one row, so the work is a plain map
over the documents: no shuffle, and no document waits for another.

Odd rows: a NULL text counts as empty; a document without words has all counts
0 and is rejected as too short. Repeated rows are judged alike, each by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.columns import WORD, bound, without_chars, words

SYMBOLS = "#*$%&|<>"
# Phrases of licence, copyright and consent notices, as they stand on web pages.
NOTICES = (
    "all rights reserved",
    "released under the",
    "licensed under the",
    "terms of service",
    "privacy policy",
    "we use cookies",
    "accept cookies",
    "enable javascript",
)
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur at least twice in ``tokens``.

    Windows are compared by hash. Sorting (hash, place) puts equal windows side
    by side; the places found so are then laid over each other, so a word in
    several repeated windows counts once.
    """

    def covered(sorted_windows: Column) -> Column:
        def twin(entry: Column, k: Column) -> Column:
            before = F.get(sorted_windows, k - 1)["h"]
            after = F.get(sorted_windows, k + 1)["h"]
            return F.coalesce(before == entry["h"], F.lit(False)) | F.coalesce(after == entry["h"], F.lit(False))

        places = F.array_sort(F.transform(F.filter(sorted_windows, twin), lambda e: e["at"]))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
            lambda acc, at: F.struct((acc["n"] + F.least(F.lit(window), at - acc["last"])).alias("n"), at.alias("last")),
            lambda acc: acc["n"],
        )

    def counted(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bound(F.array_sort(pairs), covered)
        )

    def joined(hashes: Column, step: int) -> Column:
        """Hashes of spans twice as long: each with the one ``step`` places on."""
        return bound(hashes, lambda a: F.transform(a, lambda h, i: F.xxhash64(h, F.get(a, i + step))))

    spans = F.transform(tokens, lambda w: F.xxhash64(w))
    step = 1
    while step < window:
        spans, step = joined(spans, step), step * 2
    whole = bound(spans, lambda a: F.slice(a, 1, F.size(a) - (window - 1)))
    return F.when(F.size(tokens) > window, bound(whole, counted)).otherwise(F.lit(0))


def judged_line(line: Column) -> Column:
    """A struct with the line, its words and symbols, whether it has a word and whether it fails."""
    short, low = 40, F.lower(line)
    notice = F.lit(False)
    for phrase in NOTICES:
        notice = notice | low.contains(phrase)

    def judge(count: Column) -> Column:
        n, symbols = count["n"], count["symbols"]
        shouted = (n >= 3) & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}")
        by_length = F.when(n < short, notice).otherwise(~line.rlike(r"[.!?;:…。]"))
        fails = (n > 0) & ((symbols * 5 > n) | shouted | by_length)
        return F.struct(line.alias("line"), n.alias("n"), symbols.alias("symbols"), fails.alias("fails"))

    symbols = F.length(line) - F.length(without_chars(line, SYMBOLS))
    return bound(F.struct(F.regexp_count(line, F.lit(WORD)).alias("n"), symbols.alias("symbols")), judge)


def total(lines: Column, field: str) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda acc, x: acc + x[field])


def quality_columns(text: Column, max_lost: float = 0.3) -> Column:
    """A struct with the counts, the verdicts and the cleaned text of one document."""

    def of_words(w: Column) -> Column:
        return F.struct(
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).cast("long").alias("n_repeat_words")
        )

    def of_lines(lines: Column) -> Column:
        filled = F.transform(F.filter(lines, lambda x: x["n"] > 0), lambda x: x["line"])
        good = F.filter(lines, lambda x: ~x["fails"])
        return F.struct(
            total(lines, "n").alias("n_words"),
            total(lines, "symbols").alias("n_symbols"),
            bound(filled, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"),
            bound(
                good,
                lambda g: F.struct(
                    (F.size(lines) - F.size(g)).cast("long").alias("n_removed_lines"),
                    total(g, "n").alias("n_words_left"),
                    F.array_join(F.transform(g, lambda x: x["line"]), "\n").alias("clean_text"),
                ),
            ).alias("left"),
        )

    full = F.coalesce(text, F.lit(""))
    by_word = bound(words(full), of_words)
    by_line = bound(F.transform(F.split(full, "\n", -1), judged_line), of_lines)

    def verdicts(c: Column) -> Column:
        w, x, left = c["w"], c["l"], c["l"]["left"]
        failed = (x["n_words"] < MIN_WORDS) | (w["n_repeat_words"] * 100 > x["n_words"] * MAX_REPEATED_PERCENT)
        return F.struct(
            x["n_words"].alias("n_words"),
            w["word_chars"].alias("word_chars"),
            x["n_symbols"].alias("n_symbols"),
            x["n_dup_lines"].alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (left["n_words_left"] >= x["n_words"] * (1 - max_lost))).alias("kept"),
            left["n_removed_lines"].alias("n_removed_lines"),
            left["n_words_left"].alias("n_words_left"),
            left["clean_text"].alias("clean_text"),
        )

    return bound(F.struct(by_word.alias("w"), by_line.alias("l")), verdicts)


def judge_documents(docs: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and ``clean_text``."""
    return docs.select("doc_id", quality_columns(F.col("text"), max_lost).alias("q")).select("doc_id", "q.*")


def clean_documents(docs: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """The accepted documents, in the columns of ``docs``, with the failing lines taken out.

    ``n_chars``, where there is such a column, is the length of the new text.
    """
    judged = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("d"), quality_columns(docs["text"], max_lost).alias("q"))
    new = {"text": F.col("q.clean_text"), "n_chars": F.length("q.clean_text").cast("long")}
    return judged.filter("q.kept").select(*[new.get(c, F.col("d")[c]).alias(c) for c in docs.columns])
