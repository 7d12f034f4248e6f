"""Removing every passage that already stands earlier in the corpus, byte for byte.

A byte is removed when a string of ``LENGTH`` bytes covers it that also starts
earlier: in a document with a smaller id, or further up in the same document.

Every window of ``LENGTH`` bytes is filed under the least hash of ``KEY_BYTES``
bytes inside it. Equal windows have the same one at the same distance, so they
meet under one key wherever they stand. Neighbouring windows with the same least
hash form a segment. Keys span several words, since shorter strings stand in
many texts that share no passage.

1. Segments that equal an earlier one of their key are removed whole. Copies
   within one batch are settled before anything is shuffled.
2. Where different segments share a key, their texts are dealt into shards of
   bounded size. Each shard builds a suffix array by Larsson-Sadakane refinement:
   suffixes are ordered by 8 bytes, then groups that are still tied by 16, 32
   and so on. Kasai's pass over the text, all segments side by side, gives the
   common prefix of each suffix with the one before it. Windows that share
   ``LENGTH`` bytes are equal, and all but the first are removed.
3. Each document's ranges are laid over each other and cut out.

Shards are cut by content, so equal windows never lie in different shards and
the arrays need no merging. A key with very many segments is dealt by whole
windows instead.

Odd rows: a NULL text is empty. Texts shorter than ``LENGTH`` bytes stay whole,
and so do documents without an id, which are not compared. Rows that repeat an
id and its text are one document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.deploy import ship_package
from clicktrail.llm.shingles import _powers, mixed, text_bytes
from clicktrail.llm.store import written

LENGTH = 100
KEY_BYTES = 40
GRAM = 8
STRETCH = 1 << 20
SHARD_BYTES = 4 << 20
CROWDED = 20_000
_CODES = mixed(np.arange(7001, 7257, dtype=np.uint64)) | np.uint64(1)
_LOW = np.uint64(0xFFFFFFFF)


def grams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one number that orders like them; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(2 * GRAM, np.uint8)))
    found = np.empty(len(data) + GRAM, np.uint64)
    for k in range(GRAM):
        part = padded[k : k + (len(data) + GRAM - k + GRAM - 1) // GRAM * GRAM]
        part = part[: len(part) // GRAM * GRAM].view(">u8")
        found[k::GRAM][: len(part)] = part[: len(found[k::GRAM])]
    return found[: len(data)]


def least_of(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        x, span = np.minimum(x[:-span], x[span:]), span * 2
    rest = width - span
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def find_segments(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of a batch of texts: row, first and last window start, key and hash of the bytes."""
    for at in range(0, len(data), STRETCH):
        part = data[at : at + STRETCH + LENGTH - 1]
        n = len(part) - LENGTH + 1
        if n <= 0:
            break
        power, inverse = _powers(len(part))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[part] * power[: len(part)], dtype=np.uint64)))
        keys = mixed((sums[KEY_BYTES:] - sums[:-KEY_BYTES]) * inverse[: len(part) - KEY_BYTES + 1])
        place = least_of((keys & ~_LOW) | np.arange(len(keys), dtype=np.uint64), LENGTH - KEY_BYTES + 1)
        place = (place & _LOW).astype(np.int64)
        whole = np.ones(n + 1, bool)
        whole[n] = False
        for end in bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, at + n + LENGTH)].tolist():
            whole[max(0, end - at - LENGTH + 1) : max(0, min(end - at, n))] = False
        changes = np.concatenate(([True], place[1:] != place[:-1], [True]))
        begins = changes[:-1] & whole[:-1]
        begins[1:] |= whole[1:-1] & ~whole[:-2]
        ends = (changes[1:] | ~whole[1:]) & whole[:-1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        if not len(first):
            continue
        hashes = mixed((sums[last + LENGTH] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
        row = np.searchsorted(bounds, first + at, "right") - 1
        yield row, first + at - bounds[row], last + at - bounds[row], keys[place[first]], hashes


def segments(docs: DataFrame) -> DataFrame:
    """All segments; ``known`` marks those that equal an earlier one of their batch."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(find_segments(*text_bytes(batch.column("text"))))
            if not found:
                continue
            row, first, last, key, code = (np.concatenate(c) for c in zip(*found, strict=True))
            doc = batch.column("doc_id").to_numpy()[row]
            order = np.lexsort((first, doc, code, key))
            row, first, last, key, code, doc = (c[order] for c in (row, first, last, key, code, doc))
            known = np.zeros(len(row), bool)
            same = (key[1:] == key[:-1]) & (code[1:] == code[:-1])
            known[1:] = same & ((doc[1:] != doc[:-1]) | (first[1:] != first[:-1]))
            key = np.where(known, mixed(doc.view(np.uint64) ^ code), key)  # settled: these may go anywhere
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(code.view(np.int64)), pa.array(doc)]
                + [pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(known)],
                names=["key", "code", "doc_id", "first", "last", "known"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        cut, "key long, code long, doc_id long, first int, last int, known boolean"
    )


def compared_segments(found: DataFrame) -> DataFrame:
    """The segments that equal an earlier one (``repeated``), and those with others under their key."""
    same_key = Window.partitionBy("key")
    before = F.lag(F.struct("code", "doc_id", "first")).over(same_key.orderBy("code", "doc_id", "first"))
    here = (F.col("before.doc_id") == F.col("doc_id")) & (F.col("before.first") == F.col("first"))
    found = found.select(
        "*",
        before.alias("before"),
        (F.min("code").over(same_key) != F.max("code").over(same_key)).alias("differ"),
        (F.count("*").over(same_key) > CROWDED).alias("crowded"),
    )
    repeated = F.col("known") | F.coalesce((F.col("before.code") == F.col("code")) & ~here, F.lit(False))
    found = found.select("key", "doc_id", "first", "last", "crowded", "differ", repeated.alias("repeated"))
    return found.filter("repeated or differ").drop("differ")


def suffix_order(text: np.ndarray) -> np.ndarray:
    """All places of ``text`` in the order of the suffixes that begin there.

    Places are ranked by 8 bytes, then by twice as many in each round, until
    none are tied. A round sorts the tied places alone.
    """
    n = len(text)
    rank = np.zeros(n, np.int64)  # where the place's group begins in the order
    tied, ahead, width = np.arange(n), grams(text), 0
    while len(tied):
        if width:
            # Past the end the shorter suffix comes first, and all of these before the others.
            ahead = np.where(tied + width < n, rank[np.minimum(tied + width, n - 1)] + 1, n - width - tied)
            ahead += rank[tied] * (2 * n) + n
        order = np.argsort(ahead)
        tied, ahead = tied[order], ahead[order]
        old = rank[tied]
        new = np.concatenate(([True], ahead[1:] != ahead[:-1], [True]))
        group = np.concatenate(([True], old[1:] != old[:-1]))
        at = np.arange(len(tied))
        rank[tied] = old + np.maximum.accumulate(np.where(new[:-1], at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        tied, width = tied[~(new[:-1] & new[1:])], width * 2 or GRAM
    found = np.empty(n, np.int64)
    found[rank] = np.arange(n)
    return found


def common_prefixes(text: np.ndarray, order: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Kasai's pass: the bytes, up to ``LENGTH``, that each suffix shares with the one before it in ``order``.

    It goes through the text in reading order. The next suffix shares at least
    one byte less than the last one did, so the comparison goes on from there.
    The segments, which begin at ``bounds``, take their steps side by side.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    padded, eight = np.concatenate((text, np.zeros(LENGTH + GRAM, np.uint8))), np.concatenate((grams(text), np.zeros(LENGTH, np.uint64)))
    at, end = bounds[:-1].copy(), bounds[1:]
    depth = np.zeros(len(at), np.int64)
    while len(at):
        depth = np.maximum(depth - 1, 0)
        open_ = np.flatnonzero(before[at] >= 0)
        depth[before[at] < 0] = 0
        for table, step in ((eight, GRAM), (padded, 1)):
            going = open_
            while len(going):
                i, d = at[going], depth[going]
                going = going[(d <= LENGTH - step) & (table[i + d] == table[before[i] + d])]
                depth[going] += step
        shared[at] = depth
        at = at + 1
        left = at < end
        at, end, depth = at[left], end[left], depth[left]
    return shared[order]


def later_windows(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The window starts whose ``LENGTH`` bytes also start earlier in ``text``, in order, and where they start first."""
    inside = np.ones(len(text), bool)
    for end in bounds[1:].tolist():
        inside[end - LENGTH + 1 : end] = False
    order = suffix_order(text)
    group = np.cumsum(common_prefixes(text, order, bounds) < LENGTH) - 1
    whole = inside[order]
    order, group = order[whole], group[whole]
    first = np.full(len(text), len(text), np.int64)
    np.minimum.at(first, group, order)
    earliest = first[group]
    later = np.flatnonzero(order != earliest)
    later = later[np.argsort(order[later])]
    return order[later], earliest[later]


def repeated_windows(marks: DataFrame, docs: DataFrame) -> DataFrame:
    """Ranges of windows (doc_id, first, last) that stand earlier in a different segment."""
    open_ = marks.filter("not repeated")
    size = open_.agg(F.sum(F.col("last") - F.col("first") + LENGTH)).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    wanted = open_.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last", "key", "crowded")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                doc, raw = batch.column("doc_id")[i].as_py(), (batch.column("text")[i].as_py() or "").encode()
                rows = []
                for part in batch.column("parts")[i].as_py():
                    a, b = part["first"], part["last"]
                    if part["crowded"]:
                        for s in range(a, b + 1):
                            window = raw[s : s + LENGTH]
                            code = int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), "little")
                            rows.append((code % shards, doc, s, window))
                    else:
                        rows.append((part["key"] % shards, doc, a, raw[a : b + LENGTH]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)],
                    names=["shard", "doc_id", "first", "bytes"],
                )

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.group_by(["doc_id", "first", "bytes"]).aggregate([])  # a repeated row brings its pieces again
        shard = shard.sort_by([("doc_id", "ascending"), ("first", "ascending")]).combine_chunks()
        parts = shard.column("bytes").to_pylist()
        text = np.frombuffer(b"".join(parts), np.uint8)
        bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        doc, first = shard.column("doc_id").to_numpy(), shard.column("first").to_numpy().astype(np.int64)
        piece = lambda at: np.searchsorted(bounds, at, "right") - 1
        later, earliest = later_windows(text, bounds)
        row, source = piece(later), piece(earliest)
        # Copies of a row may be cut into segments at different places; a window is no repeat of itself.
        other = (doc[row] != doc[source]) | (first[row] + later - bounds[row] != first[source] + earliest - bounds[source])
        later, row = later[other], row[other]
        new = np.concatenate(([True], (np.diff(later) > 1) | (np.diff(row) > 0))) if len(later) else np.zeros(0, bool)
        begin = np.flatnonzero(new)
        end = np.concatenate((begin[1:], [len(later)])).astype(np.int64) - 1 if len(begin) else begin
        place = lambda k: (first[row[k]] + later[k] - bounds[row[k]]).astype(np.int32)
        return pa.table({"doc_id": doc[row[begin]], "first": place(begin), "last": place(end)})

    texts = wanted.join(docs.select("doc_id", "text"), "doc_id")
    pieces = texts.mapInArrow(cut, "shard long, doc_id long, first int, bytes binary")
    return pieces.groupBy("shard").applyInArrow(search, "doc_id long, first int, last int")


def covered(ranges: list[dict], size: int) -> list[tuple[int, int]]:
    """The stretches of bytes under the windows of ``ranges``, joined where they touch."""
    found: list[tuple[int, int]] = []
    for a, b in sorted((r["first"], min(r["last"] + LENGTH, size)) for r in ranges):
        if found and a <= found[-1][1]:
            found[-1] = (found[-1][0], max(found[-1][1], b))
        else:
            found.append((a, b))
    return found


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = written(compared_segments(segments(docs.filter("doc_id is not null"))), "repeated-segments")
    ranges = marks.filter("repeated").select("doc_id", "first", "last").unionByName(repeated_windows(marks, docs))
    by_doc = ranges.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                rows = []
                for text, ranges in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist(), strict=True):
                    raw = (text or "").encode()
                    gone = covered(ranges or [], len(raw))
                    edges = [0, *[x for pair in gone for x in pair], len(raw)]
                    kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    rows.append((len(raw), len(raw) - len(kept), len(gone), kept))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    return docs.join(by_doc, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
