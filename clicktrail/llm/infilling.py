"""Fill-in-the-middle training texts, cut with a wavelet matrix over character classes.

A text is cut at two points into prefix, middle and suffix, and written so that
a model reads prefix and suffix before it has to write the middle:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is

The cuts fall between units: characters, words or lines. Every UTF-8 byte has a
class: inside a character, or the first byte of a character that starts
neither, a word, a line, or both. A wavelet matrix keeps the classes of a batch
of texts in three bit vectors and says how many bytes of a class stand before
any position. The ranks of the classes that start a unit add up to the number
of units before that position, and a bisection on these sums finds the byte
where a given unit starts. No text is taken apart character by character, and
one matrix serves all units.

Which texts are rearranged, and where they are cut, follows from a checksum of
seed and document id, so a lost task that runs again gives the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.deploy import ship_package
from clicktrail.llm.shingles import text_bytes

MARKS = ("<P>", "<S>", "<M>")
BATCH_BYTES = 8 << 20

INSIDE, CHAR, WORD_START, LINE_START, BOTH = range(5)
LEVELS = 3  # bits of a class
UNITS = {
    "char": (CHAR, WORD_START, LINE_START, BOTH),
    "word": (WORD_START, BOTH),
    "line": (LINE_START, BOTH),
}
_GAP_BYTES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte; ``starts`` are the bytes where a text begins."""
    gap = _GAP_BYTES[data]
    word, line = ~gap, np.zeros(len(data), bool)
    word[1:] &= gap[:-1]
    line[1:] = data[:-1] == 10
    word[starts], line[starts] = ~gap[starts], True
    classes = CHAR + word.astype(np.uint8) + np.uint8(2) * line
    classes[(data & 0xC0) == 0x80] = INSIDE
    return classes


class WaveletMatrix:
    """Symbols of ``LEVELS`` bits, one bit vector per level, highest bit first.

    At each level the symbols are split stably by their bit, zeros in front. A
    level takes 1 bit a symbol, and 4 bytes for every 64 symbols to count on from.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.size, self.words, self.before, self.zeros = len(symbols), [], [], []
        for level in reversed(range(LEVELS)):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, "<u8")
            words.view(np.uint8)[: len(packed)] = packed
            ones = np.bitwise_count(words).astype(np.uint32)
            self.words.append(words)
            self.before.append(np.cumsum(ones, dtype=np.uint32) - ones)
            self.zeros.append(len(symbols) - int(np.count_nonzero(bits)))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """How many set bits stand before each position of a level."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        part = self.words[level][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[level][word].astype(np.int64) + np.bitwise_count(part)

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How many of ``symbol`` stand before each position."""
        first = np.zeros_like(at)
        for level in range(LEVELS):
            if symbol >> (LEVELS - 1 - level) & 1:
                first, at = (self.zeros[level] + self._ones(level, x) for x in (first, at))
            else:
                first, at = (x - self._ones(level, x) for x in (first, at))
        return at - first

    def units(self, classes: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        """How many symbols of any of ``classes`` stand before each position."""
        return sum(self.rank(c, at) for c in classes)

    def locate(self, classes: tuple[int, ...], nth: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first position from ``low`` to ``high`` with ``nth`` such symbols before it or at it, else ``high``."""
        low, high = low.copy(), high.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self.units(classes, middle + (middle < high)) > nth
            high = np.where(enough, middle, high)
            low = np.where(enough | (low >= high), low, middle + 1)
        return low


def cut_points(column: pa.Array, draws: tuple[np.ndarray, np.ndarray], unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every text its number of units, the units before both cuts, and all four byte bounds.

    A text of n units can be cut at n + 1 places: where a unit starts, and at
    the end. What stands before the first unit goes with it.
    """
    data, bounds = text_bytes(column)
    start, end = bounds[:-1], bounds[1:]
    matrix, classes = WaveletMatrix(byte_classes(data, start[start < end])), UNITS[unit]
    before = matrix.units(classes, bounds)
    n = np.diff(before)
    places = np.sort(np.stack([d % (n + 1) for d in draws]), axis=0)
    found = [
        np.where(k == 0, start, np.where(k == n, end, matrix.locate(classes, before[:-1] + k, start, end))) for k in places
    ]
    return n, places, np.stack([start, *found, end])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of at most ``BATCH_BYTES`` of text, or a single longer text."""
    _, bounds = text_bytes(batch.column("text"))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BATCH_BYTES, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _arranged(form: str, prefix: bytes, middle: bytes, suffix: bytes) -> bytes:
    p, s, m = (mark.encode() for mark in MARKS)
    if form == "psm":
        return p + prefix + s + suffix + m + middle
    return s + suffix + p + prefix + m + middle


def _draw(key: Column, n: int) -> Column:
    """The ``n``-th group of eight hex digits of a checksum, as a number."""
    return F.conv(F.substring(key, 8 * n + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, unit: str = "char", rate: int = 90, spm_rate: int = 20, seed: int = 1
) -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_units, middle_units and output.

    ``rate`` per cent of the texts are rearranged, ``spm_rate`` per cent of
    these with the suffix first. A text that holds one of the marks stays
    plain, so that ``restored`` is exact.

    Odd rows: a NULL text is empty, and empty texts are plain. All documents
    without an id draw the same numbers, and so do repeated rows; each row gives
    one output. A long text is handled whole, in memory of a few times its
    size. Other columns are left out.
    """
    if unit not in UNITS:
        raise ValueError(f"unit is one of {', '.join(UNITS)}")
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | text.contains(mark)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    plain = (text == "") | marked | (_draw(key, 2) % 100 >= rate)
    form = F.when(plain, "plain").when(_draw(key, 3) % 100 < spm_rate, "spm").otherwise("psm")
    rows = docs.select("doc_id", text.alias("text"), form.alias("form"), _draw(key, 0).alias("a"), _draw(key, 1).alias("b"))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole)):
            column, forms = batch.column("text"), batch.column("form").to_pylist()
            draws = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            n, (first, second), cuts = cut_points(column, draws, unit)
            raw = memoryview(text_bytes(column)[0])
            texts = [
                bytes(raw[a:d]) if form == "plain" else _arranged(form, bytes(raw[a:b]), bytes(raw[b:c]), bytes(raw[c:d]))
                for form, (a, b, c, d) in zip(forms, cuts.T.tolist(), strict=True)
            ]
            kept = np.array([form == "plain" for form in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n, pa.int64()),
                    batch.column("form"),
                    pa.array(first, pa.int64(), mask=kept),
                    pa.array(second - first, pa.int64(), mask=kept),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n", "form", "prefix_units", "middle_units", "output"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        arrange, f"doc_id {kind}, n long, form string, prefix_units long, middle_units long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, rebuilt from its output and form."""
    p, s, m = MARKS
    part = lambda start, end: F.split_part(F.split_part(output, F.lit(start), F.lit(2)), F.lit(end), F.lit(1))
    middle = F.split_part(output, F.lit(m), F.lit(2))
    return (
        F.when(form == "psm", F.concat(part(p, s), middle, part(s, m)))
        .when(form == "spm", F.concat(part(p, m), middle, part(s, p)))
        .otherwise(output)
    )
