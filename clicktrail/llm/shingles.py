"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

Words are runs of bytes other than space and the controls tab to carriage
return, with A-Z in lower case: the same rule as in ``columns``. Hashing works
on whole batches, in stretches that end between words, so its memory does not
grow with the length of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STRETCH = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    """A random code per byte; gap bytes have 0, capitals that of their small letter."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


_CODES = _byte_codes()
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    size = max(STRETCH, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        inverse = pow(_BASE, -1, 1 << 64)
        both = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        if size > STRETCH:
            return both[0], both[1]
        _POWERS[size] = (both[0], both[1])
    return _POWERS[size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the bounds of its rows; NULL is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and each row's first word among them (one more at the end)."""
    starts, hashes = [], []
    at, n = 0, len(data)
    row_starts = np.unique(bounds[bounds < n])
    while at < n:
        end = min(at + STRETCH, n)
        if end < n:
            gaps = np.flatnonzero(_CODES[data[at:end]] == 0)
            while not len(gaps) and end < n:  # a single word fills the stretch
                end = min(end + STRETCH, n)
                gaps = np.flatnonzero(_CODES[data[at:end]] == 0)
            end = at + int(gaps[-1]) + 1 if len(gaps) and end < n else end
        codes = _CODES[data[at:end]]
        inside = codes != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = row_starts[np.searchsorted(row_starts, at) : np.searchsorted(row_starts, end)] - at
        first[cuts] = inside[cuts]
        begin = np.flatnonzero(first)
        if len(begin):
            power, inverse = _powers(end - at)
            sums = np.add.reduceat(codes * power[: end - at], begin)
            hashes.append(mixed(sums * inverse[begin]))
            starts.append(begin + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def spans(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` neighbouring words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= _STEP
        total += words[k : n + k]
    return mixed(total)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each row's distinct shingles, sorted; a row with fewer words has them all as one shingle."""
    words, first = word_hashes(*text_bytes(column))
    every = spans(words, size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(every[a : b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield spans(words[a:b], b - a) ^ np.uint64(b - a) if b > a else words[:0]
