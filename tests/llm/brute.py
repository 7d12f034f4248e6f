"""Plain Python versions of what the text operators compute, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(CAPITALS))


def shingle_set(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = words_of(text)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def near_duplicate_groups(docs: list[tuple[int, str | None]], percent: int) -> dict[int, tuple[int, int]]:
    """Per id: the size of the shingle set and the smallest id that links lead to."""
    sets = {i: shingle_set(text) for i, text in docs}
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if not small or small * 100 < large * percent:
                continue
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def line_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words in repeated windows of eight."""
    text = text or ""
    words = WORD.findall(text)
    seen: set[str] = set()
    copies = 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(covered)


def without_repeats(docs: list[tuple[int, str | None]], length: int = 100) -> dict[int, tuple[int, int, int, str]]:
    """Per id: bytes, removed bytes, removed runs and the checksum of what stays."""
    seen: set[bytes] = set()
    found = {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            window = raw[at : at + length]
            if window in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(window)
        runs = len(re.findall(rb"\x01+", bytes(gone)))
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        found[i] = (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return found


def bigram_scores(docs: list[tuple[int, str | None, bool]], prior: float) -> dict[int, tuple[int, int, int, float, float]]:
    """Per id: tokens, known tokens, training tokens, unigram and backoff score. The flag marks held-out texts."""
    end = ("end",)
    tokens = {i: [*words_of(text), end] for i, text, _ in docs}
    single: Counter = Counter()
    pairs: Counter = Counter()
    for i, _, held_out in docs:
        if not held_out:
            single.update(tokens[i])
            pairs.update(zip([("start",), *tokens[i]], tokens[i], strict=False))
    n, v = sum(single.values()), len(single)
    found = {}
    for i, _, _ in docs:
        base = score = 0.0
        for u, w in zip([("start",), *tokens[i]], tokens[i], strict=False):
            root = (single[w] + 1) / (n + v + 1)
            left = single[end] if u == ("start",) else single[u]
            seen = pairs[u, w]
            base += math.log10(root)
            score += math.log10((seen + prior * root) / (left + prior))
        found[i] = (len(tokens[i]), sum(single[w] > 0 for w in tokens[i]), n, base, score)
    return found
