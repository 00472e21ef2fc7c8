"""Hashed words and word shingles of whole texts."""

from __future__ import annotations

import numpy as np

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z lower-cased; of a
    shorter text the whole run; empty without words. Words are runs of
    characters other than space and ASCII tab to carriage return. Word hashes are
    Python's own: Spark starts all its workers with one hash seed."""
    found = (text or "").encode("utf-8", "replace").translate(_FOLD).split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64)
    width = min(words, len(hashes))
    n = len(hashes) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n])
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
