"""Words and word shingles of whole texts, as 64-bit hashes in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5

# Odd multipliers, one per position of a word within its shingle.
_POSITIONS = np.random.default_rng(20231).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words(text: str | None) -> list[bytes]:
    """Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.

    Only A-Z are lower-cased. ``bytes`` methods follow exactly these ASCII rules.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all ``width``-word shingles of a text.

    A text with fewer words is one shingle as a whole; a text without words has none.
    """
    tokens = words(text)
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    width = min(width, len(tokens))
    count = len(tokens) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += hashes[i : i + count] * _POSITIONS[i]
    return np.unique(mix64(total))
