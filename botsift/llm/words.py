"""Words and word shingles as arrays of 64-bit hashes, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xBF58476D1CE4E5B9)


def word_list(text: str | None) -> list[bytes]:
    """White-space separated words as UTF-8, with A-Z lower-cased and other letters kept."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, so that arithmetic on hashes stays spread out."""
    values = (values ^ (values >> np.uint64(30))) * _FINAL
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, in order; shorter texts make one, empty ones none."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    size = min(size, len(words))
    runs = len(words) - size + 1
    out = np.zeros(runs, np.uint64)
    for k in range(size):
        out = scramble(out * _MIX + hashes[k : k + runs])
    # A text shorter than a shingle must not equal a run of another length.
    return out ^ np.uint64(size)
