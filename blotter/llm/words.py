"""Word hashes of a text, and hashes of word windows made from them."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def doubled(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of windows twice as long, from those of all windows of ``length`` words."""
    return mix(hashes[:-length], hashes[length:])


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    x = (left ^ (left >> np.uint64(29))) * _STEP + right
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` words, by doubling; empty for shorter texts."""
    if len(hashes) < length:
        return hashes[:0]
    if length == 1:
        return hashes
    half = window_hashes(hashes, length // 2)
    pair = mix(half[: len(half) - length // 2], half[length // 2 :])
    return pair if length % 2 == 0 else mix(pair[:-1], hashes[length - 1 :])
