"""Hash words and word shingles of whole texts."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` words; fewer words are one run, none is none."""
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter(map(digest, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    runs = len(words) - size + 1
    joined = np.full(runs, size, dtype=np.uint64)
    for k in range(size):
        joined = mixed(joined * MULTIPLIER + hashes[k:k + runs])
    return joined


def hash_family(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of ``n`` universal hash functions; always the same ones."""
    random = np.random.default_rng(20)
    return (random.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1),
            random.integers(0, 2**63, n, dtype=np.uint64))
