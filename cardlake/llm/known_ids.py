"""Remember the ids of words in arrays, so that each different word is encoded once.

A word takes about 40 bytes here, several times less than as an entry of a Python dictionary,
and all words of a block are looked up together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

HASHED_CHARS = 256
WEIGHTS = np.random.default_rng(12).integers(0, 2**63, HASHED_CHARS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
KNOWN_WORDS = 1_500_000


def word_keys(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Weighted sums of the code points of words that cover ``codes``; equal words have equal sums.

    Words of more than HASHED_CHARS characters count as different: their keys are 0, 1, 2 and so on.
    """
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    sums = np.add.reduceat(WEIGHTS[np.minimum(place, HASHED_CHARS - 1)] * (codes + np.uint64(1)), starts)
    return np.where(sizes > HASHED_CHARS, np.arange(len(starts), dtype=np.uint64), sums)


class KnownIds:
    """Ids by word key.  When there are too many, all are forgotten."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        # The greatest key ends the sorted ones, so that every search finds a place.
        self.keys = np.array([2**64 - 1], dtype=np.uint64)
        self.first = np.zeros(1, dtype=np.int64)
        self.sizes = np.zeros(1, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.int32)

    def look_up(self, keys: np.ndarray, lasting: np.ndarray,
                encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and for each of the different ``keys`` the place of its first id and their number.

        ``encode`` gets the places of new keys and returns their ids, one after another, and the
        number of each.  Only keys that are ``lasting`` are remembered.
        """
        if len(self.keys) > KNOWN_WORDS or len(self.ids) > 8 * KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        first, sizes = self.first[at], self.sizes[at]
        new = np.flatnonzero(self.keys[at] != keys)
        if not len(new):
            return self.ids, first, sizes
        new_ids, sizes[new] = encode(new)
        first[new] = len(self.ids) + np.cumsum(sizes[new]) - sizes[new]
        ids = np.concatenate([self.ids, new_ids.astype(np.int32)])
        kept = new[lasting[new]]
        if len(kept):
            kept = kept[np.argsort(keys[kept])]
            self.keys = np.insert(self.keys, at[kept], keys[kept])
            self.first = np.insert(self.first, at[kept], first[kept])
            self.sizes = np.insert(self.sizes, at[kept], sizes[kept])
            self.ids = ids
        return ids, first, sizes


def ids_of_words(kind: np.ndarray, ids: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a sequence of words, given the kind of each, and how many each word has."""
    lengths = sizes[kind].astype(np.int64)
    before = np.cumsum(lengths) - lengths
    return ids[np.repeat(first[kind] - before, lengths) + np.arange(lengths.sum())], lengths
