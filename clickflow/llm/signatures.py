"""Shingle sets of texts and their one-permutation MinHash signatures."""

from __future__ import annotations

import numpy as np

from clickflow.llm.words import Memo, lower_words, signed_hash

SHINGLE_WORDS = 5


def _mix(x: np.ndarray, multiplier: int) -> np.ndarray:
    """Scatter 64-bit values, wrapping around."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(multiplier)
    return x ^ (x >> np.uint64(29))


class Shingles:
    """The set of a text's runs of SHINGLE_WORDS lower-case words, as sorted 64-bit hashes.

    A text of fewer words is one shingle as a whole; one without words has none."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words = words
        self.hashes = Memo(signed_hash)
        self.factors = np.random.default_rng(5).integers(1 << 62, size=words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, text: str | None) -> np.ndarray:
        words = lower_words(text)
        hashes = np.fromiter(map(self.hashes.__getitem__, words), np.int64, len(words)).astype(np.uint64)
        if not words:
            return hashes
        width = min(self.words, len(words))
        n = len(words) - width + 1
        total = np.full(n, width, np.uint64)
        for i in range(width):
            total = (total ^ (total >> np.uint64(31))) * self.factors[i] + hashes[i:i + n]
        return np.unique(_mix(total, 0x9E3779B97F4A7C15))


class Signer:
    """One-permutation MinHash with optimal densification.

    One hash of every shingle fills ``bands * rows`` bins with their minimum. An
    empty bin copies the first filled bin in an order of its own, the same for all
    texts, so even a text of one shingle gets a whole signature."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows, self.bins = bands, rows, bands * rows
        order = np.random.default_rng(7).permuted(np.tile(np.arange(self.bins, dtype=np.int16), (self.bins, 1)), axis=1)
        self.order = np.ascontiguousarray(order)

    def _bins(self, shingles: np.ndarray) -> np.ndarray:
        """The value in every bin; ``shingles`` are sorted, so are their bins."""
        place = (((shingles >> np.uint64(32)) * np.uint64(self.bins)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        filled = place[first]
        values = np.zeros(self.bins, np.uint64)
        values[filled] = shingles[first]
        if len(filled) < self.bins:
            free = np.ones(self.bins, bool)
            free[filled] = False
            choice = self.order[free][:, filled].argmin(axis=1)
            values[free] = shingles[first[choice]]
        return values

    def __call__(self, sets: list[np.ndarray]) -> np.ndarray:
        """For each set that isn't empty, a hash for each band of its signature.
        Similar sets share some of them."""
        values = np.array([self._bins(s) for s in sets], np.uint64).reshape(-1, self.bands, self.rows)
        total = np.tile(np.arange(1, self.bands + 1, dtype=np.uint64), (len(values), 1))
        for i in range(self.rows):
            total = _mix(total ^ values[:, :, i], 0xBF58476D1CE4E5B9) + np.uint64(i)
        return total.view(np.int64)
