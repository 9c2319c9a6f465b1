"""Probabilities of words under a subword vocabulary, summed over all segmentations."""

from __future__ import annotations

import numpy as np

from clickflow.llm.token_counts import SPACE

LONGEST = 16
FACTOR = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = -18.0
NEVER = -1e9


def _step(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ codes) * FACTOR
    return mixed ^ (mixed >> np.uint64(31))


class Lattice:
    """Segments words (a space mark in front) into vocabulary pieces.

    ``logs`` holds natural log probabilities of the pieces. A character that no
    piece covers stands for itself at UNKNOWN, so every word has a segmentation.
    Words are handled in blocks of equal length, one array operation a step."""

    def __init__(self, pieces: list[str], logs: np.ndarray):
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids, self.logs = hashes[order], order, logs
        self.longest = min(LONGEST, max(map(len, pieces), default=1))
        self.sorted_logs = logs[order]

    @staticmethod
    def _hash(piece: str) -> int:
        total = 0
        for character in piece:
            total = (total ^ ord(character)) * int(FACTOR) & (1 << 64) - 1
            total ^= total >> 31
        return total

    def _blocks(self, words: list[str]):
        """Positions of words of one length, and their characters as numbers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else []:
            width = int(lengths[part[0]]) + 1
            size = max(1, 2_000_000 // (width * min(width, self.longest)))
            for at in range(0, len(part), size):
                chosen = part[at:at + size]
                text = "".join(SPACE + words[i] for i in chosen.tolist())
                codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
                yield chosen, codes.reshape(-1, width).astype(np.uint64)

    def _edges(self, codes: np.ndarray):
        """For each start and length: place in the vocabulary and log probability."""
        n, width = codes.shape
        for start in range(width):
            hashes = np.zeros(n, np.uint64)
            for end in range(start + 1, min(width, start + self.longest) + 1):
                hashes = _step(hashes, codes[:, end - 1])
                at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
                found = self.keys[at] == hashes
                if end == start + 1 or found.any():
                    yield start, end, at, np.where(found, self.sorted_logs[at], UNKNOWN if end == start + 1 else NEVER)

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """The natural log of each word's probability: a forward recursion over places."""
        result = np.zeros(len(words))
        for chosen, codes in self._blocks(words):
            forward = np.full((codes.shape[1] + 1, len(codes)), NEVER)
            forward[0] = 0
            for start, end, _, log in self._edges(codes):
                np.logaddexp(forward[end], forward[start] + log, out=forward[end])
            result[chosen] = forward[-1]
        return result

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``counts`` copies of the words, on average
        over all segmentations by their probability."""
        total = np.zeros(len(self.keys))
        for chosen, codes in self._blocks(words):
            edges = list(self._edges(codes))
            forward = np.full((codes.shape[1] + 1, len(codes)), NEVER)
            backward = forward.copy()
            forward[0] = backward[-1] = 0
            for start, end, _, log in edges:
                np.logaddexp(forward[end], forward[start] + log, out=forward[end])
            for start, end, _, log in reversed(edges):
                np.logaddexp(backward[start], backward[end] + log, out=backward[start])
            for start, end, at, log in edges:
                share = np.exp(forward[start] + log + backward[end] - forward[-1])
                known = self.sorted_logs[at] == log
                total += np.bincount(at, share * counts[chosen] * known, len(total))
        result = np.zeros(len(total))
        result[self.ids] = total
        return result
