"""A compressed full-text index over sequences of words, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def _sorted_suffixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ordered by their next ``depth`` symbols or more, and the rank of every position."""
    rank, width = symbols.astype(np.int64), 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-width] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        width *= 2
        if width >= depth or rank[order[-1]] == len(rank) - 1:
            return order, rank


class WaveletMatrix:
    """Symbols as one packed bit vector per bit of the alphabet, with running counts of ones."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        for shift in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            padded = np.zeros((self.size // 64 + 1) * 64, bool)
            padded[:self.size] = bits
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, ones, self.size - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the given position."""
        start = np.zeros(len(symbols), np.int64)
        for depth, (packed, ones, zeros) in enumerate(self.levels):
            bit = (symbols >> (len(self.levels) - 1 - depth) & 1).astype(bool)
            start, before = (np.where(bit, zeros + one, at - one) for at in (start, before) for one in [
                ones[at >> 6] + np.bitwise_count(packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))])
        return before - start


class FMIndex:
    """Index the passages of a shard. Symbol 0 ends each passage and no pattern may hold it.

    ``window`` is the longest match of interest. Places that agree in so many
    symbols form a class, and a longer match is widened to its class.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray, window: int):
        order, rank = _sorted_suffixes(symbols, window + 1)
        self.tree = WaveletMatrix(symbols[order - 1])
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.window = window
        # Neighbours differ within the window where their first symbols or what follows them does.
        different = self._differs(symbols, order, window)
        self.class_first = np.flatnonzero(different)
        self.class_of = np.cumsum(different) - 1
        self.class_last = np.append(self.class_first[1:], len(order))
        self.smallest = np.minimum.reduceat(owners[order], self.class_first)

    @staticmethod
    def _differs(symbols: np.ndarray, order: np.ndarray, window: int) -> np.ndarray:
        padded = np.append(symbols, np.zeros(window, symbols.dtype))
        different = np.ones(len(order), bool)
        same = np.arange(1, len(order))
        for k in range(window):
            same = same[padded[order[same] + k] == padded[order[same - 1] + k]]
        different[same] = False
        return different

    def smallest_owners(self, patterns: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The smallest owner of each window of the patterns; the largest integer where it isn't indexed.

        Patterns lie in a row, from ``first[k]`` to ``first[k + 1]``. All are searched
        backwards side by side. After a mismatch a match starts anew with the
        words before it, which is enough for windows of full length when every
        pattern is itself indexed.
        """
        none = np.iinfo(np.int64).max
        found = np.full(len(patterns), none)
        longest_first = np.argsort(first[:-1] - first[1:], kind="stable")
        begins, ends = first[:-1][longest_first], first[1:][longest_first]
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.tree.size)
        length = np.zeros(len(ends), np.int64)
        for step in range(1, int((ends - begins).max(initial=0)) + 1):
            n = int(np.searchsorted(begins - ends, -step, side="right"))
            at = ends[:n] - step
            symbol = patterns[at]
            start = self.before[symbol]
            low, high = start + self.tree.rank(symbol, low[:n]), start + self.tree.rank(symbol, high[:n])
            lost = low >= high
            length = np.where(lost, 0, length[:n] + 1)
            low, high = np.where(lost, 0, low), np.where(lost, self.tree.size, high)
            full = np.flatnonzero(length >= self.window)
            kind = self.class_of[low[full]]
            found[at[full]] = self.smallest[kind]
            low[full], high[full], length[full] = self.class_first[kind], self.class_last[kind], self.window
        return found
