"""An FM-index over sequences of whole numbers, searched for many patterns at a time."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """How often a symbol occurs before a position, from one compressed bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.bits, self.before, self.zeros = [], [], []
        self.levels = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        order = symbols
        for level in self.levels:
            ones = (order >> level & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view("<u8")
            self.bits.append(packed)
            self.before.append(np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64))))
            self.zeros.append(len(ones) - int(ones.sum()))
            order = np.concatenate((order[~ones], order[ones]))
        # equal symbols are together now; where each one's begin
        self.first = np.zeros(largest + 2, np.int64)
        heads = np.flatnonzero(np.concatenate(([True], order[1:] != order[:-1]))) if len(order) else np.zeros(0, np.int64)
        self.first[order[heads]] = heads

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each symbol, how often it occurs before its end."""
        at = ends
        for level, bits, before, zeros in zip(self.levels, self.bits, self.before, self.zeros, strict=True):
            word = at >> 6
            ones = before[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at - self.first[symbols]


class Index:
    """FM-index of ``text``, in which 0 separates sequences; finds patterns of up to ``longest`` symbols.

    Suffixes are sorted by as many symbols as the longest pattern has, which is all
    that a search of that length depends on.
    """

    def __init__(self, text: np.ndarray, longest: int):
        rank, sorted_by = text.astype(np.int64), 1
        while sorted_by < longest:
            following = np.concatenate((rank[sorted_by:], np.zeros(min(sorted_by, len(rank)), np.int64)))
            rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + following, return_inverse=True)[1]
            sorted_by *= 2
        #: Position in the text of each suffix, in order.
        self.suffixes = np.argsort(rank, kind="stable")
        largest = int(text.max(initial=0))
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        self.preceding = WaveletMatrix(text[self.suffixes - 1], largest)

    def search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search for ``text[s : s + length]`` for each start, all of which the index has.

        Returns which of them occur more than once, the first suffix that begins with each, and the
        one after the last. A search ends as soon as a single suffix is left.
        """
        at, low, high = np.arange(len(starts)), np.zeros(len(starts), np.int64), np.full(len(starts), len(self.suffixes))
        for i in range(length - 1, -1, -1):
            symbols = text[starts[at] + i]
            low = self.smaller[symbols] + self.preceding.rank(symbols, low)
            high = self.smaller[symbols] + self.preceding.rank(symbols, high)
            several = high - low > 1
            at, low, high = at[several], low[several], high[several]
        return at, low, high
