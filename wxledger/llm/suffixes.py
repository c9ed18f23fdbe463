"""Suffix ranks, common extensions and wavelet trees over arrays of integers.

Every function answers many queries at once, so that numpy does the work.
"""

from __future__ import annotations

import numpy as np


def factor_ranks(symbols: np.ndarray, cyclic: bool = False) -> list[np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... symbols that start at each position.

    Equal stretches have equal ranks, and ranks follow the stretches' order.  The last
    array has no equal ranks: it orders the suffixes.  Of a ``cyclic`` sequence the
    stretches run on from its start; its rotations must differ.
    """
    n = len(symbols)
    ranks = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    levels, length = [ranks.astype(np.int32)], 1
    while n and ranks.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[: max(0, n - length)] = ranks[length:] + 1
        if cyclic:
            after = np.roll(ranks, -length) + 1
        ranks = np.unique(ranks * (n + 1) + after, return_inverse=True)[1].astype(np.int64)
        levels.append(ranks.astype(np.int32))
        length *= 2
    return levels


class Extensions:
    """How far the text at two positions agrees, ahead of them and behind them."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = [np.append(ranks, np.int32(-1)) for ranks in levels]

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Symbols from ``i`` on that equal those from ``j`` on; ``i`` and ``j`` differ."""
        begin = i
        for level in reversed(range(len(self.levels))):
            step = (self.levels[level][i] == self.levels[level][j]).astype(np.int64) << level
            i, j = i + step, j + step
        return i - begin

    def behind(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Symbols before ``i`` that equal those before ``j``; ``i`` is less than ``j``."""
        end = i
        for level in reversed(range(len(self.levels))):
            size, ranks = 1 << level, self.levels[level]
            same = (i >= size) & (ranks[np.maximum(i - size, 0)] == ranks[np.maximum(j - size, 0)])
            step = same.astype(np.int64) << level
            i, j = i - step, j - step
        return end - i


class WaveletTree:
    """Counts and successors among the values in ranges of an array."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for bit in reversed(range(self.bits)):
            high = values >> bit & 1 == 1
            self.ones.append(np.concatenate([[0], np.cumsum(high, dtype=np.int32)]).astype(np.int32))
            values = np.concatenate([values[~high], values[high]])
            self.zeros.append(len(values) - int(self.ones[-1][-1]))

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before ``end``."""
        begin = np.zeros_like(end)
        for bit, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            high = value >> bit & 1 == 1
            begin = np.where(high, zeros + ones[begin], begin - ones[begin])
            end = np.where(high, zeros + ones[end], end - ones[end])
        return end - begin

    def below(self, begin: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each range are below ``limit``."""
        found = np.where(limit >> self.bits > 0, end - begin, 0)
        for bit, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            high = limit >> bit & 1 == 1
            first, last = ones[begin], ones[end]
            found = found + np.where(high & (limit >> self.bits == 0), end - begin - (last - first), 0)
            begin = np.where(high, zeros + first, begin - first)
            end = np.where(high, zeros + last, end - last)
        return found

    def successor(self, begin: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value in each range that is ``least`` or more; -1 where there is none."""
        place = self.below(begin, end, least)
        missing = place >= end - begin
        place, value = np.where(missing, 0, place), np.zeros_like(place)
        for bit, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            first, last = ones[begin], ones[end]
            low = end - begin - (last - first)
            high = place >= low
            place = np.where(high, place - low, place)
            value = np.where(high, value | 1 << bit, value)
            begin = np.where(high, zeros + first, begin - first)
            end = np.where(high, zeros + last, end - last)
        return np.where(missing, -1, value)
