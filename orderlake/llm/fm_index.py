"""FM-index over a sequence of small whole numbers, with all searches vectorised."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    Zeros end a run: each counts as smaller than all other symbols and different
    from the other zeros, so comparisons never go on past the end of a run.
    """
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + ends.sum())
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - step)] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2 if n else 1) + np.where(rank < ends.sum(), 0, after)
        order = np.argsort(key)
        ordered = key[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class WaveletRanks:
    """How often a symbol occurs before a position, for arrays of both."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        self.begin = np.zeros(int(symbols.max(initial=0)) + 2, np.int64)
        rest = symbols
        for bit in reversed(range(int(symbols.max(initial=0)).bit_length())):
            ones = (rest >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            zeros = len(rest) - int(before[-1])
            self.levels.append((bit, before, zeros))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])
        values, at = np.unique(rest, return_index=True)
        self.begin[values] = at

    def __call__(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        for bit, before, zeros in self.levels:
            ones = before[position]
            position = np.where((symbol >> bit) & 1, zeros + ones, position - ones)
        return position - self.begin[symbol]


class FmIndex:
    """Finds where patterns occur in ``symbols``, whole numbers from 1 on with a 0 after each run."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        order = suffix_order(symbols)
        self.size = len(symbols)
        before = symbols[order - 1]
        self.before = before
        self.rank = WaveletRanks(before)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        run_start = np.concatenate([[True], symbols[:-1] == 0])
        self.sampled = (order % sample == 0) | run_start[order]
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range [low, high) of each row of ``patterns``, which are padded with 0 on the left."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size)
        for column in range(patterns.shape[1] - 1, -1, -1):
            live = np.flatnonzero((patterns[:, column] > 0) & (low < high))
            symbol = patterns[live, column]
            absent = symbol >= len(self.below) - 1
            high[live[absent]] = low[live[absent]]
            live, symbol = live[~absent], symbol[~absent]
            low[live] = self.below[symbol] + self.rank(symbol, low[live])
            high[live] = self.below[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern number, position) of every occurrence in the ranges of ``search``."""
        counts = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(low)), counts)
        row = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        position = np.zeros(len(row), np.int64)
        steps = np.zeros(len(row), np.int64)
        todo = np.arange(len(row))
        while len(todo):
            here = self.sampled[row[todo]]
            found = todo[here]
            position[found] = self.samples[self.sample_at[row[found]]] + steps[found]
            todo = todo[~here]
            symbol = self.before[row[todo]]
            row[todo] = self.below[symbol] + self.rank(symbol, row[todo])
            steps[todo] += 1
        return which, position
