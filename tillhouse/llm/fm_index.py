"""A full-text index of word numbers: suffix array, Burrows-Wheeler transform and wavelet matrix.

All look-ups take arrays, so that thousands of phrases are searched at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, by doubling the compared prefix."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step, n = 1, len(symbols)
    while True:
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
        rank[order] = new
        step *= 2
        if not n or new[-1] == n - 1 or step >= n:
            return order


class FmIndex:
    """Index of a text cut into runs; phrases never cross from one run to the next.

    ``symbols`` are numbers from 0 to ``size`` - 1; ``starts`` marks each run's first.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, size: int) -> None:
        runs = np.flatnonzero(starts)
        ends = np.r_[runs[1:], len(symbols)] + np.arange(len(runs))
        text = np.zeros(len(symbols) + len(runs), np.int64)
        word = np.ones(len(text), bool)
        word[ends] = False
        # Each run ends with a symbol of its own, below all words, so that comparing suffixes stops there.
        text[ends] = np.arange(len(runs))
        text[word] = symbols + len(runs)
        order = suffix_array(text)
        self.place = np.cumsum(word) - 1
        coded = np.where(word, text - len(runs) + 1, 0)
        self.bwt = coded[order - 1]
        self.before = np.searchsorted(np.sort(coded), np.arange(size + 2))
        sampled = np.zeros(len(text), bool)
        sampled[::SAMPLE] = True
        sampled[ends] = True
        sampled[np.r_[0, ends[:-1] + 1]] = True
        self.known = sampled[order]
        self.positions = np.where(self.known, order, -1)
        self.levels = []
        column = self.bwt
        for bit in reversed(range(int(size).bit_length())):
            ones = (column >> bit & 1).astype(bool)
            count = np.zeros(len(column) + 1, np.int64)
            np.cumsum(ones, out=count[1:])
            zeros = len(column) - int(count[-1])
            self.levels.append((bit, count, zeros))
            column = np.r_[column[~ones], column[ones]]

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each row of the transform."""
        low = np.zeros_like(at)
        for bit, count, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            at = np.where(one, zeros + count[at], at - count[at])
            low = np.where(one, zeros + count[low], low - count[low])
        return at - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and start in the symbols of every occurrence; phrases are rows, filled up at the end."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.bwt))
        for back in range(1, int(lengths.max(initial=0)) + 1):
            going = lengths[alive] >= back
            own = alive[going]
            symbol = phrases[own, lengths[own] - back] + 1
            low[own] = self.before[symbol] + self.rank(symbol, low[own])
            high[own] = self.before[symbol] + self.rank(symbol, high[own])
            alive = np.r_[alive[~going], own[low[own] < high[own]]]
        counts = high[alive] - low[alive]
        phrase = np.repeat(alive, counts)
        rows = np.repeat(low[alive] - np.r_[0, np.cumsum(counts)[:-1]] if len(alive) else low[alive], counts) + np.arange(counts.sum())
        return phrase, self.place[self.locate(rows)]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows, by stepping back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.known[rows])
        while len(open_):
            symbol = self.bwt[rows[open_]]
            rows[open_] = self.before[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
            open_ = open_[~self.known[rows[open_]]]
        return self.positions[rows] + steps
