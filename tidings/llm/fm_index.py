"""An FM-index over word numbers, searched and located in whole numpy arrays.

The text is a row of runs, each ended by the separator 0. Separators count as different
symbols, ordered by place, so no match and no walk ever leaves its run.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order, by prefix doubling; ``text`` ends with a separator."""
    n = len(text)
    ends = text == 0
    n_ends = np.count_nonzero(ends)
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + n_ends)
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (max(n, rank.max()) + 2) + np.where(ends, 0, after)
        order = np.argsort(key)
        new = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Counts of a symbol before any place, from one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            bits = (symbols >> shift) & 1
            ones = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(bits, out=ones[1:])
            self.levels.append((shift, ones, len(symbols) - ones[-1]))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def count(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before the place ``before``."""
        start = np.zeros_like(before)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            start, before = (np.where(one, zeros + ones[x], x - ones[x]) for x in (start, before))
        return before - start

    def at(self, place: np.ndarray) -> np.ndarray:
        """The symbol at each place."""
        symbol = np.zeros_like(place)
        for shift, ones, zeros in self.levels:
            one = ones[place + 1] > ones[place]
            symbol |= one.astype(symbol.dtype) << shift
            place = np.where(one, zeros + ones[place], place - ones[place])
        return symbol


class FMIndex:
    """Finds every occurrence of word sequences in ``text``."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        self.size = len(text)
        self.before = WaveletMatrix(text[order - 1])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # Run starts are sampled too: what stands before them is a separator.
        sampled = (order % SAMPLE_EVERY == 0) | (text[order - 1] == 0)
        self.n_sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.samples = order[sampled]

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.before.count(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, start in the text) of every occurrence; one row of word numbers for each phrase."""
        which = np.flatnonzero((phrases < len(self.first) - 1).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for word in reversed(range(phrases.shape[1])):
            symbol = phrases[which, word]
            low, high = self._back(symbol, low), self._back(symbol, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        times = high - low
        row = np.repeat(high - np.cumsum(times), times) + np.arange(times.sum())
        return np.repeat(which, times), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Text places of suffix rows: walk back to the next sampled one."""
        place = np.zeros(len(row), np.int64)
        left, walked = np.arange(len(row)), 0
        while len(left):
            here = self.n_sampled[row]
            known = self.n_sampled[row + 1] > here
            place[left[known]] = self.samples[here[known]] + walked
            left, row = left[~known], row[~known]
            row = self._back(self.before.at(row), row)
            walked += 1
        return place
