"""FM-index over a run of word symbols: suffix order, wavelet ranks, sampled positions.

Symbols are integers.  Zero ends a sequence: no phrase contains it, and every
zero counts as a symbol of its own, so all suffixes differ.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes; the last symbol must be zero.

    Prefix doubling that sorts only the positions still tied, so the number of
    passes follows the longest repeated sequence.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    new = np.r_[True, (ordered[1:] != ordered[:-1]) | (ordered[1:] == 0)]
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    slots, length = np.arange(n), 1
    while True:
        tied = ~(new & np.r_[new[1:], True])  # alone in its group: nothing left to sort
        slots = slots[tied]
        if not len(slots):
            return order
        at = order[slots]
        key = rank[at] * (n + 1) + rank[at + length]
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[slots] = at
        new = np.r_[True, key[1:] != key[:-1]]
        rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
        length *= 2


class WaveletRanks:
    """How often a symbol occurs before a row, by one bit level after another."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels: list[tuple[np.ndarray, int]] = []
        for bit in reversed(range(self.bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` before ``row``."""
        first = np.zeros_like(row)
        for bit, (before, zeros) in zip(reversed(range(self.bits)), self.levels):
            one = (symbol >> bit & 1).astype(bool)
            row = np.where(one, zeros + before[row], row - before[row])
            first = np.where(one, zeros + before[first], first - before[first])
        return row - first

    def read(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at ``row`` and its occurrences before it."""
        symbol, first = np.zeros_like(row), np.zeros_like(row)
        for before, zeros in self.levels:
            one = before[row + 1] > before[row]
            symbol = symbol * 2 + one
            row = np.where(one, zeros + before[row], row - before[row])
            first = np.where(one, zeros + before[first], first - before[first])
        return symbol, row - first


class PhraseIndex:
    """Finds every occurrence of many phrases at once."""

    def __init__(self, symbols: np.ndarray, sample: int = 16):
        """``sample``: every so many positions, the position itself is kept."""
        symbols = np.r_[symbols, 0].astype(np.int64)
        # a run of zeros separates as well as one, and no phrase reaches into it
        self.at = np.flatnonzero((symbols != 0) | np.r_[True, symbols[:-1] != 0])
        symbols = symbols[self.at]
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.ranks = WaveletRanks(before)
        self.smaller = np.r_[0, np.cumsum(np.bincount(symbols))]
        sampled = (order % sample == 0) | (before == 0)
        self.nth = np.r_[0, np.cumsum(sampled, dtype=np.int32)]
        self.positions = order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the phrases, by backward search.

        ``phrases`` has one phrase a row, aligned right and padded with zeros.
        """
        known = phrases.max(axis=1, initial=0) < len(self.smaller) - 1
        low, high = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
        low[known], high[known] = 0, self.smaller[-1]
        for column in reversed(range(phrases.shape[1])):
            on = np.flatnonzero((low < high) & (phrases[:, column] != 0))
            symbol = phrases[on, column]
            low[on] = self.smaller[symbol] + self.ranks.rank(symbol, low[on])
            high[on] = self.smaller[symbol] + self.ranks.rank(symbol, high[on])
        return low, high

    def locate(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of every occurrence."""
        low, high = self.search(phrases)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.arange(len(phrase)) + np.repeat(low - (np.cumsum(count) - count), count)
        position, walked = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        on = np.arange(len(row))
        while len(on):
            found = self.nth[row[on] + 1] > self.nth[row[on]]
            hit, on = on[found], on[~found]
            position[hit] = self.positions[self.nth[row[hit]]] + walked[hit]
            symbol, nth = self.ranks.read(row[on])  # one word back in the text
            row[on] = self.smaller[symbol] + nth
            walked[on] += 1
        return phrase, self.at[position]
