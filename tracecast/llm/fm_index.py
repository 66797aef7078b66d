"""A full-text index over a sequence of symbols that answers many phrase searches at once.

The text is held as its Burrows-Wheeler transform in a wavelet matrix.  Backward
search narrows each phrase's range of suffixes one symbol at a time, from its last
symbol to its first, and every step is done for all phrases together.  Positions are
kept for some suffixes only; the others are found by walking back to one of them.
"""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order, by prefix doubling.

    Symbol 0 separates independent pieces: each separator sorts by its position, so
    no comparison runs past the end of a piece.
    """
    n = len(text)
    gaps = text == 0
    rank = text.astype(np.int64) + np.count_nonzero(gaps)
    rank[gaps] = np.arange(np.count_nonzero(gaps))
    _, rank = np.unique(rank, return_inverse=True)
    step = 1
    while True:
        key = rank * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])]) if n else order
        if not n or new[-1] == n - 1:
            return order
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        step *= 2
        if step >= n:
            return order


class WaveletMatrix:
    """Symbols below ``2 ** levels`` with rank queries on any of them."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = max(1, int(n_symbols - 1).bit_length())
        self.zeros, self.ones_before = [], []
        for bit in range(self.levels - 1, -1, -1):
            one = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(one, out=before[1:])
            self.ones_before.append(before)
            self.zeros.append(len(symbols) - int(before[-1]))
            symbols = np.concatenate([symbols[one == 0], symbols[one == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position ``at``."""
        lo, hi = np.zeros_like(at), at
        for k, (before, zeros) in enumerate(zip(self.ones_before, self.zeros)):
            one = (symbol >> (self.levels - 1 - k)) & 1 == 1
            ones_lo, ones_hi = before[lo], before[hi]
            lo = np.where(one, zeros + ones_lo, lo - ones_lo)
            hi = np.where(one, zeros + ones_hi, hi - ones_hi)
        return hi - lo

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position and how often it occurs before."""
        symbol, lo, hi = np.zeros_like(at), np.zeros_like(at), at
        for before, zeros in zip(self.ones_before, self.zeros):
            one = before[hi + 1] > before[hi]
            ones_lo, ones_hi = before[lo], before[hi]
            lo = np.where(one, zeros + ones_lo, lo - ones_lo)
            hi = np.where(one, zeros + ones_hi, hi - ones_hi)
            symbol = symbol * 2 + one
        return symbol, hi - lo


class FmIndex:
    """Index of ``text``, whose symbols are below ``n_symbols`` and whose last one is the separator 0.

    Phrases never hold the separator.
    """

    def __init__(self, text: np.ndarray, n_symbols: int):
        order = suffix_array(text)
        self.n = len(text)
        self.tree = WaveletMatrix(text[order - 1], n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        after_gap = np.concatenate([[True], text[:-1] == 0]) if self.n else np.zeros(0, dtype=bool)
        self.sampled = (order % SAMPLE_STEP == 0) | after_gap[order]
        self.sample_number = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each row of ``phrases``; all rows have one length."""
        lo = np.zeros(len(phrases), dtype=np.int64)
        hi = np.full(len(phrases), self.n)
        for symbol in phrases.T[::-1]:
            first = self.smaller[symbol]
            lo, hi = first + self.tree.rank(symbol, lo), first + self.tree.rank(symbol, hi)
        return lo, np.maximum(lo, hi)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes with the given numbers."""
        rows, walked, out = rows.copy(), np.zeros_like(rows), np.zeros_like(rows)
        open_ = np.arange(len(rows))
        while len(open_):
            known = self.sampled[rows[open_]]
            done = open_[known]
            out[done] = self.samples[self.sample_number[rows[done]]] + walked[done]
            open_ = open_[~known]
            symbol, before = self.tree.symbol_and_rank(rows[open_])
            rows[open_] = self.smaller[symbol] + before
            walked[open_] += 1
        return out
