"""An FM-index over sequences of word codes: counts and locates phrases by backward search."""

from __future__ import annotations

import numpy as np


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n = len(codes)
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        key = rank * (n + 1)
        key[: n - width] += rank[width:] + 1
        order = np.argsort(key)
        steps = np.empty(n, dtype=np.int64)
        steps[0] = 0
        np.cumsum(np.diff(key[order]) != 0, out=steps[1:])
        rank[order] = steps
        if steps[-1] == n - 1 or width >= n:
            return order
        width *= 2


class FMIndex:
    """Index of several runs of words; no phrase matches across two runs.

    ``codes`` are the words of all runs, from 1 to ``alphabet``; ``run_starts`` the position of
    each run's first word.  The last column of the sorted rotations is held as
    a wavelet matrix, whose ranks drive the search, and one suffix position in
    ``sample`` is kept to locate what was found.
    """

    def __init__(self, codes: np.ndarray, run_starts: np.ndarray, alphabet: int, sample: int = 8):
        runs = len(run_starts)
        n = len(codes) + runs
        place = np.arange(len(codes)) + np.searchsorted(run_starts, np.arange(len(codes)), side="right")
        text = np.zeros(n, dtype=np.int64)
        text[place] = codes
        # Every run opens with a break of its own, so comparisons of suffixes end there.
        distinct = text + runs
        breaks = np.flatnonzero(text == 0)
        distinct[breaks] = np.arange(runs)
        self.order = suffix_array(distinct)
        self.word_at = np.full(n, -1, dtype=np.int64)
        self.word_at[place] = np.arange(len(codes))
        last = text[self.order - 1]
        self.bits = max(1, alphabet.bit_length())
        self.ones, self.zeros = [], []
        level = last
        for bit in range(self.bits - 1, -1, -1):
            up = (level >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(up)]).astype(np.int32))
            self.zeros.append(int(n - self.ones[-1][-1]))
            level = np.concatenate([level[up == 0], level[up == 1]])
        counts = np.bincount(text, minlength=alphabet + 1)
        self.first_row = np.concatenate([[0], np.cumsum(counts)])
        # A row is sampled when its position is a multiple of the step or opens a run.
        sampled = (self.order % sample == 0) | (last == 0)
        self.sampled_before = np.concatenate([[0], np.cumsum(sampled)])
        self.samples = self.order[sampled]
        self.order = None

    def _rank(self, code: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How many of the last column's first ``row`` words are ``code``."""
        base = np.zeros_like(row)
        for level in range(self.bits):
            ones, zeros = self.ones[level], self.zeros[level]
            up = ((code >> (self.bits - 1 - level)) & 1).astype(bool)
            row = np.where(up, zeros + ones[row], row - ones[row])
            base = np.where(up, zeros + ones[base], base - ones[base])
        return row - base

    def _word(self, row: np.ndarray) -> np.ndarray:
        """The last column's word in each row."""
        code = np.zeros_like(row)
        for level in range(self.bits):
            ones, zeros = self.ones[level], self.zeros[level]
            up = ones[row + 1] - ones[row]
            code = code * 2 + up
            row = np.where(up == 1, zeros + ones[row], row - ones[row])
        return code

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``low`` to ``high`` that start with each phrase; ``phrases`` has one per line."""
        last = phrases[:, -1]
        low, high = self.first_row[last], self.first_row[last + 1]
        for k in range(phrases.shape[1] - 2, -1, -1):
            code = phrases[:, k]
            live = low < high
            low, high = low.copy(), high.copy()
            low[live] = self.first_row[code[live]] + self._rank(code[live], low[live])
            high[live] = self.first_row[code[live]] + self._rank(code[live], high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Index in ``codes`` of the word that each row starts with."""
        position = np.empty(len(rows), dtype=np.int64)
        open_, row, steps = np.arange(len(rows)), rows.copy(), 0
        while len(open_):
            known = self.sampled_before[row + 1] > self.sampled_before[row]
            position[open_[known]] = self.samples[self.sampled_before[row[known]]] + steps
            open_, row = open_[~known], row[~known]
            code = self._word(row)
            row = self.first_row[code] + self._rank(code, row)
            steps += 1
        return self.word_at[position]
