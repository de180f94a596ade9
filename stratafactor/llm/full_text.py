"""An FM-index over sequences of numbered words: finds phrases and where they stand.

The index is the Burrows-Wheeler transform of the text in a wavelet matrix, which counts any word in any
prefix of it.  A phrase is searched from its last word to its first; each step narrows a range of
suffixes with two counts.  Places of matches are found by walking back to the nearest suffix whose place
was noted.  All steps work on arrays of phrases or matches at once.
"""

from __future__ import annotations

import numpy as np

BREAK = 0
# Every so many words the place of a suffix is noted.
SAMPLE_STEP = 8


class WaveletMatrix:
    """Counts of each value in each prefix of a sequence of small non-negative integers."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            packed = np.zeros(len(values) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(values) // 8)] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])
        self.starts = self._descend(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block, rest = ends >> 6, (ends & 63).astype(np.uint64)
        inside = packed[block] & ((np.uint64(1) << rest) - np.uint64(1))
        return before[block] + np.bitwise_count(inside)

    def _descend(self, values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            ones = self._ones(packed, before, ends)
            ends = np.where(values >> bit & 1, zeros + ones, ends - ones)
        return ends

    def count(self, values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each of ``values`` occurs before the place beside it."""
        return self._descend(values, ends) - self.starts[values]

    def value_and_count(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at each place and how often it occurs before."""
        values = np.zeros(len(places), np.int64)
        for bit, packed, before, zeros in self.levels:
            one = (packed[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._ones(packed, before, places)
            places = np.where(one, zeros + ones, places - ones)
            values |= one.astype(np.int64) << bit
        return values, places - self.starts[values]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` in the order of the words from there to the next break, ties by place.

    Ranks are doubled in reach until they cover the longest stretch without a break.
    """
    n = len(text)
    breaks = np.flatnonzero(text == BREAK)
    left = np.append(breaks, n)[np.searchsorted(breaks, np.arange(n))] - np.arange(n)
    rank, reach = text.astype(np.int64), 1
    while reach <= left.max(initial=0):
        beyond = np.where(left >= reach, rank[np.minimum(np.arange(n) + reach, n - 1)] + 1, 0)
        _, rank = np.unique(rank * (beyond.max() + 1) + beyond, return_inverse=True)
        reach *= 2
    return np.argsort(rank, kind="stable")


class FullTextIndex:
    """FM-index of ``text``: words numbered from 1 to ``words``, with a break (0) at the end of each stretch."""

    def __init__(self, text: np.ndarray, words: int):
        order = suffix_order(text)
        opening = np.concatenate([[True], text[:-1] == BREAK])
        self.size = len(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=words + 1))])
        self.before = WaveletMatrix(text[order - 1], words)
        # a walk back never leaves its stretch, since the place of every opening word is noted
        noted = opening[order] | (order % SAMPLE_STEP == 0)
        self.noted = np.where(noted, order, -1)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every match as (number of the phrase, place of its first word).

        ``phrases`` has a row for each phrase, filled up behind its words.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((step < lengths) & (low < high))
            word = phrases[live, lengths[live] - 1 - step]
            low[live] = self.first[word] + self.before.count(word, low[live])
            high[live] = self.first[word] + self.before.count(word, high[live])
        found = (high - low).clip(0)
        phrase = np.repeat(np.arange(len(phrases)), found)
        row = np.arange(found.sum()) + np.repeat(low - np.cumsum(found) + found, found)
        walked, open_ = np.zeros(len(row), np.int64), np.flatnonzero(self.noted[row] < 0)
        while len(open_):
            word, count = self.before.value_and_count(row[open_])
            row[open_] = self.first[word] + count
            walked[open_] += 1
            open_ = open_[self.noted[row[open_]] < 0]
        return phrase, self.noted[row] + walked
