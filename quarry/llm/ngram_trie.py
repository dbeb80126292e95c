"""A compact bigram trie: Elias-Fano coded levels and quantised probabilities, memory-mapped."""

from __future__ import annotations

import tempfile

import numpy as np


def mapped(values: np.ndarray) -> np.ndarray:
    """The same array in a file without a name, so that the system can page it; the file goes with the array."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A non-decreasing sequence of integers: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray, universe: int):
        self.n = len(values)
        self.shift = max(0, int(universe // max(self.n, 1)).bit_length() - 1)
        width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if self.shift <= np.iinfo(t).bits)
        self.low = mapped((values & ((1 << self.shift) - 1)).astype(width))
        high = (values >> self.shift).astype(np.int64)
        bits = np.zeros(self.n + (universe >> self.shift) + 1, np.uint8)
        bits[high + np.arange(self.n)] = 1
        self.high = mapped(np.packbits(bits))
        self.size = len(bits)

    def _bits(self) -> np.ndarray:
        return np.unpackbits(self.high, count=self.size)

    def values(self) -> np.ndarray:
        high = np.flatnonzero(self._bits()) - np.arange(self.n)
        return (high << self.shift) | self.low.astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each wanted value, or -1: its successor is sought among those with equal high bits."""
        ends = np.flatnonzero(self._bits() == 0)
        ends = ends - np.arange(len(ends))
        high, low = wanted >> self.shift, (wanted & ((1 << self.shift) - 1)).astype(self.low.dtype)
        at, end = np.where(high > 0, ends[high - 1], 0), ends[high]
        limit = end.copy()
        while len(open_ := np.flatnonzero(at < end)):  # bisect all ranges together
            middle = (at[open_] + end[open_]) // 2
            before = self.low[middle] < low[open_]
            at[open_] = np.where(before, middle + 1, at[open_])
            end[open_] = np.where(before, end[open_], middle)
        hit = np.flatnonzero(at < limit)
        hit = hit[self.low[at[hit]] == low[hit]]
        found = np.full(len(wanted), -1)
        found[hit] = at[hit]
        return found


def quantise(values: np.ndarray, levels: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Codes of one byte and the codebook they index: the means of equally filled bins."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1)
    edges = np.unique(np.quantile(values, np.linspace(0, 1, levels + 1)[1:-1]))
    codes = np.searchsorted(edges, values, "right")
    sizes = np.bincount(codes, minlength=len(edges) + 1)
    return mapped(codes.astype(np.uint8)), np.bincount(codes, values, len(edges) + 1) / np.maximum(sizes, 1)


class BigramTrie:
    """Log probabilities of words, and of words after a word.

    ``words`` numbers run from 0. The first level has a probability and a pointer per word, the
    second the words that follow it, ordered within their context.
    """

    def __init__(self, word_scores: np.ndarray, backoff: np.ndarray, before: np.ndarray, word: np.ndarray, scores: np.ndarray):
        self.n = len(word_scores)
        self.word_codes, self.word_book = quantise(word_scores)
        self.backoff_codes, self.backoff_book = quantise(backoff)
        self.pointers = EliasFano(np.searchsorted(before, np.arange(self.n + 1)), max(len(word), 1))
        self.followers = EliasFano(before * self.n + word, max(self.n * self.n, 1))
        self.codes, self.book = quantise(scores)

    def score(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 probability of each ``word`` after ``before``."""
        starts = self.pointers.values()
        result = self.backoff_book[self.backoff_codes[before]] + self.word_book[self.word_codes[word]]
        followed = np.flatnonzero(starts[before] < starts[before + 1])
        at = self.followers.find(before[followed] * self.n + word[followed])
        result[followed[at >= 0]] = self.book[self.codes[at[at >= 0]]]
        return result
