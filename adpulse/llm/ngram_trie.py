"""A compact trie of word sequences with smoothed log-probabilities.

Each level is one rising sequence of numbers, written in Elias-Fano form: an
entry is its parent's number times the number of words, plus its own word. An
entry's place in its level is its number for the next level, so the pointers are
part of the sequence, and a word is searched among the entries of its context
only. Levels are memory-mapped from an unnamed file that ends with the trie.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

import numpy as np

#: Log-probabilities are kept in steps of 1/4096 (base 10), which 16 bits hold down to -16.
STEPS = 4096


def _mapped(values: np.ndarray) -> np.ndarray:
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


def quantise(logarithms: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-logarithms * STEPS), 65_535).astype(np.uint16)


class RisingSequence:
    """Distinct rising numbers below ``limit`` in little more than the bits their number and range need."""

    def __init__(self, values: np.ndarray, limit: int):
        self.length = len(values)
        spare = (limit // max(1, self.length)).bit_length()
        self.kind = np.dtype(np.uint8 if spare <= 8 else np.uint16 if spare <= 16 else np.uint32)
        self.shift = 8 * self.kind.itemsize
        high = (values >> self.shift).astype(np.int64)
        bits = np.zeros((self.length + (limit >> self.shift) + 2 + 63) // 64 * 64, bool)
        bits[high + np.arange(self.length)] = True
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.low, self.high = _mapped(values.astype(self.kind)), _mapped(words)
        zeros = 64 - np.bitwise_count(words).astype(np.int64)
        self.zeros = _mapped(np.cumsum(zeros) - zeros)

    def _up_to(self, high: np.ndarray) -> np.ndarray:
        """How many values have a high part of at most ``high``: the ones before the zero that ends it."""
        word = np.searchsorted(self.zeros, high, "right") - 1
        left, bits = high - self.zeros[word], ~self.high[word]
        place = np.zeros(len(high), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = left >= inside
            left -= inside * skip
            step = width * skip
            bits >>= step.astype(np.uint64)
            place += step
        return word * 64 + place - high

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        if not self.length:
            return np.full(len(values), -1)
        high, low = values >> self.shift, values.astype(self.kind)
        last = self._up_to(high)
        first = np.where(high > 0, self._up_to(np.maximum(high - 1, 0)), 0)
        end = last.copy()
        while len(open_ := np.flatnonzero(first < end)):
            middle = (first[open_] + end[open_]) >> 1
            less = self.low[middle] < low[open_]
            first[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
        there = first < last
        there[there] = self.low[first[there]] == low[there]
        return np.where(there, first, -1)


@dataclass
class Counted:
    """Distinct pairs of context and word with counts from a larger corpus, and those contexts' totals there (0 for other contexts)."""

    context: np.ndarray
    word: np.ndarray
    shorter: np.ndarray
    count: np.ndarray
    total: np.ndarray
    kinds: np.ndarray


class Level:
    """The words that follow each context, with their probabilities, and each context's weight for words that never do.

    With C occurrences of a context and T different words after it, a word seen c
    times has (c - d) / C, plus d T / C times its probability after the shorter context.
    Contexts in ``counted`` have their counts from there, and none among the occurrences.
    """

    def __init__(self, context: np.ndarray, word: np.ndarray, shorter: np.ndarray, contexts: int, words: int, discount: float, counted: Counted | None = None):
        keys, first, counts = np.unique(context * words + word, return_index=True, return_counts=True)
        shorter = shorter[first]
        if counted:
            keys = np.concatenate([keys, counted.context * words + counted.word])
            order = np.argsort(keys)
            keys, counts, shorter = keys[order], np.concatenate([counts, counted.count])[order], np.concatenate([shorter, counted.shorter])[order]
        parent = keys // words
        total = np.bincount(parent, counts, contexts)
        kinds = np.bincount(parent, minlength=contexts)
        if counted:
            total, kinds = np.where(counted.total > 0, counted.total, total), np.where(counted.total > 0, counted.kinds, kinds)
        weight = discount * kinds / np.maximum(total, 1)
        weight[total == 0] = 1
        chance = (counts - discount) / total[parent] + weight[parent] * 10.0 ** shorter
        self.words = words
        self.entries = RisingSequence(keys, contexts * words)
        self.chance, self.weight = _mapped(quantise(np.log10(chance))), _mapped(quantise(np.log10(weight)))

    def score(self, context: np.ndarray, word: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Log-probability of each word after its context, given that after the shorter context."""
        at = self.entries.find(context * self.words + word)
        seen = at >= 0
        out = shorter - self.weight[context].astype(np.float64) / STEPS
        out[seen] = self.chance[at[seen]] / -STEPS
        return out
