"""Results computed once for each distinct word.

Texts repeat most of their words, so tokenizers and classifiers do the real
work per distinct word and then gather whole documents with numpy.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np


class WordCache:
    """Maps words to arrays of numbers that `compute` returns for new words.

    compute(words) gives the numbers of all words in one array, and how many
    each word has. After `limit` words the cache starts afresh, which bounds
    its memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], dtype, limit: int = 300_000):
        self._compute, self._dtype, self._limit = compute, dtype, limit
        self._clear()

    def _clear(self) -> None:
        self._number: dict[str, int] = {}
        self._flat = np.empty(1 << 16, self._dtype)
        self._ends = np.zeros(1 << 14, np.int64)  # of word i at i + 1

    def _add(self, words: list[str]) -> None:
        found, lengths = self._compute(words)
        first = len(self._number)
        ends = self._ends[first] + np.cumsum(lengths)
        while len(self._ends) <= first + len(words):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        while len(self._flat) < ends[-1]:
            self._flat = np.concatenate([self._flat, np.empty_like(self._flat)])
        self._flat[self._ends[first]:ends[-1]] = found
        self._ends[first + 1:first + 1 + len(words)] = ends
        self._number.update(zip(words, range(first, first + len(words))))

    def lookup(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words in one flat array, and how many each word has."""
        numbers = np.fromiter(map(self._number.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            if len(self._number) > self._limit:
                self._clear()
                missing = range(len(words))
            self._add(list(dict.fromkeys(words[i] for i in missing)))
            for i in missing:
                numbers[i] = self._number[words[i]]
        starts = self._ends[numbers]
        lengths = self._ends[numbers + 1] - starts
        before = np.cumsum(lengths) - lengths
        at = np.repeat(starts - before, lengths)
        at += np.arange(len(at))
        return self._flat[at], lengths
