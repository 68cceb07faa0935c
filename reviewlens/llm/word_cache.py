"""Values of words that a task has met before, found by their hashes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd


def one_after_the_other(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in one array, and the size of each list."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((x for values in lists for x in values), np.int32, int(sizes.sum())), sizes


class WordCache:
    """Keeps a list of integers for every word; starts again when it holds more than ``limit`` words."""

    def __init__(self, limit: int = 1_500_000):
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.rows = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.starts, self.sizes, self.flat = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def values(self, hashes: np.ndarray, make: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The lists of all words, one after the other, and their sizes.

        ``make`` gets the positions in ``hashes`` of the words that are new and returns their lists in that form.
        """
        if not len(hashes):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        inverse, unique = pd.factorize(hashes)
        first = np.empty(len(unique), np.int64)
        first[inverse[::-1]] = np.arange(len(hashes) - 1, -1, -1)
        if len(self.keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, unique)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == unique[known]
        if not known.all():
            flat, sizes = make(first[~known])
            self.starts = np.append(self.starts, len(self.flat) + np.cumsum(sizes) - sizes)
            keys = np.append(self.keys, unique[~known])
            order = np.argsort(keys, kind="stable")
            self.keys, self.rows = keys[order], np.append(self.rows, len(self.sizes) + np.arange(len(sizes)))[order]
            self.sizes, self.flat = np.append(self.sizes, sizes), np.append(self.flat, flat.astype(np.int32))
        row = self.rows[np.searchsorted(self.keys, unique)][inverse]
        sizes = self.sizes[row]
        before = np.cumsum(sizes) - sizes
        return self.flat[np.repeat(self.starts[row] - before, sizes) + np.arange(int(sizes.sum()))], sizes
