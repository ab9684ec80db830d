"""Per-word values, worked out once for each distinct word of a worker."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np


class WordRows(dict):
    """Numbers the words it meets and keeps a row of values for each.

    ``describe`` turns a list of new words (UTF-8 bytes) into an array with a
    row for each. After ``remembered`` words it starts afresh, which bounds
    its memory.
    """

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray], remembered: int = 200_000):
        super().__init__()
        self.describe, self.remembered = describe, remembered
        self.new: list[bytes] = []
        self.rows: np.ndarray | None = None

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n

    def of_texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The row number of every word of all texts, and each text's word count."""
        if len(self) > self.remembered:
            self.clear()
            self.rows = None
        words = [text.lower().split() for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        if self.new or self.rows is None:
            rows, self.new = self.describe(self.new), []
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
        return numbers, counts


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the words' values for each text; an empty text gives zeros."""
    ends = np.cumsum(counts)
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[ends] - total[ends - counts]
