"""Words of a text as bytes and as numbers, the ground of the operators on word sequences.

A word is a run of characters other than blanks and the control characters tab
to carriage return. Only ASCII separates, so UTF-8 bytes are split as they are.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

#: A-Z to a-z; other letters stay, as the operators define them.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class WordNumbers(dict):
    """64-bit number of each word, the same in every process. Emptied when full; that costs time only.

    Holds ``entries`` words of up to ``LONGEST_KEPT`` bytes, so it never takes more than some 20 MB.
    """

    LONGEST_KEPT = 40

    def __init__(self, entries: int = 120_000):
        self.entries = entries

    def __missing__(self, word: bytes) -> int:
        number = xxhash.xxh3_64_intdigest(word)
        if len(word) <= self.LONGEST_KEPT:
            if len(self) >= self.entries:
                self.clear()
            self[word] = number
        return number

    def of(self, words: Iterable[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def windows(numbers: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``size`` consecutive words, by the place it starts at."""
    if len(numbers) < size:
        return np.empty(0, np.uint64)
    total = numbers[: len(numbers) - size + 1].copy()
    for k in range(1, size):
        total *= _STEP
        total += numbers[k : len(numbers) - size + 1 + k]
    return mixed(total)


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words that starts at one of ``starts``."""
    change = np.zeros(n_words + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0
