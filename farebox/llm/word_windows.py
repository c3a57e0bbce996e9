"""Hashes of words and of runs of words, computed for a whole batch of texts at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

# Multiplier of the polynomial that joins word hashes into a window hash.
STEP = np.uint64(0x9E3779B97F4A7C15)
# Distinct words remembered before a cache starts afresh.
CACHED_WORDS = 500_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordCodes(dict):
    """Maps a word to the 64-bit hash of its canonical form, worked out once for each word."""

    def __init__(self, canonical: Callable[[str], str] = str):
        super().__init__()
        self.canonical = canonical

    def __missing__(self, word: str) -> int:
        form = self.canonical(word)
        code = xxhash.xxh64_intdigest(form) | 1 if form else 0
        self[word] = code
        return code

    def of(self, words: list[str]) -> np.ndarray:
        """The codes of a text's words; a word without a canonical form has code 0."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` codes; none if there are fewer."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = codes[:n].copy()
    for i in range(1, length):
        total *= STEP
        total += codes[i : i + n]
    return mixed(total)
