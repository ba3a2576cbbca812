"""Hashes of words and of word windows, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
REMEMBERED_WORDS = 500_000


class WordHashes(dict):
    """64-bit hash by word; frequent words are hashed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word, so that any bits can pick a slice."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` consecutive items, modulo 2**64.

    Prefix sums of item times power give each window as a difference; the inverse
    power then removes the window's position.
    """
    n = len(items) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    powers = np.full(len(items), BASE, np.uint64)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(items * np.cumprod(powers))])
    back = np.full(n, INVERSE, np.uint64)
    back[0] = 1
    return mixed((sums[length:] - sums[:n]) * np.cumprod(back))


def document_windows(items: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the windows that lie within one document.

    ``items`` holds the documents one after another, ``sizes`` their item counts.
    """
    ends = np.repeat(np.cumsum(sizes), sizes)
    hashes = window_hashes(items, length)
    starts = np.flatnonzero(np.arange(len(hashes)) + length <= ends[: len(hashes)])
    return hashes[starts], starts
