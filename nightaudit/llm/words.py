"""Word hashing shared by the operators that compare texts by their word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


class WordHashes(dict):
    """64-bit hashes of words, remembered for the frequent ones; memory stays bounded."""

    limit = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits, so that any of them can choose a partition."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive items (none when there are fewer)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return hashes[:0]
    total = hashes[:count].copy()
    for k in range(1, width):
        total = total * _STEP + hashes[k:k + count]
    return mix(total + np.uint64(width))


def shingle_set(text: bytes | None, hashes: WordHashes, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; a shorter text is one shingle.

    Words are runs without ASCII white space, compared without regard to the case of A-Z.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(windows(hashes.of(words), min(width, len(words))))
