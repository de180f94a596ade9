"""Words of a text as several operators define them: ASCII-lowered and split at ASCII white space."""

from __future__ import annotations

import numpy as np
import xxhash

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def lowered(text: bytes | None) -> bytes:
    """UTF-8 text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return (text or b"").translate(_LOWER)


def split_words(text: bytes | None) -> list[bytes]:
    """Maximal runs free of space, tab, line feed, vertical tab, form feed and carriage return."""
    return lowered(text).split()


class WordHashes(dict):
    """64-bit hashes of words, each computed once while the cache stays under its limit."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all output bits depend on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
