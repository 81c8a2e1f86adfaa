"""Word shingles as 64-bit hashes, computed in tasks with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

from tidemark.llm.text import split_words

SHINGLE_WORDS = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class WordHashes(dict):
    """64-bit hashes of words; emptied now and then to bound its memory."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, hashes: WordHashes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingles of the whole text, A-Z lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    found = split_words(text.translate(_ASCII_LOWER)) if text else []
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(h))
    total = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total * _FACTOR + h[i : len(h) - width + 1 + i])
    return np.unique(total)
