"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5
_CACHED_WORDS = 500_000
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64)) for k in range(WIDTH)]


class _WordHashes(dict):
    """Hashes of the words seen so far; looking up a new word computes its hash."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word in order. Only A to Z are lower-cased, and words end at ASCII white space."""
    words = (text or "").encode().lower().split()
    if len(_hashes) > _CACHED_WORDS:
        _hashes.clear()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, by the place of its first word."""
    size = len(words) - width + 1
    total = words[:size] * _FACTORS[0] + np.uint64(width)
    for k in range(1, width):
        total += words[k : k + size] * _FACTORS[k]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    total ^= total >> np.uint64(32)
    return total


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct hashes of all runs of five words, ascending. A shorter text is one shingle; without words there is none."""
    words = word_hashes(text)
    if not len(words):
        return words
    found = run_hashes(words, min(WIDTH, len(words)))
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])]
