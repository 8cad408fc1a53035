"""Hashes of runs of consecutive words over many texts at once, without a Python object for each word.

Words end at ASCII white space and are compared as they are.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = 0x9E3779B97F4A7C15


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _STEP, np.uint64))


class Words:
    """The words of some texts: ``starts`` of each text's words in the order of texts, and one number for each word."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        inside = ~_SPACE[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, sizes = edges[::2], edges[1::2] - edges[::2]
        self._letters, self._sizes = data[inside], sizes
        ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        self.starts = np.concatenate([[0], np.searchsorted(first, ends)]).astype(np.int64)
        #: How many words are left in its text from each word on.
        self.left = np.repeat(self.starts[1:], np.diff(self.starts)) - np.arange(len(sizes))

    def hashes(self, seed: int) -> np.ndarray:
        """A 64-bit hash of each word; different seeds give independent hashes."""
        if not len(self._sizes):
            return np.zeros(0, np.uint64)
        letters = np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64)
        begin = np.cumsum(self._sizes) - self._sizes
        place = np.arange(len(self._letters)) - np.repeat(begin, self._sizes)
        return np.add.reduceat(letters[self._letters] * _powers(int(self._sizes.max()))[place], begin)

    def runs(self, width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first word of each run of ``width`` words within one text, and the run's hash."""
        places = np.flatnonzero(self.left >= width)
        values = _run_hashes(self.hashes(seed), width)[places] if len(places) else np.zeros(0, np.uint64)
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xD6E8FEB86659FD93)
        return places, values ^ (values >> np.uint64(32))


def _run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run, joined from the hashes of its halves."""
    if width == 1:
        return words
    half = width // 2
    short = _run_hashes(words, half)
    whole = short[:-half] * np.uint64(pow(_STEP, half, 1 << 64)) + short[half:]
    return whole[:-1] * np.uint64(_STEP) + words[2 * half :] if width % 2 else whole
