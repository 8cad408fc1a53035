"""Stupid-backoff language-model scores of documents against the rest of their corpus.

N-grams of up to three words are counted over all documents, in tables partitioned by the n-grams'
hash, and the counts are joined back to each document's n-grams. A document's own occurrences are
taken off first, so that it does not vouch for itself: a word scores the relative frequency of its
trigram in the other documents, else 0.4 times that of its bigram, else 0.16 times that of the word.
The first two words of a text have no trigram and start at the longest n-gram they have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfline.llm.blocks import look_up
from shelfline.llm.shingles import run_hashes, word_hashes

ORDER = 3
BACKOFF = 0.4
_KEY_BITS = 56  # of an n-gram's hash; fewer would make keys of a large corpus collide
_SCORED = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("log_score", pa.float64()), ("mean_log_score", pa.float64())])


def _packed(values: np.ndarray) -> bytes:
    """Numbers by byte plane, so that equal high bytes compress away."""
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _ngrams(text: str) -> list[np.ndarray]:
    """The text's n-grams of each order by the place of their first word."""
    words = word_hashes(text)
    return [run_hashes(words, n) >> np.uint64(64 - _KEY_BITS) if len(words) >= n else words[:0] for n in range(1, ORDER + 1)]


def _distinct(grams: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """A block's keys, ascending, and how often each occurs. Key 0 counts all words."""
    keys, counts = np.unique(np.concatenate([np.zeros(1, np.uint64), *(g for text in grams for g in text)]), return_counts=True)
    counts[0] = sum(len(text[0]) for text in grams)
    return keys, counts


def _slices(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys begin and end."""
    return np.append(np.searchsorted(keys, np.arange(buckets, dtype=np.uint64) * np.uint64((1 << _KEY_BITS) // buckets)), len(keys))


def _ask(texts: list[str], buckets: int) -> list[bytes]:
    keys, counts = _distinct([_ngrams(text) for text in texts])
    edges = _slices(keys, buckets)
    requests = []
    for low, high in zip(edges, edges[1:]):
        steps, times = _packed(np.diff(keys[low:high], prepend=np.uint64(0))), _packed(counts[low:high].astype(np.uint32))
        requests.append(len(steps).to_bytes(4, "little") + steps + times)
    return requests


def _total(requests: list[bytes]) -> list[bytes]:
    """Corpus-wide counts for the keys of each request."""
    ends = [4 + int.from_bytes(r[:4], "little") for r in requests]
    keys = [np.cumsum(_unpacked(r[4:end], np.uint64), dtype=np.uint64) for r, end in zip(requests, ends)]
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    counts = np.concatenate([_unpacked(r[end:], np.uint32) for r, end in zip(requests, ends)]).astype(np.int64)[order]
    every = every[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
    if len(every):
        sums = np.add.reduceat(counts, first)
        counts[order] = np.repeat(sums, np.diff(np.append(first, len(every))))
    return [_packed(part) for part in np.split(counts, np.cumsum([len(k) for k in keys])[:-1])]


def _score(grams: list[np.ndarray], keys: np.ndarray, totals: np.ndarray) -> float:
    """The sum of the natural logarithms of all words' scores. A word that no other document has counts as one occurrence."""
    rest = []
    for own in grams:
        found, at, times = np.unique(own, return_inverse=True, return_counts=True)
        rest.append((totals[np.searchsorted(keys, found)] - times)[at])
    size = len(grams[0])
    score = np.maximum(rest[0], 1) / max(1, totals[0] - size)
    for n in range(1, ORDER):
        if size > n:
            context, seen = rest[n - 1][: size - n], rest[n]
            score[n:] = np.where(seen > 0, seen / np.maximum(context, 1), BACKOFF * score[n:])
    return float(np.log(score).sum())


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): doc_id, n_words, log_score, mean_log_score.

    Only A to Z are lower-cased, and words end at ASCII white space. Texts that are null or without
    words score 0 and have a null mean. Repeated rows are kept and support each other; other columns
    of ``docs`` are ignored.
    """

    def combine(doc_ids: list[int], texts: list[str], answers: list[bytes]) -> pa.Table:
        grams = [_ngrams(text) for text in texts]
        keys, _ = _distinct(grams)
        totals = np.concatenate([_unpacked(answer, np.int64) for answer in answers])
        scores = [_score(g, keys, totals) if len(g[0]) else 0.0 for g in grams]
        sizes = [len(g[0]) for g in grams]
        means = [score / size if size else None for score, size in zip(scores, sizes)]
        return pa.table([pa.array(c, f.type) for c, f in zip((doc_ids, sizes, scores, means), _SCORED)], schema=_SCORED)

    return look_up(docs, _ask, _total, combine, "doc_id long, n_words long, log_score double, mean_log_score double")
