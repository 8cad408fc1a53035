"""Packing tokenised documents into training sequences of a fixed length.

Documents are laid end to end in the order of their table and the stream is cut into windows. A
dynamic program picks the cuts. Its cost is the padding of every window plus a penalty for each cut
that truncates something: none at the end of a document, little at the end of a sentence, more
elsewhere. The best start of a window is the smallest ``cost + position`` over the candidates in
reach, which a monotone queue gives in constant time. Windows as long as a power of two need no
padding, so those starts are compared too.
"""

from __future__ import annotations

import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.recent import RecentResults
from shelfline.llm.tables import batch_of
from shelfline.llm.tokenizer_files import default_path, load_tokenizer

SENTENCE_CUT, HARD_CUT = 2, 10
GRID = 64
_MIN_UNPADDED = 256
_CHUNK_TOKENS = 1 << 19
_CACHED_CHARACTERS = 4_000_000
_WORDS_AT_ONCE = 10_000
_BYTES_AT_ONCE = 8_000_000
_PIECES_AT_ONCE = 1000
_OTHER_SPACE = re.compile(r" (?:\s|\Z)")
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SCHEMA = pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.int64()) for c in _PIECES.split(", ")])


class ByteBpeEncoder:
    """Token ids of whole texts, with the ids of words already seen looked up.

    The tokenizer never joins text across a single space that stands before another character, so
    such chunks can be encoded on their own. Texts with other white space after a space are encoded
    whole.
    """

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        self._words = RecentResults(self._encode_words, _CACHED_CHARACTERS)
        pieces = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        self.ends = np.array([p.endswith((".", "!", "?", "Ċ")) for p in pieces])  # U+010A stands for a line feed
        self.opens = np.array([p.startswith(("Ġ", "Ċ")) for p in pieces])  # U+0120 stands for a space
        self._sizes = np.array([len(p) for p in pieces])  # a piece has one character for each byte

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word and the space before it. Many words are encoded as one text, which is then cut by its bytes."""
        found: list[bytes] = []
        for some in batched(words, _WORDS_AT_ONCE):
            ids = self._encode([" " + " ".join(some)])[0]
            token_ends = np.cumsum(self._sizes[np.frombuffer(ids, "<u4")])
            word_ends = np.cumsum(pc.binary_length(pa.array(some)).to_numpy() + 1, dtype=np.int64)
            last = np.searchsorted(token_ends, word_ends)
            if last[-1] < len(token_ends) and np.array_equal(token_ends[last], word_ends):
                cuts = [0, *((last + 1) * 4).tolist()]
                found += [ids[low:high] for low, high in pairwise(cuts)]
            else:  # a tokenizer that changes or drops characters
                found += self._encode([f" {word}" for word in some])
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [(text, "", None) if _OTHER_SPACE.search(text) else text.partition(" ") for text in texts]
        words = pc.split_pattern(pa.array([rest or None for _, _, rest in split], pa.string()), " ")
        coded = words.flatten().dictionary_encode()
        known = pa.array(self._words.in_order(coded.dictionary.to_pylist()), pa.large_binary())
        _, ends, ids = known.take(coded.indices).buffers()
        starts = self._encode([start for start, _, _ in split])
        edges = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        return [np.frombuffer(start + ids[low:high].to_pybytes(), "<u4") for start, low, high in zip(starts, edges, edges[1:])]


@cache
def _encoder(path: str) -> ByteBpeEncoder:
    """One encoder a worker process, so that later tasks find the words of earlier ones."""
    return ByteBpeEncoder(path)


def choose_cuts(positions: list[int], penalties: list[int], window: int) -> list[int]:
    """Indices of the cheapest cuts, first and last position included.

    ``positions`` are the places where the stream may be cut, ascending from 0 and never more than
    ``window`` apart; cutting at one costs its penalty.
    """
    places = np.array(positions)
    unpadded = []  # for each span without padding, the index of the place that far before each place, or -1
    for span in (1 << k for k in range(_MIN_UNPADDED.bit_length() - 1, window.bit_length()) if 1 << k < window):
        at = np.searchsorted(places, places - span)
        unpadded.append(np.where(places[at] == places - span, at, -1).tolist())
    cost, start = [0] * len(positions), [0] * len(positions)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + position, index), ascending in both
    for i in range(1, len(positions)):
        here = positions[i]
        while positions[queue[0][1]] < here - window:
            queue.popleft()
        low, best = queue[0]
        low += window - here
        for before in unpadded:
            j = before[i]
            if j >= 0 and cost[j] < low:
                low, best = cost[j], j
        cost[i], start[i] = low + penalties[i], best
        key = cost[i] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(start[cuts[-1]])
    return cuts[::-1]


class _Stream:
    """The documents of one partition, cut chunk by chunk; a chunk's last window waits for what follows."""

    def __init__(self, encoder: ByteBpeEncoder, window: int, first_sequence: int):
        self._encoder, self._window, self._next = encoder, window, first_sequence
        self._pieces: list[tuple[int, int, int, np.ndarray]] = []  # doc_id, start, doc_tokens, ids
        self._size = 0

    def add(self, doc: int, ids: np.ndarray) -> Iterator[tuple]:
        for start in range(0, len(ids), _CHUNK_TOKENS):
            part = ids[start : start + _CHUNK_TOKENS]
            self._pieces.append((doc, start, len(ids), part))
            self._size += len(part)
            if self._size >= _CHUNK_TOKENS:
                yield from self.cut(final=False)

    def cut(self, final: bool) -> Iterator[tuple]:
        if not self._pieces:
            return
        ids = np.concatenate([p[3] for p in self._pieces])
        edges = np.cumsum([0, *(len(p[3]) for p in self._pieces)])
        penalty = np.full(len(ids) + 1, -1)
        penalty[::GRID] = HARD_CUT
        penalty[np.flatnonzero(self._encoder.ends[ids[:-1]] & self._encoder.opens[ids[1:]]) + 1] = SENTENCE_CUT
        done = [e for e, p in zip(edges[1:], self._pieces) if p[1] + len(p[3]) == p[2]]
        penalty[done] = penalty[[0, -1]] = 0
        places = np.flatnonzero(penalty >= 0)
        positions = places.tolist()
        cuts = [positions[i] for i in choose_cuts(positions, penalty[places].tolist(), self._window)]
        if not final:
            cuts.pop()
        piece = 0
        for low, high in zip(cuts, cuts[1:]):
            at = low
            while at < high:
                while edges[piece + 1] <= at:
                    piece += 1
                doc, start, total, _ = self._pieces[piece]
                to = min(high, int(edges[piece + 1]))
                yield doc, start + at - int(edges[piece]), to - at, total, self._next, at - low, ids[at:to].tobytes()
                at = to
            self._next += 1
        left = cuts[-1]
        self._pieces = [(d, s + max(0, left - int(e)), n, p[max(0, left - int(e)) :]) for (d, s, n, p), e in zip(self._pieces, edges) if e + len(p) > left]
        self._size = len(ids) - left


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they hold some megabytes, as each word is looked up once for all its places in a group."""
    group, size = [], 0
    for batch in batches:
        group.append(batch)
        size += batch.nbytes
        if size >= _BYTES_AT_ONCE:
            yield pa.Table.from_batches(group)
            group, size = [], 0
    if group:
        yield pa.Table.from_batches(group)


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenise and pack every row of ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library, present on every
    machine; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. Each document
    gets ``end_id`` behind its ids, so null and empty texts hold one token.

    Returns one row per piece: doc_id, start (its document's ids before it), length, doc_tokens,
    sequence_id, offset in the sequence, and ids as little-endian unsigned 32-bit numbers. Each
    partition is packed on its own and in its order, so nothing is shuffled; repeated rows are packed
    each time, and other columns of ``docs`` are ignored.
    """
    path = tokenizer or default_path("byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        stream = _Stream(encoder, window, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4")

        def pieces() -> Iterator[tuple]:
            for group in _grouped(batches):
                texts = [text or "" for text in group.column(1).to_pylist()]
                for doc, ids in zip(group.column(0).to_pylist(), encoder.encode(texts)):
                    yield from stream.add(doc, np.concatenate([ids, end]))
            yield from stream.cut(final=True)

        for rows in batched(pieces(), _PIECES_AT_ONCE):
            yield batch_of(rows, _SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)
