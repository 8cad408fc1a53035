"""Aligning the tokens of two tokenizers, and scoring the alignments by how usual they are.

Both tokenizers cut the same bytes. A token of one is linked to each token of the other that it shares
bytes with. How often a pair of token ids is linked is counted over the whole corpus with an inverted
index: each chunk of documents holds, for each pair, a compressed bitmap of its documents and further
bitmaps for the binary digits of how often they link it. Chunks cover different documents, so the
set bits of all bitmaps add up to the pair's counts. The same bitmaps then return each pair's score to
the documents. Texts are read once and never shuffled.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.recent import RecentResults
from shelfline.llm.tables import rows_of, stored
from shelfline.llm.tokenizer_files import default_path, load_tokenizer

CHUNK_DOCUMENTS = 8192
_CHUNK_LINKS = 1 << 23
_BITMAP_BYTES = CHUNK_DOCUMENTS // 8
_CACHED_CHARACTERS = 2_000_000
_SECOND_IDS = 1 << 20  # a pair is the first id times this, plus the second id
#: Neither tokenizer joins anything across a single space between two other characters.
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")

_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_INDEX = f"chunk long, place int, {_DOCUMENT}, pair long, weight long, members binary"
_COUNTED = f"{_DOCUMENT}, n_best long, count_sum long"


def _arrow(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary: printable bytes stand for themselves, the others for letters from U+0100 up."""
    from tokenizers.pre_tokenizers import ByteLevel

    letters = sorted(ByteLevel.alphabet())
    printable = [ord(letter) for letter in letters if ord(letter) < 256]
    byte_of = dict(zip(letters, [*printable, *sorted(set(range(256)).difference(printable))]))
    pieces = [tokenizer.id_to_token(number) or "" for number in range(tokenizer.get_vocab_size())]
    return [bytes(map(byte_of.__getitem__, piece)) if byte_of.keys() >= set(piece) else piece.encode() for piece in pieces]


def _piece_tokens(model) -> list[bytes]:
    """The bytes of each id of a sentencepiece vocabulary."""
    return [
        bytes([int(model.id_to_piece(number)[1:-1], 16)]) if model.is_byte(number) else model.id_to_piece(number).replace("▁", " ").encode()
        for number in range(model.get_piece_size())
    ]


class Aligner:
    """Aligns texts, each behind one space. Parts between single spaces are aligned once and looked up when they come back."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        self._a, self._b = load_tokenizer(byte_path, plain=True), SentencePieceProcessor(model_file=piece_path)
        self._bytes_a, self._bytes_b = _byte_level_tokens(self._a), _piece_tokens(self._b)
        self._parts = RecentResults(self._align_parts, _CACHED_CHARACTERS)

    def _align_parts(self, parts: list[str]) -> Iterator[tuple | None]:
        coded_a = self._a.encode_batch_fast([f" {part}" for part in parts], add_special_tokens=False)
        for part, a, b in zip(parts, coded_a, self._b.encode(parts, num_threads=1)):
            yield self._align(f" {part}".encode(), a.ids, b)

    def _align(self, text: bytes, a: list[int], b: list[int]) -> tuple[int, int, int, str, bytes] | None:
        """Token counts, number of groups, the groups as text, and the linked pairs; None if tokens don't give the text back."""
        tokens_a, tokens_b = [self._bytes_a[i] for i in a], [self._bytes_b[i] for i in b]
        if b"".join(tokens_a) != text or b"".join(tokens_b) != text:
            return None
        groups, links = [], array("q")
        i = j = first_a = first_b = 0
        end_a, end_b = len(tokens_a[0]), len(tokens_b[0])
        while True:
            links.append(a[i] * _SECOND_IDS + b[j])
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a and step_b:
                groups.append(f"{','.join(map(str, a[first_a : i + 1]))}|{','.join(map(str, b[first_b : j + 1]))}")
                first_a, first_b = i + 1, j + 1
                if first_a == len(a):
                    return len(a), len(b), len(groups), ";".join(groups), links.tobytes()
            if step_a:
                i += 1
                end_a += len(tokens_a[i])
            if step_b:
                j += 1
                end_b += len(tokens_b[j])

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """For each text what ``_align`` gives, or zeros where it gives nothing."""
        split = [_SINGLE_SPACE.split(text) if text else [] for text in texts]
        known = self._parts.of(set(chain.from_iterable(split)))
        for parts in split:
            found = [known[part] for part in parts]
            if not found or None in found:
                yield 0, 0, 0, "", b""
            else:
                n_a, n_b, n_groups, groups, links = zip(*found)
                yield sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)


@cache
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner a worker process, so that later tasks find the words of earlier ones."""
    return Aligner(byte_path, piece_path)


def _packed(places: np.ndarray) -> bytes:
    """A set of places below CHUNK_DOCUMENTS, ascending: a bitmap, or 16 bits for each place where that is shorter."""
    if 2 * len(places) < _BITMAP_BYTES:
        return places.astype("<u2").tobytes()
    bits = np.zeros(CHUNK_DOCUMENTS, np.uint8)
    bits[places] = 1
    return np.packbits(bits).tobytes()


def _places(members: bytes) -> np.ndarray:
    """The places in a packed set."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(members, np.uint8))) if len(members) == _BITMAP_BYTES else np.frombuffer(members, "<u2")


def _postings(links: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """pair, weight and members for the linked pairs of a chunk's documents.

    The set of weight 0 holds the documents that link the pair. The sets of the weights 1, 2, 4 and so on
    hold those whose number of further links has that binary digit.
    """
    pairs = np.frombuffer(b"".join(links), np.int64)
    keys, times = np.unique(pairs * CHUNK_DOCUMENTS + np.repeat(np.arange(len(links)), [len(own) // 8 for own in links]), return_counts=True)
    further = times - 1
    digits = range(int(further.max(initial=0)).bit_length())
    for weight, held in [(0, keys), *((1 << k, keys[(further >> k) % 2 == 1]) for k in digits)]:
        pairs, places = np.divmod(held, CHUNK_DOCUMENTS)
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        for pair, own in zip(pairs[starts].tolist(), np.split(places, starts[1:])):
            yield pair, weight, _packed(own)


def index_pairs(docs: DataFrame, byte_bpe: str | None = None, piece_bpe: str | None = None) -> DataFrame:
    """Align the texts of ``docs`` (doc_id, text) and index the linked pairs of token ids.

    Returns rows of two kinds: documents (those without a pair) with their place in a chunk, their counts and
    a digest of their groups, and postings with a pair, a weight and the places of its documents.
    """
    paths = byte_bpe or default_path("byte_bpe_50k.json"), piece_bpe or default_path("piece_bpe_32k.model")
    schema = _arrow(_INDEX)
    documents, postings = schema.names[:8], schema.names[8:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*paths)
        chunk, links, size = TaskContext.get().partitionId() << 32, [], 0

        def rows(names: list[str], values: list[tuple]) -> pa.RecordBatch:
            columns = dict(zip(names, zip(*values))) | {"chunk": [chunk] * len(values)}
            return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * len(values)), f.type) for f in schema], schema=schema)

        def finished() -> Iterator[pa.RecordBatch]:
            found = list(_postings(links))
            for at in range(0, len(found), 10_000):
                yield rows(postings, found[at : at + 10_000])

        for batch in batches:
            coded = []
            for (doc, _), (n_a, n_b, n_groups, groups, own) in zip(rows_of(batch), aligner.align(batch.column(1).to_pylist())):
                if len(links) == CHUNK_DOCUMENTS or size > _CHUNK_LINKS:
                    yield rows(documents[1:], coded)
                    yield from finished()
                    chunk, links, size, coded = chunk + 1, [], 0, []
                coded.append((len(links), doc, n_a, n_b, n_groups, len(own) // 8, sha256(groups.encode()).hexdigest() if groups else ""))
                links.append(own)
                size += len(own) // 8
            yield rows(documents[1:], coded)
        yield from finished()

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _INDEX), "token-pairs")


def pair_counts(index: DataFrame) -> DataFrame:
    """pair, n_docs and n_links (in how many documents and how often its two ids are linked) of each pair of an index."""
    size = F.when(F.octet_length("members") == _BITMAP_BYTES, F.bitmap_count("members")).otherwise(F.octet_length("members") / 2).cast("long")
    return (
        index.where("pair IS NOT NULL")
        .groupBy("pair")
        .agg(F.sum(F.when(F.col("weight") == 0, size)).alias("n_docs"), F.sum(size * F.greatest("weight", F.lit(1))).alias("n_links"))
    )


def _return_scores(documents: pa.Table, postings: pa.Table) -> pa.Table:
    """Add each pair's score to the documents of its postings."""
    best, total = np.zeros(CHUNK_DOCUMENTS, np.int64), np.zeros(CHUNK_DOCUMENTS, np.int64)
    held = [_places(members) for members in postings["members"].to_pylist()]
    if held:
        places, sizes = np.concatenate(held), [len(own) for own in held]
        times = np.maximum(postings["weight"].to_numpy(), 1)
        np.add.at(total, places, np.repeat(times * postings["n_links"].to_numpy(), sizes))
        np.add.at(best, places, np.repeat(times * postings["is_best"].to_numpy(), sizes))
    place = documents["place"].to_numpy()
    columns = [documents[name] for name in _arrow(_DOCUMENT).names]
    return pa.table([*columns, pa.array(best[place]), pa.array(total[place])], schema=_arrow(_COUNTED))


def align_documents(docs: DataFrame, byte_bpe: str | None = None, piece_bpe: str | None = None) -> DataFrame:
    """Align two tokenizers on every row of ``docs`` (doc_id, text) and score the links by corpus-wide counts.

    ``byte_bpe`` is the path of a byte-level file of the tokenizers library and ``piece_bpe`` that of a
    sentencepiece model that puts a space before each text; both must be present on every machine. By
    default they are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR
    names. Strings of special tokens in a text are plain text.

    Returns doc_id; n_a and n_b (tokens of each tokenizer); n_groups (smallest parts that both cut out);
    n_links; n_best (links whose pair is the most frequent one of its second id, ties included); count_sum
    (the pairs' counts over all links); and groups_sha256, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts whose tokens don't give back the text behind one
    space, have no tokens: their counts are 0 and their digest is ''. Rows without a doc_id and repeated
    rows are documents of their own; other columns of ``docs`` are ignored.
    """
    index = index_pairs(docs, byte_bpe, piece_bpe)
    most = F.max("n_links").over(Window.partitionBy(F.col("pair") % _SECOND_IDS))
    scores = pair_counts(index).select("pair", "n_links", (F.col("n_links") == most).cast("long").alias("is_best"))
    postings = index.where("pair IS NOT NULL").select("pair", F.col("chunk").alias("held_by"), "weight", "members").join(scores, "pair").drop("pair")
    documents = index.where("pair IS NULL").drop("pair", "weight", "members")
    return documents.groupBy("chunk").cogroup(postings.groupBy("held_by")).applyInArrow(_return_scores, _COUNTED)
