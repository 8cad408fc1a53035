"""BPE encoding through a table of distinct words, and decoding through a table of pieces.

For tokenizers that drop white space, a text's ids are the ids of its words one after the other. So
each distinct word of the corpus is encoded once, and its ids are joined back to every place where
the word stands.
"""

from __future__ import annotations

from functools import cache
from itertools import chain
from zlib import crc32

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfline.llm.blocks import look_up
from shelfline.llm.tokenizer_files import default_path, load_tokenizer

_ENCODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.string()), ("decoded", pa.string())])
_AT_ONCE = 20_000


@cache
def _tokenizer(path: str):
    tokenizer = load_tokenizer(path)
    if tokenizer.decoder is not None:
        raise ValueError(f"{path}: only tokenizers without a decoder can be decoded piece by piece")
    return tokenizer


@cache
def _pieces(path: str) -> dict[str, str]:
    """The piece of each id, by the id's decimal text."""
    return {str(number): piece for piece, number in _tokenizer(path).get_vocab(with_added_tokens=True).items()}


def _words_by_bucket(texts: list[str], buckets: int) -> list[list[bytes]]:
    """The block's distinct words, ascending. Words end at ASCII white space; the tokenizer splits them further."""
    by_bucket: list[list[bytes]] = [[] for _ in range(buckets)]
    for word in sorted(set(chain.from_iterable(text.encode().split() for text in texts))):
        by_bucket[crc32(word) % buckets].append(word)
    return by_bucket


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every row of ``docs`` (doc_id, text): doc_id, n_tokens, ids, decoded.

    ``ids`` are decimal numbers joined by one space. ``tokenizer`` is the path of a file of the
    tokenizers library that drops white space and has no decoder, present on every machine; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. No special tokens are added; their
    strings in a text become their ids, and decoding keeps them. Null and empty texts have no ids.
    Repeated rows are kept, and other columns of ``docs`` are ignored.
    """
    path = tokenizer or default_path("word_bpe_49k.json")

    def ask(texts: list[str], buckets: int) -> list[bytes]:
        pack = zstandard.ZstdCompressor(3).compress
        return [pack(b" ".join(words)) for words in _words_by_bucket(texts, buckets)]

    def answer(requests: list[bytes]) -> list[bytes]:
        unpack, pack = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor(3).compress
        asked = [unpack(request).split() for request in requests]
        distinct = list(set(chain.from_iterable(asked)))
        ids: dict[bytes, bytes] = {}
        for at in range(0, len(distinct), _AT_ONCE):
            words = distinct[at : at + _AT_ONCE]
            coded = _tokenizer(path).encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
            ids.update((word, " ".join(map(str, c.ids)).encode()) for word, c in zip(words, coded))
        return [pack(b"\n".join(map(ids.__getitem__, words))) for words in asked]

    def combine(doc_ids: list[int], texts: list[str], answers: list[bytes]) -> pa.Table:
        unpack, piece = zstandard.ZstdDecompressor().decompress, _pieces(path)
        ids: dict[bytes, str] = {}
        decoded: dict[bytes, str] = {}
        for words, packed in zip(_words_by_bucket(texts, len(answers)), answers):
            for word, numbers in zip(words, unpack(packed).decode().split("\n")):
                own = numbers.split()
                ids[word] = "".join(f" {number}" for number in own)
                decoded[word] = "".join(f" {piece[number]}" for number in own)
        rows = []
        for doc, text in zip(doc_ids, texts):
            words = text.encode().split()
            numbers = "".join(map(ids.__getitem__, words))
            rows.append((doc, numbers.count(" "), numbers[1:], "".join(map(decoded.__getitem__, words))[1:]))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), _ENCODED)], schema=_ENCODED) if rows else _ENCODED.empty_table()

    return look_up(docs, ask, answer, combine, "doc_id long, n_tokens long, ids string, decoded string")
