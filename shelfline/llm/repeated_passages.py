"""Removing passages that occur more than once in a corpus.

A passage is a run of 35 words or more. Each text is cut into reference blocks of 18 words, one behind the
other; any 35 words of a text hold one such block whole. All texts probe the index of reference blocks with
every run of 18 words. Around each hit the match is extended: the runs of 35 words that hold the hit are
looked up themselves, and those that occur elsewhere join up to maximal repeats.

Documents are dealt to blocks of bounded size. For each slice of the key space a block sends the distinct
keys of its texts in one row, and gets one bit back for each. A passage that very many documents share
is thus sent once a block, and no two documents are ever paired.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import batch_of
from shelfline.llm.word_runs import Words

PASSAGE = 35
REFERENCE = (PASSAGE + 1) // 2
_BLOCK_BYTES = 24_000_000
_PROBES, _PASSAGES, _CHECKS = 1, 2, 3  # seeds of independent hashes

_REQUEST = pa.schema([("block", pa.int32()), ("slice", pa.int32()), ("keys", pa.binary()), ("marks", pa.binary())])
_ANSWER = pa.schema([("asked_by", pa.int32()), ("slice", pa.int32()), ("found", pa.binary())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {({'int32': 'int', 'int64': 'long'}.get(str(f.type), f.type))}" for f in schema)


def _words_of(texts: pa.Table) -> Words:
    return Words([text.encode() for text in texts["text"].to_pylist()])


def _split(keys: np.ndarray, slices: int) -> np.ndarray:
    """Where each slice of the key space begins in ascending keys, and the end."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32), np.arange(slices + 1))


def _requests(texts: pa.Table, edges: np.ndarray, keys: np.ndarray, marks: np.ndarray) -> pa.Table:
    """One row for each slice that has keys."""
    block = texts["block"][0].as_py()
    rows = [(block, i, keys[low:high].tobytes(), marks[low:high].tobytes()) for i, (low, high) in enumerate(zip(edges, edges[1:])) if low < high]
    return pa.Table.from_batches([batch_of(rows, _REQUEST)])


def _probe(texts: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every run of 18 words in texts long enough for a passage: places, distinct keys, each run's key, and which keys are reference blocks."""
    words = _words_of(texts)
    places, values = words.runs(REFERENCE, _PROBES)
    sizes = np.repeat(np.diff(words.starts), np.diff(words.starts))
    long = sizes[places] >= PASSAGE
    places, values = places[long], values[long]
    keys, own = np.unique(values, return_inverse=True)
    reference = np.zeros(len(keys), bool)
    reference[own[(sizes - words.left)[places] % REFERENCE == 0]] = True
    return words, places, keys, own, reference


def _indexed(keys: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Which keys several blocks hold, one of them as a reference block."""
    _, own, times = np.unique(keys, return_inverse=True, return_counts=True)
    return (times > 1)[own] & (np.bincount(own, reference) > 0)[own]


def _shared(keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Which keys several blocks hold."""
    order = np.lexsort((checks, keys))
    same = (np.diff(keys[order]) == 0) & (np.diff(checks[order]) == 0)
    found = np.zeros(len(keys), bool)
    found[order] = np.append(same, False) | np.append(False, same)
    return found


def _gather(asked: pa.Table, key: str, mark: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys and marks that all blocks sent to a slice, and where those of each block after the first begin."""
    sent = asked["keys"].to_pylist()
    edges = np.cumsum([len(own) // np.dtype(key).itemsize for own in sent])[:-1]
    return np.frombuffer(b"".join(sent), key), np.frombuffer(b"".join(asked["marks"].to_pylist()), mark), edges


def _reply(asked: pa.Table, found: list[np.ndarray]) -> pa.Table:
    return pa.table([asked["block"], asked["slice"], pa.array([own.tobytes() for own in found], pa.binary())], schema=_ANSWER)


def _match_probes(asked: pa.Table) -> pa.Table:
    """A bit for each key of each block: whether it hits a reference block."""
    keys, reference, edges = _gather(asked, "<u4", "?")
    return _reply(asked, [np.packbits(own) for own in np.split(_indexed(keys, reference), edges)])


def _match_passages(asked: pa.Table) -> pa.Table:
    """Those keys of each block that another block holds too."""
    keys, checks, edges = _gather(asked, "<u8", "<u4")
    return _reply(asked, [own[shared] for own, shared in zip(np.split(keys, edges), np.split(_shared(keys, checks), edges))])


def _hits(answers: pa.Table, edges: np.ndarray) -> np.ndarray:
    """The bits that came back for the probes of a block."""
    bits = dict(zip(answers["slice"].to_pylist(), answers["found"].to_pylist()))
    parts = [np.unpackbits(np.frombuffer(bits[i], np.uint8), count=high - low) for i, (low, high) in enumerate(zip(edges, edges[1:])) if low < high]
    return np.concatenate([np.zeros(0, np.uint8), *parts]).astype(bool)


def _passages_around_hits(texts: pa.Table, answers: pa.Table, slices: int) -> pa.Table:
    """Ask for every run of 35 words that holds a hit."""
    words, places, keys, own, reference = _probe(texts)
    hit = _hits(answers, _split(keys, slices)) | reference & (np.bincount(own, minlength=len(keys)) > 1)
    before = np.zeros(len(words.left) + 1, np.int64)
    before[places[hit[own]] + 1] = 1
    before = np.cumsum(before)
    starts, values = words.runs(PASSAGE, _PASSAGES)
    near = before[starts + PASSAGE - REFERENCE + 1] > before[starts]
    distinct, first = np.unique(values[near], return_index=True)
    return _requests(texts, _split(distinct, slices), distinct, words.runs(PASSAGE, _CHECKS)[1][near][first].astype("<u4"))


def _remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Cut the repeated passages out of the texts of a block."""
    words = _words_of(texts)
    starts, values = words.runs(PASSAGE, _PASSAGES)
    elsewhere = np.frombuffer(b"".join(answers["found"].to_pylist()), "<u8")
    _, own, times = np.unique(values, return_inverse=True, return_counts=True)
    repeated = starts[(times > 1)[own] | np.isin(values, elsewhere)]
    change = np.zeros(len(words.left) + PASSAGE, np.int64)
    change[repeated] += 1
    change[repeated + PASSAGE] -= 1
    keep = np.cumsum(change) == 0
    rows = []
    for doc, text, low, high in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist(), words.starts, words.starts[1:]):
        kept = list(compress(text.encode().split(), keep[low:high]))
        rows.append((doc, high - low, high - low - len(kept), b" ".join(kept).decode()))
    return pa.Table.from_batches([batch_of(rows, _KEPT)])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word of ``docs`` (doc_id, text) that lies in a run of 35 words found anywhere else.

    The other place may be in the same document, and both lose the run. Words end at ASCII white space and
    are compared as they are. Returns doc_id, n_words, n_removed and kept, the other words joined by one
    space. Null texts count as empty; repeated rows are documents of their own, so they lose all their
    text if it has 35 words; other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    slices = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // _BLOCK_BYTES + 1)
    dealt = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).cast("int").alias("block"), "doc_id", "text")

    def probe(own: pa.Table) -> pa.Table:
        _, _, keys, _, reference = _probe(own)
        return _requests(own, _split(keys, slices), keys.astype("<u4"), reference)

    def extend(own: pa.Table, answers: pa.Table) -> pa.Table:
        return _passages_around_hits(own, answers, slices)

    blocks = dealt.groupBy("block")
    hits = blocks.applyInArrow(probe, _ddl(_REQUEST)).groupBy("slice").applyInArrow(_match_probes, _ddl(_ANSWER))
    passages = blocks.cogroup(hits.groupBy("asked_by")).applyInArrow(extend, _ddl(_REQUEST)).groupBy("slice").applyInArrow(_match_passages, _ddl(_ANSWER))
    return blocks.cogroup(passages.groupBy("asked_by")).applyInArrow(_remove, _ddl(_KEPT))
