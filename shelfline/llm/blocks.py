"""Looking up shared facts about the parts of texts, without a row for every word.

Documents are dealt to blocks. Each block asks once for each of its distinct keys (words, n-grams);
its requests are packed into one row per bucket, where a bucket is a slice of the key space. A bucket
answers the requests of all blocks, and each block joins the answers back to its documents. A very
frequent key is asked for once a block, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE = "block int, bucket int, payload binary"
MESSAGE_SCHEMA = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("payload", pa.binary())])


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts are dealt to blocks in compressed form, since they make up most of what is shuffled."""
    pack = zstandard.ZstdCompressor(3).compress
    for batch in batches:
        packed = pa.array([pack(text.encode()) for text in batch.column(2).to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], packed], names=["block", "doc_id", "text"])


def _texts_of(texts: pa.Table) -> list[str]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(text).decode() for text in texts["text"].to_pylist()]


def look_up(
    docs: DataFrame,
    ask: Callable[[list[str], int], list[bytes]],
    answer: Callable[[list[bytes]], list[bytes]],
    combine: Callable[[list[int], list[str], list[bytes]], pa.Table],
    schema: str,
) -> DataFrame:
    """Send the keys of ``docs`` (doc_id, text) through ``answer`` and back to their documents.

    ``ask(texts, buckets)`` gives a block's request to each bucket, ``answer(requests)`` one answer to
    each request to a bucket, and ``combine(doc_ids, texts, answers)`` the rows of a block, with the
    answers in the order of the buckets. ``ask`` must not depend on the order of texts. There are two
    blocks and two buckets for each shuffle partition, so set ``spark.sql.shuffle.partitions`` to suit
    the size of the input. Null texts count as empty.
    """
    size = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocked = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(size)).cast("int").alias("block"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    blocked = blocked.mapInArrow(_compress, "block int, doc_id long, text binary")

    def requests(texts: pa.Table) -> pa.Table:
        packed = ask(_texts_of(texts), size)
        return pa.table([texts["block"][:1].take(pa.array([0] * size)), pa.array(range(size), pa.int32()), pa.array(packed, pa.binary())], schema=MESSAGE_SCHEMA)

    def answers(asked: pa.Table) -> pa.Table:
        return pa.table([asked["block"], asked["bucket"], pa.array(answer(asked["payload"].to_pylist()), pa.binary())], schema=MESSAGE_SCHEMA)

    def rows(texts: pa.Table, answered: pa.Table) -> pa.Table:
        return combine(texts["doc_id"].to_pylist(), _texts_of(texts), answered.sort_by("bucket")["payload"].to_pylist())

    asked = blocked.groupBy("block").applyInArrow(requests, MESSAGE)
    return blocked.groupBy("block").cogroup(asked.groupBy("bucket").applyInArrow(answers, MESSAGE).groupBy("block")).applyInArrow(rows, schema)
