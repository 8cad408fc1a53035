"""Near-duplicate documents by MinHash.

A document's five-word shingles are reduced to many universal-hash minima. Documents that agree on
all minima of one band meet in a bucket. Within buckets, documents whose signatures agree are linked
into families: first with the bucket's hub, the member that shares most buckets with others, then
with each other where that leaves a bucket unconnected. Within a family, pairs are confirmed on their
full shingle sets. Connected components of the confirmed links are the groups. Each task returns only
as many links as connect its documents, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.shingles import shingle_set
from shelfline.llm.tables import batch_of, document_number, rows_of

BANDS, ROWS = 50, 6
PERCENT = 75
#: Signatures of sets at the threshold agree on 75 % of 300 minima, give or take 2.5 %; five such deviations are allowed.
_LEAST_AGREEMENT = 0.625
_TILE_ROWS = 4000
_TILE_SHINGLES = 2_000_000
_draw = np.random.default_rng(20_011)
_A = _draw.integers(0, 1 << 31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_B = _draw.integers(0, 1 << 32, BANDS * ROWS).astype(np.uint32)
_SKETCH = pa.schema([("given_id", pa.int64()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])
_SET = pa.schema([("shingles", pa.binary()), ("signature", pa.binary())])
_PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over a set that is not empty."""
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 128):
        values = shingles[at : at + 128].astype(np.uint32)[:, None] * _A
        values += _B
        np.minimum(low, values.min(0), out=low)
    return low


def _signature(low: np.ndarray) -> bytes:
    """One byte of each minimum. High bytes of minima are mostly zero, so it is one from the middle."""
    return (low >> np.uint32(4)).astype(np.uint8).tobytes()


def sketch(text: str | None) -> tuple[int, bytes | None, list[int] | None, bytes | None]:
    """Size and digest of the text's shingle set, a key for each band, and one byte of each minimum."""
    shingles = shingle_set(text)
    if not len(shingles):
        return 0, None, None, None
    low = minima(shingles)
    bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(low.reshape(BANDS, ROWS))]
    return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands, _signature(low)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch_of(((given, doc, *sketch(text)) for given, doc, text in rows_of(batch)), _SKETCH)


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = map(shingle_set, batch.column(2).to_pylist())
        rows = ((s.tobytes(), _signature(minima(s))) for s in sets)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *batch_of(rows, _SET).columns, batch.column(3)], names=["family", "doc_id", *_SET.names, "parts"])


def agreeing(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the other signatures agree with one well enough for similar sets."""
    return np.count_nonzero(others == one, axis=1) >= _LEAST_AGREEMENT * len(one)


def sets_overlap(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether 100 * intersection size >= 75 * union size, for ascending arrays without repeats."""
    if 100 * min(len(x), len(y)) < PERCENT * max(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= PERCENT * (len(both) - shared)


def _hub_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Members of buckets whose signature agrees with that of the bucket's hub.

    The hub is the member with most company over all its buckets, then the one with the smallest id.
    """
    company = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    hubs = (
        members.join(company, "doc_id")
        .groupBy("key")
        .agg(F.max(F.struct("company", (-F.col("doc_id")).alias("least"))).alias("hub"))
        .select("key", (-F.col("hub.least")).alias("hub"))
        .checkpoint()
    )
    pairs = members.join(hubs, "key").where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct().checkpoint()
    signature = texts.select("doc_id", "signature")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in (2, 3))
            passed = pa.array(np.count_nonzero(x == y, axis=1) >= _LEAST_AGREEMENT * BANDS * ROWS)
            yield pa.RecordBatch.from_arrays([column.filter(passed) for column in batch.columns[:2]], schema=_PAIR)

    return pairs.join(signature.toDF("a", "x"), "a").join(signature.toDF("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def _tiles(rows: DataFrame, group: str, parts: Column, *columns: str) -> GroupedData:
    """Split each group into parts, and bring each two parts together as one group (group, i, j) of rows with their ``part``."""
    return (
        rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(group, F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "doc_id", "part", *columns)
        .groupBy(group, "i", "j")
    )


def _linked(key: tuple, tile: pa.Table, component: np.ndarray, test: Callable[[int, int], bool]) -> pa.Table:
    """Links across the two parts of a tile, as few as connect what the test connects.

    Pairs are tested if their signatures agree and nothing has connected them before.
    """
    doc, part = tile["doc_id"].to_numpy(), tile["part"].to_numpy()
    signature = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8).reshape(len(doc), -1)
    component, found = component.copy(), []
    right = np.flatnonzero(part == key[2].as_py())
    for i in np.flatnonzero(part == key[1].as_py()):
        others = right[component[right] != component[i]]
        for j in others[agreeing(signature[i], signature[others])]:
            if component[i] != component[j] and test(i, j):
                component[component == component[j]] = component[i]
                found.append((doc[i], doc[j]))
    return pa.Table.from_batches([batch_of(found, _PAIR)])


def _link_by_signature(key: tuple, tile: pa.Table) -> pa.Table:
    return _linked(key, tile, tile["component"].to_numpy(), lambda i, j: True)


def _link_by_sets(key: tuple, tile: pa.Table) -> pa.Table:
    sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"].to_pylist()]
    return _linked(key, tile, np.arange(len(sets)), lambda i, j: sets_overlap(sets[i], sets[j]))


def _families(members: DataFrame, texts: DataFrame) -> DataFrame:
    """node and component: texts connected by agreeing signatures within buckets."""
    links = _hub_links(members, texts).checkpoint()
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = members.where("size > 2").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).checkpoint()
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key").checkpoint()
    rest = placed.join(mixed, "key").join(texts.select("doc_id", "signature"), "doc_id")
    more = _tiles(rest, "key", F.ceil(F.col("size") / _TILE_ROWS).cast("int"), "component", "signature").applyInArrow(_link_by_signature, "a long, b long")
    return connected_components(groups.union(more))


def _confirmed(families: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between texts of a family whose full shingle sets overlap enough, as few as connect them."""
    named = families.select("node", "component").union(families.select("component", "component").distinct()).toDF("doc_id", "family")
    sized = named.join(texts.select("doc_id", "n_shingles"), "doc_id").checkpoint()
    parts = sized.groupBy("family").agg(F.ceil(F.sum("n_shingles") / _TILE_SHINGLES).cast("int").alias("parts")).checkpoint()
    placed = sized.join(parts, "family").select("doc_id", "family", "parts")
    sets = docs.join(placed, "doc_id").select("family", "doc_id", "text", "parts").mapInArrow(_set_batches, "family long, doc_id long, shingles binary, signature binary, parts int")
    return _tiles(sets, "family", F.col("parts"), "shingles", "signature").applyInArrow(_link_by_sets, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose shingle sets overlap by 75 % or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept (true
    for that document). Null texts and texts without words link with nothing. Repeated rows are kept
    and fall into one component; other columns of ``docs`` are ignored. Rows without a doc_id are
    grouped by a number made from their text, which is larger than usual ids: they are kept, with that
    number as component_id, only if their group has no smaller id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("given_id"), document_number().alias("doc_id"), "text")
    sketches = docs.mapInArrow(_sketch_batches, "given_id long, doc_id long, n_shingles long, set_id binary, bands array<long>, signature binary").checkpoint()
    texts = (  # equal sets once, under their smallest document
        sketches.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "signature")).alias("first"))
        .select("set_id", "first.*")
        .checkpoint()
    )
    keyed = texts.select("doc_id", F.explode("bands").alias("key"))
    buckets = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    members = keyed.join(buckets, "key").checkpoint()

    groups = connected_components(_confirmed(_families(members, texts), texts, docs))

    named = texts.select("set_id", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("set_id", F.coalesce("component", "doc_id").alias("component_id")).checkpoint()
    return (
        sketches.select("given_id", "doc_id", "n_shingles", "set_id")
        .join(named, "set_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select(F.col("given_id").alias("doc_id"), "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )
