"""Reading the corpus tables, and small helpers that all operators of this package share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import prepare, scratch_path
from shelfline.sources.tables import table_path


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables documents, embeddings, pages and labels under ``root``."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the checkpoint folder and read back.

    For loops: a checkpoint would carry the constraints of all earlier rounds along in its plan.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(key: str, folds: int) -> Column:
    """A stable fold number of each row: the CRC-32 of the key's decimal text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_number() -> Column:
    """The doc_id, or for rows without one a number from 2^62 up that is made from the text."""
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return F.coalesce(F.col("doc_id").cast("long"), made)


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of an Arrow batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def batch_of(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch from tuples in the order of the schema's fields."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
