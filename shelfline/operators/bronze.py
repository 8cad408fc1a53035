"""Legacy bronze CSV files: records, silver rows, seen ids and audits.

Each ``bronze_files`` row is one whole CSV file. Files are tokenised inside
Arrow-batched tasks with Python's ``csv`` module (RFC 4180: doubled quotes,
quoted commas and line breaks), so every file keeps its own header and no
overflow field is lost. Everything after tokenising is native Spark.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions import columns as C

RECORDS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("header", T.ArrayType(T.StringType())),
])


_RECORDS_AT_ONCE = 1000


def _file_records(name: str, text: str):
    """(source_file, record_no, fields, header) of each record of one file, as they are read."""
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    header = next(records, None)
    if header:
        yield name, 0, header, header
    for number, fields in enumerate(records, 1):
        yield name, number, fields, header


def _tokenise(batches):
    """Records in short batches, so that a task holds few of them at a time, however long its files are."""
    csv.field_size_limit(sys.maxsize)  # a worker's default rejects fields over 131,072 characters
    schema = pa.schema([("source_file", pa.string()), ("record_no", pa.int32()), ("fields", pa.list_(pa.string())), ("header", pa.list_(pa.string()))])
    files = ((name.as_py(), text.as_py()) for batch in batches for name, text in zip(batch.column("file_name"), batch.column("content")))
    records = (record for name, text in files if text for record in _file_records(name, text))
    for rows in itertools.batched(records, _RECORDS_AT_ONCE):
        yield pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*rows), schema)], schema=schema)


def category_of(file_name):
    """Category from a path ending in '<category>_bronze.csv'."""
    last = F.element_at(F.split(file_name, "/", -1), -1)
    return F.regexp_replace(last, r"_bronze\.csv\z", "")


def csv_records(bronze_files: DataFrame) -> DataFrame:
    """One row per CSV record of every file (record_no 0 is the header), with the file's header."""
    return bronze_files.select("file_name", "content").mapInArrow(_tokenise, RECORDS)


def csv_scan(bronze_files: DataFrame) -> DataFrame:
    return csv_records(bronze_files).select("source_file", "record_no", "fields")


def silver_rows(bronze_files: DataFrame) -> DataFrame:
    """Records after the header as silver rows: the first seven fields as written, the rest as lists."""
    recs = csv_records(bronze_files).where(F.col("record_no") > 0)
    f = F.col("fields")
    cols = [F.nullif(F.get(f, i), F.lit("")).alias(name) for i, name in enumerate(C.BASE_FIELDS)]
    return recs.select(
        category_of(F.col("source_file")).alias("category"),
        "source_file",
        "record_no",
        *cols,
        F.slice(f, 8, 1 << 30).alias("extra"),
        F.slice(F.col("header"), 8, 1 << 30).alias("header_extra"),
    )


def seen_ids(bronze_files: DataFrame) -> DataFrame:
    """Distinct (category, id) of legacy records; id is the first field as exact text, empty skipped."""
    recs = csv_records(bronze_files).where(F.col("record_no") > 0)
    return (
        recs.select(category_of(F.col("source_file")).alias("category"), F.get(F.col("fields"), 0).alias("id"))
        .where(F.col("id").isNotNull() & (F.col("id") != ""))
        .distinct()
    )


def named_records(bronze_files: DataFrame) -> DataFrame:
    """Every record after the header with a header-name -> field map (a repeated name keeps the later position)."""
    recs = csv_records(bronze_files).where(F.col("record_no") > 0)
    n = F.least(F.size("header"), F.size("fields"))
    pairs = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.struct(F.element_at("header", i).alias("label"), F.element_at("fields", i).alias("value")),
    )
    # Last position wins for a repeated name, as in the facts fold, but names are kept verbatim.
    keys = F.array_distinct(F.transform(pairs, lambda p: p["label"]))
    entries = F.transform(
        keys,
        lambda k: F.struct(k.alias("key"), F.element_at(F.filter(pairs, lambda p: p["label"] == k), -1)["value"].alias("value")),
    )
    named = F.when(n > 0, F.map_from_entries(entries)).otherwise(F.create_map().cast("map<string,string>"))
    return recs.select(
        category_of(F.col("source_file")).alias("category"),
        "source_file",
        "record_no",
        F.get(F.col("fields"), 0).alias("id"),
        named.alias("named"),
    )


def ragged_records(bronze_files: DataFrame) -> DataFrame:
    recs = csv_records(bronze_files).where(F.col("record_no") > 0)
    return recs.where(F.size("fields") != F.size("header")).select(
        "source_file",
        "record_no",
        F.get(F.col("fields"), 0).alias("id"),
        F.size("fields").alias("n_fields"),
        F.size("header").alias("n_header"),
    )


def legacy_duplicate_ids(bronze_files: DataFrame) -> DataFrame:
    recs = csv_records(bronze_files).where(F.col("record_no") > 0)
    return (
        recs.select(category_of(F.col("source_file")).alias("category"), F.get(F.col("fields"), 0).alias("id"), "source_file")
        .where(F.col("id").isNotNull() & (F.col("id") != ""))
        .groupBy("category", "id")
        .agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct("source_file").alias("n_files"))
        .where(F.col("n_records") >= 2)
    )


def id_integrity_check(silver: DataFrame) -> DataFrame:
    expected = F.when(F.col("url").isNotNull(), C.product_id(F.col("url")))
    return silver.where(F.col("url").isNull() | ~F.col("id").eqNullSafe(expected)).select(
        "source_file", "record_no", "id", "url", expected.alias("expected_id")
    )


def preview(silver: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` silver rows by category, id (nulls last), source_file, record_no."""
    return silver.orderBy(
        F.col("category").asc(), F.col("id").asc_nulls_last(), F.col("source_file").asc(), F.col("record_no").asc()
    ).limit(n).select("category", "id", "source_file", "record_no", "title")


def about_id(file_name):
    """Id of an 'about_item/<id>.txt' path: the file name without its extension."""
    last = F.element_at(F.split(file_name, "/", -1), -1)
    return F.regexp_replace(last, r"\.txt\z", "")


def about_text_import(seen: DataFrame, about_files: DataFrame) -> DataFrame:
    """Attach each legacy product's about text; '' when the file is missing."""
    about = about_files.where(F.col("file_name").rlike(r"(^|/)about_item/[^/]*\.txt\z")).select(
        about_id(F.col("file_name")).alias("id"), F.col("content").alias("about_text")
    )
    # One file per id is expected; keep a deterministic one should a path repeat under other folders.
    about = about.groupBy("id").agg(F.max("about_text").alias("about_text"))
    return seen.join(about, "id", "left").select(
        "category",
        "id",
        F.coalesce("about_text", F.lit("")).alias("about_text"),
        F.col("about_text").isNotNull().alias("has_file"),
    )


def replace_partitions(rows: DataFrame, path: str, owned: DataFrame) -> None:
    """Write ``rows`` partitioned by the columns of ``owned``, replacing only the partitions they fall into.

    Partitions listed in ``owned`` that get no row are emptied.
    """
    keys = owned.columns
    stale = owned.distinct().join(rows.select(*keys).distinct(), keys, "left_anti").collect()
    write_partitions(rows, path, keys)
    empty_partitions(rows.sparkSession, path, rows.schema, [row.asDict() for row in stale])


def write_partitions(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Write ``rows`` partitioned by ``keys``, replacing only the partitions they fall into."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, stale: list[dict[str, str]]) -> None:
    """Replace the named partitions of a table by ones without rows."""
    for values in stale:
        empty = spark.createDataFrame([], schema).drop(*values)
        empty.write.mode("overwrite").parquet(partition_path(path, values, spark))


def partition_path(path: str, values: dict[str, str], spark: SparkSession) -> str:
    """The folder of one partition under ``path``, named by Spark's own rules."""
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    return "/".join([path.rstrip("/"), *(escape(column, value) for column, value in values.items())])


def write_silver(bronze_files: DataFrame, path: str) -> None:
    """Write the silver rows of ``bronze_files``, replacing the partitions of all categories that have a file."""
    replace_partitions(silver_rows(bronze_files), path, bronze_files.select(category_of(F.col("file_name")).alias("category")))
