"""Input tables with declared schemas.

Every input is read with its declared schema and checked against the file
schema: a missing column or a column of another type fails the read. Nothing
is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATEGORY_NODES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("list_order", T.IntegerType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

PRODUCT_PAGES = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

IMAGE_BLOBS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

BRONZE_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

ABOUT_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS = {
    "category_nodes": CATEGORY_NODES,
    "listing_pages": LISTING_PAGES,
    "product_pages": PRODUCT_PAGES,
    "image_blobs": IMAGE_BLOBS,
    "bronze_files": BRONZE_FILES,
    "about_files": ABOUT_FILES,
}


class SchemaMismatch(ValueError):
    pass


def table_path(root: str, name: str) -> str:
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: column {field.name!r} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    declared = SCHEMAS[name]
    path = table_path(root, name)
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)
