"""Jobs over the legacy bronze CSV files and about-text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import bronze as B
from shelfline.plans.common import Tables
from shelfline.session import scratch_path

SILVER_SCHEMA = (
    "source_file string, record_no int, id string, url string, title string, price string, rating string, "
    "brand string, color string, extra array<string>, header_extra array<string>, category string"
)
SILVER_COLUMNS = [
    "category", "source_file", "record_no", "id", "url", "title", "price", "rating", "brand", "color",
    "extra", "header_extra",
]


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return B.csv_scan(Tables(spark, root).bronze_files)


def seen_ids(spark: SparkSession, root: str) -> DataFrame:
    return B.seen_ids(Tables(spark, root).bronze_files)


def promote_bronze(spark: SparkSession, root: str, silver_path: str) -> DataFrame:
    """Promote legacy bronze files into a silver table partitioned by category.

    Only the partitions of categories with a file are replaced. The
    first ten rows in a defined order are shown as a preview.
    """
    B.write_silver(Tables(spark, root).bronze_files, silver_path)
    out = spark.read.schema(SILVER_SCHEMA).parquet(silver_path).select(*SILVER_COLUMNS)
    B.preview(out).show(10, truncate=False)
    return out


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    return promote_bronze(spark, root, scratch_path(spark, "silver-legacy"))


def all_categories(spark: SparkSession, root: str) -> DataFrame:
    return B.named_records(Tables(spark, root).bronze_files)


def preview(spark: SparkSession, root: str) -> DataFrame:
    return B.preview(B.silver_rows(Tables(spark, root).bronze_files))


def ragged_records(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Records whose field count differs from their header, written to a quarantine table apart from silver."""
    path = quarantine_path or scratch_path(spark, "bronze-quarantine")
    B.ragged_records(Tables(spark, root).bronze_files).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def legacy_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    return B.legacy_duplicate_ids(Tables(spark, root).bronze_files)


def id_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return B.id_integrity_check(B.silver_rows(Tables(spark, root).bronze_files))


def about_text_import(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return B.about_text_import(B.seen_ids(t.bronze_files), t.about_files)
