"""Jobs that start from a collector's output folder instead of prepared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import bronze as B
from shelfline.session import prepare, scratch_path
from shelfline.sources.folders import read_files

PRODUCTS = (
    "id string, url string, title string, price string, rating string, brand string, color string, extra array<string>, "
    "about_text string, image_bytes bigint, source_file string, category string"
)


def folder_import(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    """Load bronze CSV files, about texts and images under ``root`` into a silver table partitioned by category.

    The folder holds '<category>_bronze.csv' files at any depth, about_item/<id>.txt and
    images/<id>.jpg. A product that a category lists several times is taken from its first record,
    by file and then by position. Records without an id are skipped; about_text is '' and image_bytes
    null where there is no such file or an empty one. Only the categories that have a file are replaced.
    """
    prepare(spark)
    silver_path = silver_path or scratch_path(spark, "silver-products")
    files = read_files(spark, root, "*_bronze.csv").select(F.col("path").alias("file_name"), F.col("content").cast("string").alias("content"))
    fields = ["url", "title", "price", "rating", "brand", "color", "extra", "source_file"]
    products = (
        B.silver_rows(files).where(F.col("id").isNotNull())
        .groupBy("category", "id")
        .agg(F.min_by(F.struct(*fields), F.struct("source_file", "record_no")).alias("first"))
        .select("category", "id", "first.*")
    )
    texts = read_files(spark, root, "*.txt").where(F.col("path").rlike(r"\Aabout_item/[^/]*\z"))
    images = read_files(spark, root, "*.jpg").where(F.col("path").rlike(r"\Aimages/[^/]*\z") & (F.col("length") > 0))
    rows = products.join(texts.select(B.about_id(F.col("path")).alias("id"), F.col("content").cast("string").alias("text")), "id", "left").join(
        images.select(F.regexp_extract("path", r"(?s)\Aimages/(.*)\.jpg\z", 1).alias("id"), F.col("length").alias("image_bytes")), "id", "left"
    ).withColumn("about_text", F.coalesce("text", F.lit("")))
    columns = ["category", "id", *fields[:-1], "about_text", "image_bytes", "source_file"]
    B.replace_partitions(rows.select(*columns), silver_path, files.select(B.category_of(F.col("file_name")).alias("category")))
    return spark.read.schema(PRODUCTS).parquet(silver_path).select(*columns)
