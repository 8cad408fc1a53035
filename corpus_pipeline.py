"""From raw documents to packed training sequences: rank, filter, remove duplicates, pack.

Every stage takes (spark, docs, sf_dir), with ``docs`` as the stage before left it, and returns a
DataFrame. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import near_duplicates, packing, quality_ranker, quality_rules
from shelfline.llm.tables import document_number, read_corpus_table
from shelfline.session import prepare, scratch_path


def _new_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    return max(docs.columns, key=len) + "_"


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document number is a doc_id of ``kept``."""
    number = _new_name(docs)
    return docs.withColumn(number, document_number()).join(kept.select(F.col("doc_id").alias(number)), number, "left_semi").select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id in every row, so that verdicts find their way back."""
    return docs.withColumn("doc_id", document_number())


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the preference ranking scores below its threshold."""
    prepare(spark)
    ranking = quality_ranker.train(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _keep(docs, quality_ranker.rank(_numbered(docs), ranking).where(F.col("score") >= ranking.threshold))


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far outside what is usual in their language and source."""
    prepare(spark)
    return _keep(docs, quality_rules.apply_rules(_numbered(docs)).where("kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one row of each document."""
    prepare(spark)
    kept = near_duplicates.near_duplicates(_numbered(docs)).where("kept").groupBy("doc_id").agg(F.count("*").alias("rows")).checkpoint()
    number = _new_name(docs)
    repeated = _keep(docs, kept.where("rows > 1")).withColumn(number, document_number()).dropDuplicates([number])
    return _keep(docs, kept.where("rows = 1")).union(repeated.select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences of 1024 tokens."""
    prepare(spark)
    return packing.pack(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_filter),
    ("near-duplicates", near_dedup),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written and read again by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
