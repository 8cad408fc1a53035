"""Loose files of a folder as table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """path (within ``folder``), content and length of each file whose name matches ``pattern``, at any depth.

    As everywhere in Spark, files whose names start with '_' or '.' are not seen. The bytes are read
    only where ``content`` is used.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    start = len(root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toString()) + 2
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(folder)
    return files.select(F.col("path").substr(F.lit(start), F.length("path")).alias("path"), "content", "length")
