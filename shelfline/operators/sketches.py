"""Sketches kept for each day of arrival, so that a new day costs only its own rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import columns as C
from shelfline.operators import bronze as B


def daily_sketches(rows: DataFrame, path: str, groups: list[str], read: Callable[[DataFrame], DataFrame], sketch: Column) -> DataFrame:
    """One ``sketch`` for each day and group, kept in a table at ``path`` and brought up to date.

    ``rows`` has the column landed_at; ``read`` turns rows, with their ``day`` of arrival in UTC, into those
    to be sketched. Only rows from the newest stored day on are read, since that day may not have been
    over; nothing arrives on a day that has passed. Late captures count on the day they arrive.
    """
    spark = rows.sparkSession
    try:
        newest = spark.read.parquet(path).agg(F.max(F.unix_date("day"))).first()[0]
    except AnalysisException:
        newest = None
    if newest is not None:
        rows = rows.where(F.col("landed_at") >= F.timestamp_micros(F.lit(newest * 86_400_000_000)))
    daily = read(rows.withColumn("day", C.utc_day(F.col("landed_at")))).groupBy("day", *groups).agg(sketch.alias("sketch"))
    B.write_partitions(daily, path, ["day"])
    return spark.read.schema(daily.schema).parquet(path)
