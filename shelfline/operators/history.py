"""What changes over time: versions of a record, and shares beside those of the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import columns as C

_DAY = 86_400_000_000  # microseconds


def _runs(rows: DataFrame, group: list[str], order: list[str], first: Column, size: Column) -> DataFrame:
    """Join neighbouring rows with equal ``state``: one row for each unbroken run within a group, numbered from 1."""
    in_order = Window.partitionBy(*group).orderBy(*order)
    # The first row of a group has no row before it, whatever its state is.
    starts = F.row_number().over(in_order).eqNullSafe(1) | ~F.col("state").eqNullSafe(F.lag("state").over(in_order))
    numbered = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order).cast("int"))
    return numbered.groupBy(*group, "run").agg(F.min(first).alias("first"), F.sum(size).alias("size"), F.any_value("state").alias("state"))


def versions(captures: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Periods in which the captures of a key agree in ``values``; arrays, strings and numbers compare exactly.

    ``captures`` has the columns fetched_at and snapshot_id, and copies under one snapshot_id. Returns
    the key, version_no, valid_from, valid_to (null for the current version), is_current, n_captures and
    the values. A key's captures are first joined day by day, so that one with very many captures is
    dealt to many tasks; only the runs of each day meet in one.
    """
    day = F.floor(F.unix_micros("fetched_at") / F.lit(_DAY))
    rows = captures.select(key, day.alias("day"), "fetched_at", "snapshot_id", F.struct(*values).alias("state"))
    # Copies share their key and time, so this layout serves their removal and the windows of each day.
    rows = rows.repartition(key, "day").dropDuplicates([key, "day", "snapshot_id"])
    daily = _runs(rows, [key, "day"], ["fetched_at", "snapshot_id"], F.struct("fetched_at", "snapshot_id"), F.lit(1))
    found = _runs(daily, [key], ["first"], F.col("first"), F.col("size"))
    until = F.lead("first.fetched_at").over(Window.partitionBy(key).orderBy("run"))
    later = F.lead("run").over(Window.partitionBy(key).orderBy("run"))
    return found.select(
        key, F.col("run").alias("version_no"), F.col("first.fetched_at").alias("valid_from"), until.alias("valid_to"),
        later.isNull().alias("is_current"), F.col("size").alias("n_captures"), "state.*",
    )


def missing_shares(captures: DataFrame, missing: dict[str, Column], days: int = 7) -> DataFrame:
    """Per UTC day and field, the share of captures in which the field is missing, beside the days before.

    ``captures`` has the columns snapshot_id and fetched_at and may hold copies. ``missing`` gives a
    condition for each field. prior_share is taken over all captures of the ``days`` calendar days before
    together; days without captures count among them, and it is null if there were none.
    """
    flags = captures.select("snapshot_id", C.utc_day(F.col("fetched_at")).alias("day"), *(F.coalesce(flag, F.lit(False)).cast("long").alias(name) for name, flag in missing.items()))
    daily = flags.dropDuplicates(["snapshot_id"]).groupBy("day").agg(F.count("*").alias("captures"), *(F.sum(name).alias(name) for name in missing))
    fields = daily.unpivot(["day", "captures"], list(missing), "field", "missing")
    before = Window.partitionBy("field").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    return fields.select(
        "day", "field", "captures", "missing", (F.col("missing") / F.col("captures")).alias("missing_share"),
        (F.sum("missing").over(before) / F.sum("captures").over(before)).alias("prior_share"),
    )
