"""From new links to saved products: first success per product, per-category cap, saved rows.

The order is part of the meaning: seen ids, page health and the title gate
all apply before the cap, because only saved products use quota.

Skew: one URL may own a large share of all captures. Captures are reduced to
one row per URL (its earliest usable capture) with a partially aggregated
``groupBy`` before they meet the links, so no join ever pairs a hot URL's
links with all of its captures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators import pages as P
from shelfline.session import checkpoint_root, scratch_path

SAVED_COLS = [
    "category", "id", "url", "title", "price", "rating", "brand", "color", "facts",
    "about_text", "image_url", "fetched_at", "run_id",
]


def first_usable(usability: DataFrame) -> DataFrame:
    """Per URL, its earliest usable capture (ties: smallest snapshot_id)."""
    best = F.min(F.struct("fetched_at", "snapshot_id"))
    return (
        usability.where("usable")
        .groupBy("url")
        .agg(best.alias("_b"))
        .select("url", F.col("_b.snapshot_id").alias("snapshot_id"), F.col("_b.fetched_at").alias("capture_at"))
    )


def first_success(links: DataFrame, usable_first: DataFrame, keys=("run_id", "category", "id")) -> DataFrame:
    """Per (run, category, id): the first link (page_no, link_pos) whose url has a usable capture."""
    joined = links.select(*keys, "url", "page_no", "link_pos").join(usable_first, "url", "inner")
    first = F.min(F.struct("page_no", "link_pos", "url", "snapshot_id"))
    return (
        joined.groupBy(*keys)
        .agg(first.alias("_f"))
        .select(
            *keys,
            F.col("_f.url").alias("url"),
            F.col("_f.page_no").alias("page_no"),
            F.col("_f.link_pos").alias("link_pos"),
            F.col("_f.snapshot_id").alias("snapshot_id"),
        )
    )


def category_cap(successes: DataFrame, n: int | None = 20, group=("run_id", "category")) -> DataFrame:
    """Number each group's successes from 1 by (page_no, link_pos) as save_no; keep save_no <= n.

    ``n=None`` means no cap. Spark plans the ranking filter as a
    ``WindowGroupLimit`` on both sides of the shuffle, so only n rows per group
    and task are shuffled even for a very large category.
    """
    w = Window.partitionBy(*group).orderBy("page_no", "link_pos")
    numbered = successes.withColumn("save_no", F.row_number().over(w))
    if n is None:
        return numbered
    if n <= 0:
        return numbered.where(F.lit(False))
    return numbered.where(F.col("save_no") <= n)


def capture_fields(wanted: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Extracted, overridden fields of the captures whose snapshot_id is in ``wanted``.

    Only these captures are parsed: the product table is semi-joined with the
    wanted ids first (a small build side that adaptive execution broadcasts).
    """
    pages = product_pages.join(wanted.select("snapshot_id").distinct(), "snapshot_id", "left_semi")
    return P.apply_overrides(P.product_fields(P.product_parsed(pages, usable_only=True))).drop("url", "id")


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, so a plan used twice runs its Python passes once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Cut lineage with a table of the rows, whose size Spark then knows.

    So a join with captured pages sends few rows to the pages, and shuffles the pages only for many rows.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_rows(chosen: DataFrame, product_pages: DataFrame, extra=("run_id",)) -> DataFrame:
    """Attach extracted fields to chosen (category, id, url, snapshot_id, ...) rows.

    ``chosen`` feeds both the semi-join and the final join; it is stored first so
    the passes behind it run once.
    """
    chosen = stored(chosen)
    fields = capture_fields(chosen, product_pages)
    return attach_fields(chosen, fields, extra)


def attach_fields(chosen: DataFrame, fields: DataFrame, extra=("run_id",)) -> DataFrame:
    return chosen.join(fields, "snapshot_id", "inner").select(
        "category", "id", "url", "title", "price", "rating", "brand", "color", "facts",
        "about_text", "image_url", "fetched_at", *extra,
    )
