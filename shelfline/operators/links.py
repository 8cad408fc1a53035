"""Listing links: anchors, product-link filter, canonical URLs, paging cutoff and new links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import columns as C

LINK_COLS = ["snapshot_id", "run_id", "category", "page_no", "link_pos", "href"]


def listing_links(captures: DataFrame) -> DataFrame:
    """One row per result anchor of each listing capture, numbered from 1 in document order."""
    return captures.select(
        "snapshot_id", "run_id", "category", "page_no", "fetched_at", F.posexplode("hrefs").alias("pos", "href")
    ).select(
        "snapshot_id", "run_id", "category", "page_no", (F.col("pos") + 1).alias("link_pos"), "href", "fetched_at"
    )


def is_product_href(href) -> "Column":
    """The raw href is non-empty and contains '/dp/' as written."""
    return href.isNotNull() & (href != "") & href.contains("/dp/")


def product_links(links: DataFrame) -> DataFrame:
    return links.where(is_product_href(F.col("href")))


def has_next_page(captures: DataFrame) -> DataFrame:
    return captures.select(
        "snapshot_id",
        F.coalesce(F.size("hrefs"), F.lit(0)).cast("int").alias("n_anchors"),
        F.coalesce("has_next", F.lit(False)).alias("has_next"),
    )


def with_url(links: DataFrame, origin: str = C.SHOP_ORIGIN) -> DataFrame:
    url = C.canonical_url(F.col("href"), origin)
    return links.withColumn("url", url).withColumn("id", C.product_id(F.col("url")))


def canonical_urls(links: DataFrame, origin: str = C.SHOP_ORIGIN) -> DataFrame:
    """One row per distinct product href: its canonical url and whether '/dp/' was lost."""
    hrefs = product_links(links).select("href").distinct()
    url = C.canonical_url(F.col("href"), origin)
    return hrefs.select("href", url.alias("url"), (~url.contains("/dp/")).alias("lost_dp"))


def kept_pages(captures: DataFrame) -> DataFrame:
    """One capture per (run_id, category, page_no): the latest fetched_at, ties the smallest snapshot_id."""
    w = Window.partitionBy("run_id", "category", "page_no").orderBy(F.col("fetched_at").desc(), F.col("snapshot_id").asc())
    return captures.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def listing_cutoff(captures: DataFrame) -> DataFrame:
    """Kept pages with n_anchors, has_next and used.

    A kept page is used when it has anchors and every earlier kept page of the
    run and category had anchors and an enabled next link.
    """
    pages = kept_pages(captures).withColumn(
        "n_anchors", F.coalesce(F.size("hrefs"), F.lit(0)).cast("int")
    ).withColumn("has_next", F.coalesce("has_next", F.lit(False)))
    before = Window.partitionBy("run_id", "category").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    ok_so_far = F.coalesce(F.bool_and((F.col("n_anchors") > 0) & F.col("has_next")).over(before), F.lit(True))
    return pages.withColumn("used", (F.col("n_anchors") > 0) & ok_so_far)


def used_page_links(cutoff: DataFrame, origin: str = C.SHOP_ORIGIN) -> DataFrame:
    """Product links on used pages with their canonical url and id."""
    used = cutoff.where("used")
    return with_url(product_links(listing_links(used)), origin)


def new_links(cutoff: DataFrame, seen: DataFrame, origin: str = C.SHOP_ORIGIN) -> DataFrame:
    """Product links on used pages whose id the category has not saved yet (repeats kept)."""
    links = used_page_links(cutoff, origin)
    fresh = links.join(seen.select("category", "id"), ["category", "id"], "left_anti")
    return fresh.select("run_id", "category", "page_no", "link_pos", "href", "url", "id", "snapshot_id", "fetched_at")
