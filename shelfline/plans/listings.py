"""Jobs over listing captures: anchors, product links, canonical URLs, paging and link audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import columns as C
from shelfline.operators import links as L
from shelfline.operators import pages as P
from shelfline.operators import passes, sketches
from shelfline.plans import common
from shelfline.plans.common import Tables
from shelfline.session import scratch_path

LINK_COLUMNS = ["snapshot_id", "run_id", "category", "page_no", "link_pos", "href"]


def _captures(spark, root) -> DataFrame:
    return P.listing_captures(Tables(spark, root).listing_pages)


def seed_urls(spark: SparkSession, root: str, base: str = C.SEARCH_BASE) -> DataFrame:
    nodes = Tables(spark, root).category_nodes
    return nodes.select("category", "node_id", "list_order", F.concat(F.lit(base), F.col("node_id")).alias("search_url"))


def listing_links(spark: SparkSession, root: str) -> DataFrame:
    return L.listing_links(_captures(spark, root)).select(*LINK_COLUMNS)


def product_link_filter(spark: SparkSession, root: str) -> DataFrame:
    return L.product_links(L.listing_links(_captures(spark, root))).select(*LINK_COLUMNS)


def has_next_page(spark: SparkSession, root: str) -> DataFrame:
    return L.has_next_page(_captures(spark, root))


def canonical_url(spark: SparkSession, root: str) -> DataFrame:
    return L.canonical_urls(L.listing_links(_captures(spark, root)))


def product_id(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    linked = L.canonical_urls(L.listing_links(P.listing_captures(t.listing_pages))).select("url")
    captured = t.product_pages.select("url")
    urls = linked.unionByName(captured).where(F.col("url").isNotNull()).distinct()
    return urls.select("url", C.product_id(F.col("url")).alias("id"))


def listing_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return common.cutoff(Tables(spark, root)).select(
        "run_id", "category", "page_no", "snapshot_id", "n_anchors", "has_next", "used"
    )


def new_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.new_links(common.cutoff(t), common.legacy_seen(t)).select(
        "run_id", "category", "page_no", "link_pos", "href", "url", "id"
    )


_CAPTURES_AT_ONCE = 1000


def link_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every (new link, capture of its url) pair, with the capture's health and title presence.

    The pair count of a URL is its links times its captures. The captures of a
    URL with very many are dealt to parts, each of which meets all links of the
    URL, so that its pairs are made by many tasks.
    """
    t = Tables(spark, root)
    links = L.new_links(common.cutoff(t), common.legacy_seen(t)).drop("snapshot_id", "fetched_at")
    caps = P.product_usability(t.product_pages, probe_errors=True).select(
        "url", "snapshot_id", F.col("fetched_at").alias("capture_at"), "status", "has_title"
    )
    # One row for each URL with over a thousand captures: few, however large the table is.
    n_parts = F.ceil(F.count(F.lit(1)) / _CAPTURES_AT_ONCE).cast("int").alias("n_parts")
    dealt = F.broadcast(t.product_pages.groupBy("url").agg(n_parts).where("n_parts > 1"))
    links = links.join(dealt, "url", "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("n_parts", F.lit(1)) - 1)))
    caps = caps.join(dealt, "url", "left").withColumn("part", F.pmod(F.hash("snapshot_id"), F.coalesce("n_parts", F.lit(1))))
    return links.join(caps, ["url", "part"]).select(
        "run_id", "category", "page_no", "link_pos", "id", "snapshot_id",
        F.col("capture_at").alias("fetched_at"), "status", "has_title",
    )


def listing_depth(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import Window

    cut = common.cutoff(Tables(spark, root))
    w = Window.partitionBy("run_id", "category").orderBy("page_no")
    cut = cut.withColumn("prev_has_next", F.lag("has_next").over(w))
    agg = cut.groupBy("run_id", "category").agg(
        F.count(F.lit(1)).cast("int").alias("pages_kept"),
        F.count(F.when(F.col("used"), 1)).cast("int").alias("pages_used"),
        F.max(F.when(F.col("used"), F.col("page_no"))).alias("max_page_used"),
        F.min(F.when(~F.col("used"), F.struct("page_no", "prev_has_next"))).alias("_p"),
        F.max(F.struct("page_no", "has_next")).alias("_last"),
    )
    reason = (
        F.when(F.col("_p").isNull(), F.when(~F.col("_last.has_next"), "no_next").otherwise("captures_end"))
        .when(F.col("_p.prev_has_next") == F.lit(False), "no_next")
        .otherwise("no_anchors")
    )
    return agg.select("run_id", "category", "pages_kept", "pages_used", "max_page_used", reason.alias("stop_reason"))


def orphan_captures(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    linked = L.canonical_urls(L.listing_links(P.listing_captures(t.listing_pages))).select("url").distinct()
    caps = P.one_per_capture(t.product_pages.select("snapshot_id", "url", "fetched_at"))
    return (
        caps.join(linked, "url", "left_anti")
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("n_captures"), F.min("fetched_at").alias("first_fetched_at"))
    )


def url_variant_ids(spark: SparkSession, root: str) -> DataFrame:
    urls = L.canonical_urls(L.listing_links(_captures(spark, root))).select("url").distinct()
    coded = urls.select("url", C.dp_code(F.col("url")).alias("code")).where(F.col("code").isNotNull())
    grouped = coded.groupBy("code").agg(F.sort_array(F.collect_set("url")).alias("urls"))
    return grouped.where(F.size("urls") >= 2).select(
        "code",
        F.size("urls").alias("n_urls"),
        F.size(F.array_distinct(F.transform("urls", lambda u: C.product_id(u)))).alias("n_ids"),
        "urls",
    )


def collapsed_links(spark: SparkSession, root: str) -> DataFrame:
    links = L.product_links(L.listing_links(_captures(spark, root)))
    counts = links.groupBy("href").agg(F.count(F.lit(1)).alias("n_links"))
    url = C.canonical_url(F.col("href"))
    return counts.select("href", url.alias("url"), "n_links").where(~F.col("url").contains("/dp/")).select(
        "href", "url", C.product_id(F.col("url")).alias("id"), "n_links"
    )


def missing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    links = L.new_links(common.cutoff(t), common.legacy_seen(t))
    captured = t.product_pages.select("url").distinct()
    waiting = links.join(captured, "url", "left_anti")
    return waiting.groupBy("category", "id").agg(
        F.first("url").alias("url"),
        F.count(F.lit(1)).alias("n_links"),
        F.min("fetched_at").alias("first_fetched_at"),
    )


def approx_distinct_ids(spark: SparkSession, root: str, sketch_path: str | None = None) -> DataFrame:
    """Estimated number of distinct products linked per category, within 2 % in all but very rare cases.

    Each day of arrival has its own HyperLogLog sketch for each category, and the estimate merges them.
    With a lasting ``sketch_path``, only pages that arrived since the last call are parsed.
    """

    def linked_ids(pages: DataFrame) -> DataFrame:
        parsed = passes.listing_pass(pages.select("day", "category", "html"))
        return L.with_url(L.product_links(parsed.select("day", "category", F.explode("hrefs").alias("href"))))

    pages = Tables(spark, root).listing_pages
    path = sketch_path or scratch_path(spark, "linked-ids")
    daily = sketches.daily_sketches(pages, path, ["category"], linked_ids, F.hll_sketch_agg("id", 14))
    return daily.groupBy("category").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_ids"))


def capture_durations(spark: SparkSession, root: str) -> DataFrame:
    caps = P.one_per_capture(Tables(spark, root).listing_pages.select("snapshot_id", "run_id", "category", "fetched_at"))
    span = F.floor((F.unix_micros(F.max("fetched_at")) - F.unix_micros(F.min("fetched_at"))) / F.lit(1_000_000)).cast("bigint")
    per = caps.groupBy("run_id", "category").agg(
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"), span.alias("seconds")
    )
    per_run = caps.groupBy("run_id").agg(
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"), span.alias("seconds")
    ).select("run_id", F.lit(None).cast("string").alias("category"), "first_at", "last_at", "seconds")
    return per.unionByName(per_run)


def capture_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per run and category, page numbers from 1 to the last kept listing page that were never kept.

    A gap means a result page was never captured, so the paging cutoff skips
    over it; the collector should capture those pages again.
    """
    kept = L.kept_pages(P.listing_health(Tables(spark, root).listing_pages).select("snapshot_id", "run_id", "category", "page_no", "fetched_at"))
    per = kept.groupBy("run_id", "category").agg(
        F.min("page_no").alias("first_page"), F.max("page_no").alias("last_page"), F.collect_set("page_no").alias("_pages")
    )
    expected = F.when(F.col("last_page") >= 1, F.sequence(F.lit(1), F.col("last_page"))).otherwise(F.array())
    missing = F.array_except(expected, F.col("_pages"))
    return per.select(
        "run_id", "category", "first_page", "last_page",
        F.size("_pages").alias("pages_kept"), F.array_sort(missing).alias("missing_pages"),
    ).where(F.size("missing_pages") > 0)
