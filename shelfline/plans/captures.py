"""Jobs over captured pages: scans, health, title gate, field extraction and capture audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import columns as C
from shelfline.operators import pages as P
from shelfline.plans.common import Tables


def page_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per capture of both page tables, with declared schemas and html length."""
    t = Tables(spark, root)
    listing = P.one_per_capture(
        t.listing_pages.select(
            F.lit("listing").alias("kind"), "snapshot_id", "run_id", "category", "page_no",
            F.lit(None).cast("string").alias("url"), "fetched_at", "landed_at",
            F.char_length("html").alias("html_chars"),
        )
    )
    product = P.one_per_capture(
        t.product_pages.select(
            F.lit("product").alias("kind"), "snapshot_id", F.lit(None).cast("string").alias("run_id"),
            F.lit(None).cast("string").alias("category"), F.lit(None).cast("int").alias("page_no"),
            "url", "fetched_at", "landed_at", F.char_length("html").alias("html_chars"),
        )
    )
    return listing.unionByName(product)


def page_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    listing = P.listing_health(t.listing_pages).select(F.lit("listing").alias("kind"), "snapshot_id", "status")
    product = P.product_health(t.product_pages).select(F.lit("product").alias("kind"), "snapshot_id", "status")
    return listing.unionByName(product)


def _parsed(spark, root, usable_only=False):
    return P.product_parsed(Tables(spark, root).product_pages, usable_only=usable_only)


def title_gate(spark: SparkSession, root: str) -> DataFrame:
    titles = P.product_titles(Tables(spark, root).product_pages, usable_only=True)
    return P.kept(titles).select("snapshot_id", "url", "fetched_at", F.col("title_raw").alias("title"))


def interstitial_flag(spark: SparkSession, root: str) -> DataFrame:
    from shelfline.operators import passes

    t = Tables(spark, root)
    # A qualifying button needs 'a-button-text' in its class; only a numeric character
    # reference could spell it otherwise. Pages without either cannot qualify and are not parsed.
    html = F.col("html")
    gate = html.contains("a-button-text") | html.contains("&#")
    lp = t.listing_pages.where(html.isNotNull()).withColumn("_parse", gate)
    pp = t.product_pages.where(html.isNotNull()).withColumn("_parse", gate)
    listing = P.one_per_capture(passes.listing_pass(lp, parse_col="_parse"))
    product = P.one_per_capture(passes.product_pass(pp, parse_col="_parse"))
    return listing.select(
        F.lit("listing").alias("kind"), "snapshot_id", P.interstitial_flag(F.col("buttons")).alias("interstitial")
    ).unionByName(
        product.select(
            F.lit("product").alias("kind"), "snapshot_id", P.interstitial_flag(F.col("buttons")).alias("interstitial")
        )
    )


def _kept_fields(spark, root) -> DataFrame:
    return P.product_fields(P.kept(_parsed(spark, root, usable_only=True)))


def product_record(spark: SparkSession, root: str) -> DataFrame:
    return _kept_fields(spark, root).select("snapshot_id", *C.BASE_FIELDS)


def facts_override(spark: SparkSession, root: str) -> DataFrame:
    return P.apply_overrides(_kept_fields(spark, root)).select("snapshot_id", *C.BASE_FIELDS, "facts")


def facts_map(spark: SparkSession, root: str) -> DataFrame:
    return _kept_fields(spark, root).select("snapshot_id", F.col("raw_facts").alias("facts"))


def _all_parsed(spark, root) -> DataFrame:
    return _parsed(spark, root).where(F.col("status") != "missing")


def extract_title(spark: SparkSession, root: str) -> DataFrame:
    titles = P.product_titles(Tables(spark, root).product_pages).where(F.col("status") != "missing")
    return titles.select("snapshot_id", C.title_value(F.col("title_raw")).alias("title"))


def extract_price(spark: SparkSession, root: str) -> DataFrame:
    return _all_parsed(spark, root).select(
        "snapshot_id", C.price_value(F.col("price_whole"), F.col("price_fraction"), F.col("price_symbol")).alias("price")
    )


def extract_rating(spark: SparkSession, root: str) -> DataFrame:
    return _all_parsed(spark, root).select("snapshot_id", C.rating_value(F.col("rating_raw")).alias("rating"))


def extract_brand(spark: SparkSession, root: str) -> DataFrame:
    return _all_parsed(spark, root).select("snapshot_id", C.brand_value(F.col("brand_raw")).alias("brand"))


def extract_color(spark: SparkSession, root: str) -> DataFrame:
    return _all_parsed(spark, root).select("snapshot_id", C.color_value(F.col("color_raw")).alias("color"))


def node_text(spark: SparkSession, root: str) -> DataFrame:
    """Node text of every element with class token 'a-list-item', numbered in document order."""
    return _all_parsed(spark, root).select("snapshot_id", F.posexplode("list_items").alias("p", "text")).select(
        "snapshot_id", (F.col("p") + 1).alias("pos"), "text"
    )


def extract_facts(spark: SparkSession, root: str) -> DataFrame:
    return _all_parsed(spark, root).select("snapshot_id", F.col("fact_pairs").alias("pairs"))


def fact_key(spark: SparkSession, root: str) -> DataFrame:
    labels = _all_parsed(spark, root).select(F.explode("fact_pairs.label").alias("label")).distinct()
    return labels.select("label", C.fact_key(F.col("label")).alias("key"))


def extract_about(spark: SparkSession, root: str) -> DataFrame:
    return _all_parsed(spark, root).select("snapshot_id", C.about_value(F.col("bullets")).alias("about_text"))


def first_json_key(spark: SparkSession, root: str) -> DataFrame:
    return (
        _all_parsed(spark, root)
        .where(F.col("image_dynamic").isNotNull())
        .select("snapshot_id", F.col("image_dynamic").alias("raw"), F.col("image_dynamic_key").alias("first_key"))
    )


def extract_image_url(spark: SparkSession, root: str) -> DataFrame:
    return _all_parsed(spark, root).select(
        "snapshot_id",
        C.image_url_value(F.col("image_hires"), F.col("image_src"), F.col("image_dynamic_key")).alias("image_url"),
    )


def fact_key_catalog(spark: SparkSession, root: str) -> DataFrame:
    kept = _kept_fields(spark, root).select("snapshot_id", "url", F.explode(F.map_keys("raw_facts")).alias("key"))
    return kept.groupBy("key").agg(
        F.countDistinct("snapshot_id").alias("n_captures"),
        F.countDistinct("url").alias("n_urls"),
    ).withColumn("base_name", F.col("key").isin(*C.BASE_FIELDS))


def base_field_overrides(spark: SparkSession, root: str) -> DataFrame:
    rec = _kept_fields(spark, root)
    base = F.create_map(*[x for f in C.BASE_FIELDS for x in (F.lit(f), F.col(f))])
    hits = rec.select(
        "snapshot_id",
        base.alias("base"),
        F.explode(F.map_filter("raw_facts", lambda k, v: k.isin(*C.BASE_FIELDS))).alias("field", "fact_value"),
    )
    return hits.select(
        "snapshot_id",
        "field",
        F.try_element_at("base", F.col("field")).alias("base_value"),
        "fact_value",
        F.col("field").isin(*C.OVERRIDABLE).alias("applied"),
    )


def duplicate_captures(spark: SparkSession, root: str) -> DataFrame:
    """Row, capture and recapture counts of both page tables; html is never read."""
    t = Tables(spark, root)
    lp = t.listing_pages.select("snapshot_id", "run_id", "category", "page_no")
    pp = t.product_pages.select("snapshot_id", "url")
    listing_totals = lp.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("snapshot_id").alias("captures"))
    listing_re = (
        lp.groupBy("run_id", "category", "page_no").agg(F.countDistinct("snapshot_id").alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("recaptured_keys"))
    )
    product_totals = pp.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("snapshot_id").alias("captures"))
    product_re = (
        pp.groupBy("url").agg(F.countDistinct("snapshot_id").alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("recaptured_keys"))
    )

    def shape(kind, totals, re):
        return totals.crossJoin(re).select(
            F.lit(kind).alias("kind"), "rows", "captures",
            (F.col("rows") - F.col("captures")).alias("repeated_rows"), "recaptured_keys",
        )

    # Each side of these cross joins is a single aggregate row.
    return shape("listing", listing_totals, listing_re).unionByName(shape("product", product_totals, product_re))


def listing_health_daily(spark: SparkSession, root: str) -> DataFrame:
    h = P.listing_health(Tables(spark, root).listing_pages)
    return h.groupBy(C.utc_day(F.col("fetched_at")).alias("day"), "category").agg(
        F.count(F.lit(1)).alias("captures"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("ok", "suspect", "error", "missing")],
    )


def product_health_daily(spark: SparkSession, root: str) -> DataFrame:
    u = P.product_usability(Tables(spark, root).product_pages)
    return u.groupBy(C.utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("captures"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("error", "suspect", "missing")],
        F.count(F.when(F.col("status").isin("ok", "suspect") & ~F.col("has_title"), 1)).alias("no_title"),
        F.count(F.when(F.col("usable"), 1)).alias("usable"),
    )


def late_arrivals(spark: SparkSession, root: str, threshold_seconds: int = 3600) -> DataFrame:
    t = Tables(spark, root)
    cols = ["snapshot_id", "fetched_at", "landed_at"]
    both = P.one_per_capture(t.listing_pages.select(F.lit("listing").alias("kind"), *cols)).unionByName(
        P.one_per_capture(t.product_pages.select(F.lit("product").alias("kind"), *cols))
    )
    lag_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return both.where(lag_us > threshold_seconds * 1_000_000).select(
        "kind", "snapshot_id", "fetched_at", "landed_at", F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds")
    )


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = t.product_pages.groupBy("url").agg(F.count(F.lit(1)).alias("_rows"))
    u = P.product_usability(t.product_pages)
    per = u.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.count(F.when(F.col("status") == "error", 1)).alias("n_error"),
        F.count(F.when(F.col("status") == "suspect", 1)).alias("n_suspect"),
        F.count(F.when(F.col("status") == "missing", 1)).alias("n_missing"),
        F.count(F.when(F.col("status").isin("ok", "suspect") & ~F.col("has_title"), 1)).alias("n_no_title"),
        F.min(F.when(F.col("usable"), F.col("fetched_at"))).alias("first_usable_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per.join(rows, "url").select(
        "url", "n_captures", (F.col("_rows") - F.col("n_captures")).alias("repeated_rows"),
        "n_error", "n_suspect", "n_missing", "n_no_title", "first_usable_at", "last_fetched_at",
    )


def latest_usable_capture(spark: SparkSession, root: str) -> DataFrame:
    """Most recent kept capture per url (ties: larger snapshot_id) with its overridden title and price."""
    # A maximum is the same over copies, so copies need not be removed first.
    rows = P.product_fields(P.kept(P.product_rows(Tables(spark, root).product_pages, usable_only=True)))
    newest = F.max_by(F.struct("snapshot_id", "fetched_at", "title", "price"), F.struct("fetched_at", "snapshot_id"))
    return P.apply_overrides(rows).groupBy("url").agg(newest.alias("newest")).select("url", "newest.*")


def approx_top_urls(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k urls with the most captures. Counts are exact (a distributed group-by), a
    stricter answer than the tolerance allows; ties at the k-th place are broken by url."""
    caps = P.one_per_capture(Tables(spark, root).product_pages.select("snapshot_id", "url"))
    counts = caps.groupBy("url").agg(F.count(F.lit(1)).cast("double").alias("approx_captures"))
    return counts.orderBy(F.col("approx_captures").desc(), F.col("url")).limit(k)


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Per product URL and extracted price, how many usable captures showed it and when.

    Prices are the overridden price strings of captures a title gate keeps.
    A URL with several rows changed price between captures. The grouping is a
    partially aggregated group-by, so a URL with very many captures is reduced
    before the shuffle.
    """
    rows = P.apply_overrides(_kept_fields(spark, root)).select("url", "price", "fetched_at")
    per = rows.groupBy("url", "price").agg(
        F.count(F.lit(1)).alias("captures"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
    return per.select("url", "price", "captures", "first_seen", "last_seen")
