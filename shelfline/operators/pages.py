"""Captured pages: one row per capture, page health, and the parsed views of each capture.

Captures repeat as exact copies under one snapshot_id. Copies are removed after
each pass, on the small parsed columns, so the HTML itself never crosses a
shuffle: the pass runs where the scan put the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions import columns as C
from shelfline.operators import passes


def with_health(pages: DataFrame) -> DataFrame:
    """Adds status ('error', 'suspect', 'ok', 'missing') and html_chars (code points)."""
    return pages.withColumn("status", C.page_status(F.col("html"))).withColumn(
        "html_chars", F.char_length("html")
    )


def one_per_capture(df: DataFrame) -> DataFrame:
    """Copies share a snapshot_id; keep one row per capture."""
    return df.dropDuplicates(["snapshot_id"])


def listing_captures(listing_pages: DataFrame) -> DataFrame:
    """Distinct listing captures with health and the listing pass (hrefs, has_next, buttons)."""
    return one_per_capture(passes.listing_pass(with_health(listing_pages)))


def paged_captures(listing_pages: DataFrame) -> DataFrame:
    """The listing captures laid out by (run_id, category), for jobs that follow the paging.

    That layout serves the copy removal here and both paging windows downstream
    (per page and per run and category) without further shuffles. Copies share
    their snapshot_id and therefore their run and category.
    """
    return by_listing(passes.listing_pass(with_health(listing_pages)))


def by_listing(parsed: DataFrame) -> DataFrame:
    """Parsed listing captures without copies, those of each run and category together."""
    return parsed.repartition("run_id", "category").dropDuplicates(["run_id", "category", "snapshot_id"])


def listing_health(listing_pages: DataFrame) -> DataFrame:
    return one_per_capture(with_health(listing_pages).drop("html"))


def product_health(product_pages: DataFrame) -> DataFrame:
    """Distinct product captures with status and html_chars; no parsing."""
    return one_per_capture(with_health(product_pages).drop("html"))


def product_probed(product_pages: DataFrame, probe_errors: bool = False) -> DataFrame:
    """Product rows (copies not removed) with has_title and usable.

    Captures that are neither missing nor errors are probed for a title
    element (error captures too with ``probe_errors``); the probe builds no
    tree and stops at the first hit.
    """
    probe = F.col("html").isNotNull() if probe_errors else F.col("status").isin("ok", "suspect")
    df = with_health(product_pages).withColumn("_probe", probe)
    probed = passes.title_probe(df, parse_col="_probe")
    return probed.withColumn("has_title", F.coalesce("has_title", F.lit(False))).withColumn(
        "usable", F.col("status").isin("ok", "suspect") & F.col("has_title")
    )


def product_usability(product_pages: DataFrame, probe_errors: bool = False) -> DataFrame:
    """Distinct product captures with has_title and usable."""
    return one_per_capture(product_probed(product_pages, probe_errors))


def product_rows(product_pages: DataFrame, usable_only: bool = False) -> DataFrame:
    """Product rows (copies not removed) with the full product pass.

    With ``usable_only`` only non-error captures are parsed (the others keep
    null fields); otherwise every capture with html is parsed.
    """
    df = with_health(product_pages)
    flag = F.col("status").isin("ok", "suspect") if usable_only else F.col("html").isNotNull()
    return passes.product_pass(df.withColumn("_parse", flag), parse_col="_parse")


def product_parsed(product_pages: DataFrame, usable_only: bool = False) -> DataFrame:
    """Distinct product captures with the full product pass."""
    return one_per_capture(product_rows(product_pages, usable_only))


def product_titles(product_pages: DataFrame, usable_only: bool = False) -> DataFrame:
    """Distinct product captures with title_raw only, read up to the first productTitle element."""
    df = with_health(product_pages)
    flag = F.col("status").isin("ok", "suspect") if usable_only else F.col("html").isNotNull()
    return one_per_capture(passes.title_pass(df.withColumn("_parse", flag), parse_col="_parse"))


def kept(parsed: DataFrame) -> DataFrame:
    """Captures a title gate keeps: html present, not an error, a productTitle element present."""
    return parsed.where(F.col("status").isin("ok", "suspect") & F.col("title_raw").isNotNull())


def product_fields(parsed: DataFrame) -> DataFrame:
    """Base fields, facts and assets of parsed captures, before facts override the base fields."""
    return parsed.select(
        "snapshot_id",
        "url",
        "fetched_at",
        C.product_id(F.col("url")).alias("id"),
        C.title_value(F.col("title_raw")).alias("title"),
        C.price_value(F.col("price_whole"), F.col("price_fraction"), F.col("price_symbol")).alias("price"),
        C.rating_value(F.col("rating_raw")).alias("rating"),
        C.brand_value(F.col("brand_raw")).alias("brand"),
        C.color_value(F.col("color_raw")).alias("color"),
        C.facts_map(F.col("fact_pairs")).alias("raw_facts"),
        C.about_value(F.col("bullets")).alias("about_text"),
        C.image_url_value(F.col("image_hires"), F.col("image_src"), F.col("image_dynamic_key")).alias("image_url"),
    )


def apply_overrides(fields: DataFrame) -> DataFrame:
    """Facts named title, price, rating, brand or color replace that field and leave the map."""
    facts = F.col("raw_facts")
    over = C.override_fields(facts)
    cols = []
    for name in fields.columns:
        if name in over:
            cols.append(F.coalesce(over[name], F.col(name)).alias(name))
        elif name == "raw_facts":
            cols.append(C.remaining_facts(facts).alias("facts"))
        else:
            cols.append(F.col(name))
    return fields.select(*cols)


def interstitial_flag(buttons) -> "Column":
    """True when a button whose class contains 'a-button-text' says 'continue shopping' in text or alt."""
    phrase = "continue shopping"
    return F.coalesce(
        F.exists(
            buttons,
            lambda b: b["css_class"].contains("a-button-text")
            & (F.lower(b["text"]).contains(phrase) | F.coalesce(F.lower(b["alt"]).contains(phrase), F.lit(False))),
        ),
        F.lit(False),
    )
