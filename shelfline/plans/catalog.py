"""Jobs over all known products: one catalog, their change history, their categories and their share of the shelf."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions import columns as C
from shelfline.operators import bronze as B
from shelfline.operators import classifier, history, link_graph
from shelfline.operators import ingest as I
from shelfline.operators import links as L
from shelfline.operators import pages as P
from shelfline.operators import passes, prices
from shelfline.plans import common
from shelfline.plans.common import Tables

VALUES = ["title", "price", "rating", "brand", "color"]


def product_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per period in which a product's captured title, price, rating, brand, color and facts stayed the same."""
    # Copies are removed later, where the captures of a product meet anyway.
    rows = P.apply_overrides(P.product_fields(P.kept(P.product_rows(Tables(spark, root).product_pages, usable_only=True))))
    rows = rows.withColumn("fact_list", F.array_sort(F.map_entries("facts")))
    found = history.versions(rows, "url", [*VALUES, "fact_list"])
    return found.select(
        "url", "version_no", C.product_id(F.col("url")).alias("id"), "valid_from", "valid_to", "is_current", "n_captures",
        *VALUES, F.map_from_entries("fact_list").alias("facts"),
    )


def extraction_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how often each extracted field came out missing, beside the week before."""
    rows = P.product_fields(P.kept(P.product_rows(Tables(spark, root).product_pages, usable_only=True)))
    missing = {name: F.col(name).isNull() | F.col(name).isin("", "N/A") for name in [*VALUES, "about_text", "image_url"]}
    return history.missing_shares(rows, missing | {"facts": F.size("raw_facts") == 0})


def _usable_span(t: Tables) -> DataFrame:
    """The first and the last usable capture of each URL, found in one pass over the pages."""
    capture = F.struct("fetched_at", "snapshot_id")
    usable = P.product_probed(t.product_pages).where("usable")
    return I.materialise(usable.groupBy("url").agg(F.min(capture).alias("first"), F.max(capture).alias("last")))


def _known_products(t: Tables, span: DataFrame) -> DataFrame:
    """id, url and categories of all products that collection runs save or legacy records name."""
    first = span.select("url", F.col("first.snapshot_id").alias("snapshot_id"), F.col("first.fetched_at").alias("capture_at"))
    links = L.new_links(common.cutoff(t), common.legacy_seen(t))
    collected = I.first_success(links, first).select("category", "id", "url")
    legacy = _legacy_products(t).select("category", "id", "url")
    return collected.union(legacy).groupBy("id").agg(F.any_value("url").alias("url"), F.sort_array(F.collect_set("category")).alias("categories"))


def _legacy_products(t: Tables) -> DataFrame:
    """Legacy records under the id of their URL; the id they were written with may come from a fact."""
    return B.silver_rows(t.bronze_files).where("url IS NOT NULL").withColumn("id", C.product_id(F.col("url")))


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every known product once: its newest captured values, or else those of its first legacy record."""
    t = Tables(spark, root)
    span = _usable_span(t)
    products = I.materialise(_known_products(t, span).join(span.select("url", F.col("last.snapshot_id").alias("snapshot_id")), "url", "left"))
    captured = I.capture_fields(products.where("snapshot_id IS NOT NULL"), t.product_pages)
    written = _legacy_products(t).groupBy("id").agg(F.min_by(F.struct(*VALUES), F.struct("source_file", "record_no")).alias("written"))
    texts = t.about_files.groupBy("file_name").agg(F.max("content").alias("legacy_text"))
    stored = t.image_blobs.where(F.length("content") > 0).select("id").distinct().withColumn("stored", F.lit(True))

    from_capture = F.col("snapshot_id").isNotNull()
    either = lambda capture, legacy: F.when(from_capture, capture).otherwise(legacy)
    return (
        products.join(captured, "snapshot_id", "left")
        .join(written, "id", "left")
        .withColumn("file_name", F.when(~from_capture, F.concat(F.lit("about_item/"), "id", F.lit(".txt"))))
        .join(texts, "file_name", "left")
        .join(stored, "id", "left")
        .select(
            "id", "url", "categories", either(F.lit("capture"), F.lit("legacy")).alias("source"),
            *(either(F.col(name), F.col(f"written.{name}")).alias(name) for name in VALUES),
            either(F.col("facts"), F.create_map().cast("map<string,string>")).alias("facts"), either(F.col("about_text"), F.coalesce("legacy_text", F.lit(""))).alias("about_text"),
            "image_url", F.coalesce("stored", F.lit(False)).alias("image_stored"), "fetched_at",
        )
    )


def _page_words(captured: DataFrame) -> DataFrame:
    """The words of a product's page. Those of the title, of the facts and of the other text count as different words."""

    def words(part: str, text: str) -> Column:
        found = F.regexp_extract_all(F.lower(F.expr(text)), F.lit(r"(\p{L}+)"))
        return F.transform(F.coalesce(found, F.array()), lambda word: F.concat(F.lit(part), word))

    parts = words("title:", "title"), words("fact:", "array_join(map_values(facts), ' ')"), words("text:", "about_text")
    return captured.select("snapshot_id", F.concat(*parts).alias("words"))


def classify_products(spark: SparkSession, root: str, held_out_ids: str = "[0-3]") -> DataFrame:
    """The category that each captured product's page speaks for, also where its category is unknown or ambiguous.

    Learns from products that the catalog lists under exactly one category, but not from those whose id
    starts with one of ``held_out_ids``: they show how good the predictions are.
    """
    t = Tables(spark, root)
    span = _usable_span(t)
    known = _known_products(t, span).where(F.size("categories") == 1).select("url", F.col("categories")[0].alias("known"))
    products = I.materialise(span.select("url", C.product_id(F.col("url")).alias("id"), F.col("last.snapshot_id").alias("snapshot_id")).join(known, "url", "left"))
    held_out = F.col("known").isNotNull() & F.col("id").rlike(f"^{held_out_ids}")
    words = _page_words(I.capture_fields(products, t.product_pages))
    rows = I.materialise(products.join(words, "snapshot_id").withColumn("held_out", held_out).withColumn("learn", ~held_out))
    return classifier.predict_label(rows, "known", "learn").select("url", "id", "known", "held_out", "predicted")


def shelf_share(spark: SparkSession, root: str) -> DataFrame:
    """How much of each category's search results every brand holds in each run, and its best position.

    Each product counts once, at its first link. Products without a usable capture form one group with a null brand.
    """
    t = Tables(spark, root)
    k = ["run_id", "category"]
    first = L.used_page_links(common.cutoff(t)).groupBy(*k, "url").agg(F.min(F.struct("page_no", "link_pos")).alias("place"))
    placed = first.withColumn("position", F.row_number().over(Window.partitionBy(*k).orderBy("place")))
    latest = I.materialise(_usable_span(t).select("url", F.col("last.snapshot_id").alias("snapshot_id")).join(first.select("url").distinct(), "url", "left_semi"))
    brands = latest.join(I.capture_fields(latest, t.product_pages), "snapshot_id").select("url", "brand")
    shares = placed.join(brands, "url", "left").groupBy(*k, "brand").agg(F.count("*").alias("products"), F.min("position").alias("best_position"))
    return shares.select(*k, "brand", "products", (F.col("products") / F.sum("products").over(Window.partitionBy(*k))).alias("share"), "best_position")


def shelf_moves(spark: SparkSession, root: str) -> DataFrame:
    """Which products entered, left or moved in each category's search results since the run before.

    Products are told apart by their code, as one product appears under several URLs. Where a run shows
    fewer products than the position of the one it lacks, paging may have stopped before it: unknown.
    """
    t = Tables(spark, root)
    k = ["run_id", "category"]
    links = L.used_page_links(common.cutoff(t)).select(*k, C.dp_code(F.col("url")).alias("code"), "page_no", "link_pos").where("code IS NOT NULL")
    first = links.groupBy(*k, "code").agg(F.min(F.struct("page_no", "link_pos")).alias("place"))
    placed = I.materialise(first.select(*k, "code", F.row_number().over(Window.partitionBy(*k).orderBy("place")).alias("position")))

    starts = t.listing_pages.groupBy("run_id").agg(F.min("fetched_at").alias("run_start"))
    in_order = Window.partitionBy("category").orderBy("run_start", "run_id")
    before = lambda column: F.lag(column).over(in_order).alias(f"previous_{column}")
    runs = placed.groupBy(*k).agg(F.count("*").alias("size")).join(starts, "run_id").select(*k, "size", before("run_id"), before("size")).where("previous_run_id IS NOT NULL")

    # A run's products stand twice: under the run itself and under the one that is compared with it.
    nothing = F.lit(None).cast("int")
    now = placed.join(runs.select(*k), k, "left_semi").select(*k, "code", "position", nothing.alias("previous_position"))
    earlier = placed.withColumnRenamed("run_id", "previous_run_id").join(runs.select(*k, "previous_run_id"), ["previous_run_id", "category"])
    both = now.union(earlier.select(*k, "code", nothing, "position")).groupBy(*k, "code").agg(F.max("position").alias("position"), F.max("previous_position").alias("previous_position"))
    change = (
        F.when(F.col("previous_position").isNull(), F.when(F.col("previous_size") < F.col("position"), "unknown").otherwise("entered"))
        .when(F.col("position").isNull(), F.when(F.col("size") < F.col("previous_position"), "unknown").otherwise("left"))
        .when(F.col("position") < F.col("previous_position"), "up")
        .when(F.col("position") > F.col("previous_position"), "down")
        .otherwise("same")
    )
    return both.join(runs, k).select(*k, "code", "previous_run_id", "position", "previous_position", change.alias("change"))


def link_rank(spark: SparkSession, root: str) -> DataFrame:
    """All known products by how much the shop's own product pages link to them, also those never captured.

    Products are told apart by their code. Each one's newest usable capture gives its links.
    """
    t = Tables(spark, root)
    coded = lambda urls: urls.select(C.dp_code(F.col("url")).alias("code"), "url").where("code IS NOT NULL")
    latest = _usable_span(t).select(C.dp_code(F.col("url")).alias("code"), "last").where("code IS NOT NULL").groupBy("code").agg(F.max("last").alias("last"))
    latest = I.materialise(latest.select("code", F.col("last.snapshot_id").alias("snapshot_id")))
    pages = t.product_pages.select("snapshot_id", "html").join(latest, "snapshot_id", "left_semi")
    hrefs = passes.link_pass(pages).dropDuplicates(["snapshot_id"]).join(latest, "snapshot_id").select("code", F.explode("hrefs").alias("href"))
    links = I.materialise(L.with_url(L.product_links(hrefs)).select("code", C.dp_code(F.col("url")).alias("target"), "url").where("target IS NOT NULL").distinct())

    listed = L.with_url(L.product_links(L.listing_links(P.listing_captures(t.listing_pages))))
    known = coded(t.product_pages.select("url")).union(coded(listed)).union(links.select("target", "url")).groupBy("code").agg(F.min("url").alias("url"))
    known = known.join(latest.select("code", F.lit(True).alias("captured")), "code", "left").withColumn("captured", F.coalesce("captured", F.lit(False)))
    ranked = link_graph.rank(known.select("code"), links.where("code != target").select("code", "target").distinct())
    return known.join(ranked, "code").select("code", "url", "rank", "links_in", "captured")


def price_index(spark: SparkSession, root: str) -> DataFrame:
    """How the shop's prices moved from week to week per category, whichever products were captured in a week."""
    t = Tables(spark, root)
    links = L.with_url(L.product_links(L.listing_links(P.listing_captures(t.listing_pages))))
    return prices.weekly_index(prices.priced_captures(t.product_pages), links)


def legacy_parity(spark: SparkSession, root: str) -> DataFrame:
    """Each field of the legacy records beside the values that captures of the same URL give now.

    Records of URLs without a usable capture are left out. Missing values count as empty texts.
    """
    t = Tables(spark, root)
    fields = [*VALUES, "about_text"]
    written = B.silver_rows(t.bronze_files).where("url IS NOT NULL").select("source_file", "record_no", "url", *VALUES)
    texts = t.about_files.groupBy("file_name").agg(F.max("content").alias("about_text"))
    written = written.withColumn("file_name", F.concat(F.lit("about_item/"), C.product_id(F.col("url")), F.lit(".txt"))).join(texts, "file_name", "left")

    pages = t.product_pages.join(written.select("url").distinct(), "url", "left_semi")
    captured = P.apply_overrides(P.product_fields(P.kept(P.product_rows(pages, usable_only=True))))
    # Copies and repeated captures give no new values, so they go before a URL's values meet.
    values = _by_field(captured, ["url"], fields, "value").distinct().groupBy("url", "field").agg(F.sort_array(F.collect_list("value")).alias("captured"))
    records = _by_field(written, ["source_file", "record_no", "url"], fields, "legacy").join(values, ["url", "field"])
    return records.select("source_file", "record_no", "field", "legacy", "captured", F.array_contains("captured", F.col("legacy")).alias("agrees"))


def _by_field(rows: DataFrame, keys: list[str], fields: list[str], value: str) -> DataFrame:
    """One row for each field, with '' for null."""
    return rows.select(*keys, *(F.coalesce(name, F.lit("")).alias(name) for name in fields)).unpivot(keys, fields, "field", value)
