"""Collection runs: new products per run, the capped replay of all runs, bronze and silver tables.

A run walks every category once. Within a run, each category saves at most N
new, healthy products in listing order. Because a product saved by one run is
seen by the next, the capped replay is sequential over runs; each run is one
distributed job over the keys of that run's candidates. Fields are extracted
once, from the saved captures of all runs.
"""

from __future__ import annotations

import functools
import itertools
import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions import columns as C
from shelfline.operators import bronze as B
from shelfline.operators import ingest as I
from shelfline.operators import links as L
from shelfline.operators import pages as P
from shelfline.plans import common
from shelfline.plans.common import Tables
from shelfline.session import scratch_path

BRONZE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("facts", T.MapType(T.StringType(), T.StringType())),
    T.StructField("about_text", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("save_no", T.IntegerType()),
    T.StructField("run_seq", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

SAVED = ["category", "id", "url", "title", "price", "rating", "brand", "color", "facts", "about_text", "image_url", "fetched_at", "run_id"]

SAVES = "category string, id string, url string, snapshot_id long, save_no int, run_seq int, run_id string"


def read_bronze(spark: SparkSession, path: str) -> DataFrame | None:
    """The bronze table at ``path`` (partitioned by category and run_id), or None if absent."""
    try:
        return spark.read.schema(BRONZE_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def write_runs(rows: DataFrame, path: str, replaced: DataFrame | None) -> None:
    """Write the (category, run_id) partitions of ``rows`` and empty those of ``replaced`` that have no rows now."""
    rows = rows.select(*[f.name for f in BRONZE_SCHEMA.fields])
    B.replace_partitions(rows, path, (rows if replaced is None else replaced).select("category", "run_id"))


def first_success(spark: SparkSession, root: str) -> DataFrame:
    return common.successes(Tables(spark, root)).select("run_id", "category", "id", "url", "page_no", "link_pos", "snapshot_id")


def category_cap(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return I.category_cap(common.successes(Tables(spark, root)), n).select("run_id", "category", "id", "save_no")


def cap_backlog(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    fs = common.successes(Tables(spark, root))
    return fs.groupBy("run_id", "category").agg(F.count(F.lit(1)).alias("eligible")).select(
        "run_id", "category", "eligible",
        F.least(F.col("eligible"), F.lit(max(n, 0)).cast("bigint")).alias("saved"),
        (F.col("eligible") - F.least(F.col("eligible"), F.lit(max(n, 0)).cast("bigint"))).alias("backlog"),
    )


def new_products_run(
    spark: SparkSession, root: str, run_id: str | None = None, cap: int = 20, bronze_path: str | None = None
) -> DataFrame:
    """Products one run adds, at most ``cap`` per category, appended to a bronze table.

    Seen ids are the legacy ones plus bronze rows of other runs; rows the run
    itself wrote earlier are not seen, so a rerun rewrites the same rows into
    the same (category, run_id) partitions.
    """
    t = Tables(spark, root)
    run = run_id or common.first_run_id(t)
    path = bronze_path or scratch_path(spark, "bronze")
    seen = common.legacy_seen(t)
    existing = read_bronze(spark, path)
    if existing is not None:
        seen = seen.unionByName(existing.where(F.col("run_id") != run).select("category", "id"))
    capped = I.category_cap(common.successes(t, run, seen), cap)
    # The plan may read the table that it replaces, and the rows are used twice.
    rows = _materialise(I.saved_rows(capped, t.product_pages, extra=("run_id", "save_no")).withColumn("run_seq", F.lit(None).cast("int")))
    write_runs(rows, path, None if existing is None else existing.where(F.col("run_id") == run))
    return read_bronze(spark, path).where(F.col("run_id") == run).select(*SAVED, "save_no")


def bronze_append(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Append one run twice to a fresh bronze table; the second append replaces the first."""
    path = scratch_path(spark, "bronze")
    new_products_run(spark, root, run_id, bronze_path=path)
    out = new_products_run(spark, root, run_id, bronze_path=path)
    return out.select("category", "id", "run_id", "url", "title", "fetched_at")


_materialise = I.materialise


def _runs_in_parts(t: Tables) -> list[list[str]]:
    """All runs in time order, cut into about as many parts as a part has runs."""
    order = common.run_order(t.listing_pages.select("run_id", "fetched_at")).orderBy("run_seq")
    runs = [run for (run,) in order.select("run_id").collect()]
    return [list(part) for part in itertools.batched(runs, math.isqrt(len(runs)) or 1)]


def replayed_saves(t: Tables, cap: int = 20, found: DataFrame | None = None) -> DataFrame:
    """What each run saves when all runs are replayed in time order, without the extracted fields.

    Only keys take part: a run's saves are appended to a table that the next run reads to skip them.
    Before a part of the runs begins, what the parts before it saved is taken out of all its candidates
    at once. So a run reads only the saves of its own part, however long the history is.

    ``found`` are the successes of all runs, if the caller has them.
    """
    spark = t.spark
    saves_path, candidates_path = scratch_path(spark, "saves"), scratch_path(spark, "candidates")
    none = spark.createDataFrame([], SAVES)
    none.write.parquet(f"{saves_path}/part=0")
    found = common.successes(t) if found is None else found
    found.repartition("run_id").write.partitionBy("run_id").parquet(candidates_path)
    candidates = spark.read.schema(found.schema).parquet(candidates_path)

    seq = 0
    for number, runs in enumerate(_runs_in_parts(t), 1):
        part_path, new_path = f"{saves_path}/part={number}", f"{candidates_path}-{number}"
        # Merged, not broadcast: each broadcast takes megabytes of the driver, however few its rows are.
        saved_before = spark.read.schema(SAVES).parquet(saves_path).select("category", "id").hint("merge")
        new = candidates.where(F.col("run_id").isin(runs)).join(saved_before, ["category", "id"], "left_anti")
        new.select(*found.columns).repartition("run_id").write.partitionBy("run_id").parquet(new_path)
        new = spark.read.schema(found.schema).parquet(new_path)
        none.write.parquet(part_path)
        for run in runs:
            seq += 1
            # Only the folder of this run is read. Its keys are few enough for one task, which needs no shuffle
            # (an anti-join would be moved below coalesce, and shuffle).
            earlier = spark.read.schema(SAVES).parquet(part_path).select("category", "id", F.lit(True).alias("held"))
            listed = new.where(F.col("run_id") == run).coalesce(1).join(earlier.coalesce(1).hint("merge"), ["category", "id"], "left")
            saved = I.category_cap(listed.where("held IS NULL"), cap)
            saved.withColumn("run_seq", F.lit(seq)).select(*none.columns).write.mode("append").parquet(part_path)
    return spark.read.schema(SAVES).parquet(saves_path).select(*none.columns)


def history_replay(spark: SparkSession, root: str, cap: int = 20, bronze_path: str | None = None) -> DataFrame:
    """Replay every run in time order with the cap; each run skips products saved before it.

    Only the captures that a run saves are parsed, those of all runs in one pass. The runs are then
    written in time order, part by part (two to four runs are written singly or in pairs, 400 in parts of
    20), so a replay that stops leaves the parts before that point. They replace their (category, run_id)
    partitions, so a replay can be repeated on the same ``bronze_path`` and gives the same table.
    """
    t = Tables(spark, root)
    path = bronze_path or scratch_path(spark, "bronze-history")
    saves, parts = replayed_saves(t, cap), _runs_in_parts(t)
    part = F.floor((F.col("run_seq") - 1) / max(map(len, parts), default=1)).cast("int")
    found = I.attach_fields(saves, I.capture_fields(saves, t.product_pages), extra=("run_id", "save_no", "run_seq")).withColumn("part", part)
    rows_path = scratch_path(spark, "replayed")
    found.repartition("part").write.partitionBy("part").parquet(rows_path)
    rows = spark.read.schema(found.schema).parquet(rows_path)
    keys = ["category", "run_id"]
    existing = read_bronze(spark, path)
    stale = [] if existing is None else [row.asDict() for row in existing.select(*keys).distinct().join(rows.select(*keys).distinct(), keys, "left_anti").collect()]
    for number, runs in enumerate(parts):
        # Only the folder of this part is read.
        new = rows.where(F.col("part") == number).select(*BRONZE_SCHEMA.names)
        B.write_partitions(new.repartition(*keys), path, keys)
        B.empty_partitions(spark, path, BRONZE_SCHEMA, [values for values in stale if values["run_id"] in runs])
    return read_bronze(spark, path).select(*SAVED, "save_no", "run_seq")


def history_replay_capped(spark: SparkSession, root: str) -> DataFrame:
    return history_replay(spark, root)


def ingested_saves(t: Tables, found: DataFrame | None = None) -> DataFrame:
    """Uncapped ingest of all runs, without the extracted fields: each (category, id) once, from its earliest saving run.

    ``found`` are the successes of all runs, if the caller has them.
    """
    fs = common.successes(t) if found is None else found
    order = common.run_order(t.listing_pages.select("run_id", "fetched_at"))
    fs = fs.join(order, "run_id")
    first = fs.groupBy("category", "id").agg(F.min(F.struct("run_start", "run_id", "url", "snapshot_id")).alias("_f"))
    return first.select(
        "category", "id", F.col("_f.url").alias("url"), F.col("_f.run_id").alias("run_id"),
        F.col("_f.snapshot_id").alias("snapshot_id"),
    )


def ingested_products(t: Tables) -> DataFrame:
    """The rows of ``ingested_saves`` with their extracted fields.

    This is the batch form of the streaming ingest (``shelfline.streaming``);
    both give the same rows.
    """
    return I.saved_rows(ingested_saves(t), t.product_pages)


def incremental_batch(spark: SparkSession, root: str) -> DataFrame:
    return ingested_products(Tables(spark, root))


def typed_view(rows: DataFrame) -> DataFrame:
    """Numeric price amount and currency, numeric rating, and 'N/A' as null."""
    rating = F.regexp_replace(F.col("rating"), r"^([^,]*),", "$1.")
    rating_ok = rating.rlike(r"^[0-9]+(\.[0-9]+)?\z")
    rating_num = F.when(rating_ok, rating.try_cast("double"))
    rating_val = F.when((rating_num >= 0) & (rating_num <= 5), rating_num)

    def na(c):
        return F.when(F.col(c) != "N/A", F.col(c))

    return rows.select(
        "category", "id",
        na("title").alias("title"), na("brand").alias("brand"), na("color").alias("color"),
        C.price_amount(F.col("price")).alias("price_amount"), C.price_currency(F.col("price")).alias("currency"), rating_val.alias("rating_value"),
    )


def silver_typed_view(spark: SparkSession, root: str) -> DataFrame:
    return typed_view(history_replay(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    typed = typed_view(ingested_products(Tables(spark, root))).where(F.col("price_amount").isNotNull())
    q = F.percentile_approx(F.col("price_amount").cast("double"), [0.5, 0.9], accuracy)
    return typed.groupBy("category", "currency").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category", "currency", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def brand_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = ingested_products(Tables(spark, root))
    return rows.groupBy("category", "brand").agg(F.count(F.lit(1)).alias("products"))


def cross_category_products(spark: SparkSession, root: str) -> DataFrame:
    rows = ingested_saves(Tables(spark, root))
    per = rows.groupBy("id").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    return per.where(F.size("categories") >= 2).select("id", F.size("categories").alias("n_categories"), "categories")


def saved_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    # Added up, not joined: a configured category counts as a row that saved nothing.
    rows = t.category_nodes.select("category", F.lit(0).alias("saved")).unionByName(replayed_saves(t).select("category", F.lit(1).alias("saved")))
    return rows.groupBy("category").agg(F.sum("saved").alias("saved"))


def asset_paths(spark: SparkSession, root: str) -> DataFrame:
    return replayed_saves(Tables(spark, root)).select(
        "category", "id",
        F.concat("category", F.lit("_bronze.csv")).alias("bronze_path"),
        F.concat(F.lit("about_item/"), "id", F.lit(".txt")).alias("about_path"),
        F.concat(F.lit("images/"), "id", F.lit(".jpg")).alias("image_path"),
    )


def image_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    hist = history_replay(spark, root)
    stored = t.image_blobs.where(F.length("content") > 0).select("id").distinct().withColumn("_stored", F.lit(True))
    status = (
        F.when(F.col("image_url").isNull() | (F.col("image_url") == ""), "no_url")
        .when(F.col("_stored"), "stored")
        .otherwise("missing")
    )
    return hist.join(stored, "id", "left").select("category", "id", "image_url", status.alias("image_status"))


def _last_save(hist: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per id, the last save: by run_seq, then the category's list_order (unconfigured last, by name), then save_no."""
    # The few configured categories travel as one row with a map: a join on category would build a hash table of megabytes.
    places = nodes.where("category IS NOT NULL").groupBy("category").agg(F.max("list_order").alias("list_order"))
    order = places.agg(F.map_from_entries(F.collect_list(F.struct("category", "list_order"))).alias("_order"))
    h = hist.crossJoin(F.broadcast(order)).withColumn("list_order", F.try_element_at("_order", "category")).drop("_order")
    key = F.struct(
        "run_seq",
        F.col("list_order").isNull().alias("_unconfigured"),
        F.coalesce("list_order", F.lit(0)).alias("_lo"),
        F.when(F.col("list_order").isNull(), F.col("category")).alias("_name"),
        "save_no",
    )
    return h.withColumn("_key", key)


def about_text_sink(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """One about text per saved id (the last save wins), stored as a table keyed by id."""
    t = Tables(spark, root)
    h = _last_save(history_replay(spark, root), t.category_nodes)
    per = h.groupBy("id").agg(F.max_by("about_text", "_key").alias("about_text"))
    rows = per.select("id", F.concat(F.lit("about_item/"), "id", F.lit(".txt")).alias("path"), F.coalesce("about_text", F.lit("")).alias("about_text"))
    path = out_path or scratch_path(spark, "about-text")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def image_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    h = _last_save(history_replay(spark, root).where(F.col("image_url").isNotNull() & (F.col("image_url") != "")), t.category_nodes)
    per = _materialise(h.groupBy("id").agg(F.max_by("image_url", "_key").alias("image_url")))
    # The newest image of each saved id is found without shuffling the bytes: a hash stands for them.
    version = F.struct("fetched_at", F.length("content").alias("size"), F.xxhash64("content").alias("hash"), F.col("image_url").alias("source"))
    blobs = t.image_blobs.join(per.select("id"), "id", "left_semi").select("id", version.alias("version"), "content")
    newest = blobs.groupBy("id").agg(F.max("version").alias("version"))
    return per.join(blobs.join(newest, ["id", "version"]), "id", "left").select(
        "id", "image_url", F.concat(F.lit("images/"), "id", F.lit(".jpg")).alias("image_path"), "content"
    )


def overwrite_category(rows: DataFrame, silver_path: str, category: str) -> None:
    """Replace one category's silver partition with ``rows`` (which may be empty)."""
    part = rows.where(F.col("category") == category).drop("category")
    part.write.mode("overwrite").parquet(B.partition_path(silver_path, {"category": category}, rows.sparkSession))


def silver_overwrite(spark: SparkSession, root: str, category: str | None = None, silver_path: str | None = None) -> DataFrame:
    """Fill a silver table with all ingested products, then replace one category by what the capped replay saves for it.

    The table at ``silver_path`` holds whole products; the result lists their keys and runs.
    """
    t = Tables(spark, root)
    k = category or common.first_category(t)
    path = silver_path or scratch_path(spark, "silver")
    found = I.stored(common.successes(t))
    ingested = I.saved_rows(ingested_saves(t, found), t.product_pages).select(*SAVED)
    ingested.write.mode("overwrite").partitionBy("category").parquet(path)
    saves = replayed_saves(t, found=found).where(F.col("category") == k)
    overwrite_category(I.saved_rows(saves, t.product_pages).select(*SAVED), path, k)
    return spark.read.schema(ingested.schema).parquet(path).select("category", "id", "run_id")


def orphan_assets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    known = common.legacy_seen(t).select("id").unionByName(ingested_saves(t).select("id")).distinct()
    about = t.about_files.select(B.about_id(F.col("file_name")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    images = t.image_blobs.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        about.join(known, "id", "left_anti").select(F.lit("about").alias("kind"), "id", "n_rows")
        .unionByName(images.join(known, "id", "left_anti").select(F.lit("image").alias("kind"), "id", "n_rows"))
    )


def image_format_audit(spark: SparkSession, root: str) -> DataFrame:
    blobs = Tables(spark, root).image_blobs.select("id", "content")
    c = F.col("content")
    fmt = (
        F.when(F.length(c) == 0, "empty")
        .when(F.substring(c, 1, 3) == F.unhex(F.lit("FFD8FF")), "jpeg")
        .when(F.substring(c, 1, 8) == F.unhex(F.lit("89504E470D0A1A0A")), "png")
        .otherwise("other")
    )
    return blobs.groupBy(fmt.alias("format")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids"), F.sum(F.length(c)).cast("bigint").alias("bytes")
    )


def link_funnel(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    t = Tables(spark, root)
    cut = _materialise(common.cutoff(t))
    groups = cut.select("run_id", "category").distinct()
    anchors = L.listing_links(cut.where("used"))
    plinks = L.with_url(L.product_links(anchors))
    new = L.new_links(cut, common.legacy_seen(t))
    captured_urls = t.product_pages.select("url").distinct()
    fs = _materialise(I.first_success(new, common.usable_first(t)))
    capped = I.category_cap(fs, n)
    k = ["run_id", "category"]
    parts = [
        anchors.groupBy(*k).agg(F.count(F.lit(1)).alias("anchors")),
        plinks.groupBy(*k).agg(F.count(F.lit(1)).alias("product_links"), F.countDistinct("id").alias("distinct_ids")),
        new.groupBy(*k).agg(F.countDistinct("id").alias("new_ids")),
        new.join(captured_urls, "url", "left_semi").groupBy(*k).agg(F.countDistinct("id").alias("captured_ids")),
        fs.groupBy(*k).agg(F.count(F.lit(1)).alias("usable_ids")),
        capped.groupBy(*k).agg(F.count(F.lit(1)).alias("saved")),
    ]
    out = groups
    for p in parts:
        out = out.join(p, k, "left")
    names = ["anchors", "product_links", "distinct_ids", "new_ids", "captured_ids", "usable_ids", "saved"]
    return out.select(*k, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts and capture span per run and category, and per run (category null).

    All measures are added up from one list of rows, so no table of groups is joined or sent to every task.
    """
    t = Tables(spark, root)
    caps = P.one_per_capture(t.listing_pages.select("snapshot_id", "run_id", "category", "fetched_at"))
    used = common.cutoff(t).where("used")
    links = F.size(F.filter("hrefs", L.is_product_href))
    configured = caps.select("run_id").distinct().crossJoin(F.broadcast(t.category_nodes.select("category")))
    parts = [
        configured,
        caps.select("run_id", "category", "fetched_at"),
        used.select("run_id", "category", F.lit(1).alias("pages_used"), links.alias("product_links")),
        replayed_saves(t).select("run_id", "category", F.lit(1).alias("saved")),
    ]
    rows = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    span = F.floor((F.unix_micros(F.max("fetched_at")) - F.unix_micros(F.min("fetched_at"))) / F.lit(1_000_000)).cast("bigint")
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("saved", "pages_used", "product_links")]
    groups = [["run_id", "category"], ["run_id"]]
    return rows.groupingSets([[F.col(c) for c in g] for g in groups], "run_id", "category").agg(*counts, span.alias("span_seconds"))


def spread_facts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Facts as columns: each of ``keys`` in a column of its own, and all facts in the VARIANT column ``facts``.

    A VARIANT gives any key as a column when it is asked for (``facts:origin``), so rows may hold any
    number of distinct keys and none has to be known before. A key equal to another column's name is
    prefixed with 'fact_' until it differs from all.
    """
    names: list[str] = []
    for key in keys:
        name = key
        while name.lower() in {other.lower() for other in [*rows.columns, *names, *(k for k in keys if name != key)]}:
            name = f"fact_{name}"
        names.append(name)
    return rows.select(
        *(c for c in rows.columns if c != "facts"),
        *(F.try_element_at("facts", F.lit(key)).alias(name) for key, name in zip(keys, names)),
        F.to_variant_object("facts").alias("facts"),
    )


def facts_wide(spark: SparkSession, root: str, keys: str = "fabric_type,care_instructions,origin,closure_type") -> DataFrame:
    """Saved products of the capped replay with the fact keys that ``keys`` lists as columns, and all facts as a VARIANT."""
    return spread_facts(history_replay(spark, root), [key for key in keys.split(",") if key])
