"""Structured Streaming jobs over arriving captures.

Every job reads its capture table as a file stream with a declared schema,
keeps a checkpoint under the shared checkpoint folder and resumes from it
after a stop. ``trigger(availableNow=True)`` consumes what has arrived and
stops; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shelfline.functions import columns as C
from shelfline.operators import bronze as B
from shelfline.operators import ingest as I
from shelfline.operators import links as L
from shelfline.operators import pages as P
from shelfline.operators import passes, prices
from shelfline.session import checkpoint_root, prepare, scratch_path
from shelfline.sources.tables import LISTING_PAGES, PRODUCT_PAGES, check_schema, read_table, table_path

CAPTURE_STATE = (
    "snapshot_id bigint, category string, page_no int, fetched_at timestamp, "
    "hrefs array<string>, has_next boolean, run_id string"
)
ARRIVALS = "run_id string, category string, first_at timestamp, batch_id bigint"
WAITING = "run_id string, category string, id string, url string, page_no int, link_pos int"
COMMITS = "commit int, last_batch bigint"
INGEST_SCHEMA = (
    "id string, url string, title string, price string, rating string, brand string, color string, "
    "facts map<string,string>, about_text string, image_url string, fetched_at timestamp, run_id string, category string"
)
INGEST_COLUMNS = [
    "category", "id", "url", "title", "price", "rating", "brand", "color", "facts", "about_text", "image_url",
    "fetched_at", "run_id",
]


def _stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None):
    """A file stream over ``path``: a folder of Parquet files, or one Parquet file."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A file stream watches a folder; a single-file table is watched through its folder.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _run(query, stop_after_batches: int | None):
    """Wait for an availableNow query, or stop it after some batches (to exercise restarts)."""
    if stop_after_batches is None:
        query.awaitTermination()
        return
    import time

    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < stop_after_batches):
        time.sleep(0.2)
    query.stop()


class IncrementalIngest:
    """Ingest listing captures as they arrive: every new healthy product once per category, no cap.

    State lives in tables, not in a watermark, so no capture is dropped for lateness:

    * ``captures``: parsed listing captures, partitioned by run;
    * ``arrivals``: which runs and categories each micro-batch brought captures of;
    * ``waiting``: the links whose product is not saved yet, one version for each commit;
    * ``commits``: the micro-batches that each commit took in;
    * ``bronze``: the saved products, partitioned by category.

    Each micro-batch only parses and appends its captures. Once the stream has consumed what is
    available, a commit finds the links of those runs and categories that got new captures, adds them to
    the waiting links, and saves the products that now have a usable page. Other listing captures are
    not read again, however long the history is. Arrival order within one invocation doesn't change the
    result, a page that arrives after its listing is picked up by the next commit, and a saved row is
    never rewritten. A commit that was cut short is repeated from the state before it; products that it
    had saved already are skipped. Old versions of ``waiting`` are never read again and may be removed.
    """

    def __init__(self, spark: SparkSession, root: str, work_dir: str | None = None, origin: str = C.SHOP_ORIGIN):
        self.spark = prepare(spark)
        self.root = root
        self.origin = origin
        base = work_dir or scratch_path(spark, "incremental")
        self.captures_path = f"{base}/captures"
        self.arrivals_path = f"{base}/arrivals"
        self.waiting_path = f"{base}/waiting"
        self.commits_path = f"{base}/commits"
        self.bronze_path = f"{base}/bronze"
        self.checkpoint_path = f"{base}/checkpoint"

    def _append_captures(self, batch: DataFrame, batch_id: int) -> None:
        cols = [c.split()[0] for c in CAPTURE_STATE.split(", ")]
        P.paged_captures(batch).select(*cols).write.mode("append").partitionBy("run_id").parquet(self.captures_path)
        groups = batch.groupBy("run_id", "category").agg(F.min("fetched_at").alias("first_at")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        groups.coalesce(1).write.mode("append").partitionBy("batch_id").parquet(self.arrivals_path)

    def _links_of(self, groups: DataFrame) -> DataFrame:
        """The product links on used pages of some runs and categories, each product once at its first link."""
        run_ids = [row[0] for row in groups.select("run_id").distinct().collect()]
        stored = self.spark.read.schema(CAPTURE_STATE).parquet(self.captures_path).where(F.col("run_id").isin(run_ids))
        captures = P.by_listing(stored.join(groups, ["run_id", "category"], "left_semi"))
        first = F.min(F.struct("page_no", "link_pos")).alias("first")
        links = L.used_page_links(L.listing_cutoff(captures), self.origin).groupBy("run_id", "category", "id", "url").agg(first)
        return links.select("run_id", "category", "id", "url", "first.*")

    def commit(self) -> None:
        """Save the products of all waiting links that have a usable page now, also where only the page is new."""
        spark = self.spark
        arrivals = _read_or_none(spark, self.arrivals_path, ARRIVALS)
        if arrivals is None:
            return
        commits = _read_or_none(spark, self.commits_path, COMMITS)
        number, last_batch = (0, -1) if commits is None else commits.agg(F.max(F.struct("commit", "last_batch")).alias("last")).first().last
        newest = arrivals.agg(F.max("batch_id")).first()[0]

        waiting = spark.createDataFrame([], WAITING) if number == 0 else spark.read.schema(f"{WAITING}, commit int").parquet(self.waiting_path).where(F.col("commit") == number).drop("commit")
        if newest > last_batch:
            groups = arrivals.where(F.col("batch_id") > last_batch).select("run_id", "category").distinct()
            waiting = waiting.join(groups, ["run_id", "category"], "left_anti").unionByName(self._links_of(groups))
        seen = B.seen_ids(read_table(spark, self.root, "bronze_files"))
        held = _read_or_none(spark, self.bronze_path, INGEST_SCHEMA)
        if held is not None:
            seen = seen.unionByName(held.select("category", "id"))
        waiting = I.materialise(waiting.join(seen, ["category", "id"], "left_anti"))

        product_pages = read_table(spark, self.root, "product_pages")
        wanted = product_pages.join(waiting.select("url").distinct(), "url", "left_semi")
        runs = arrivals.groupBy("run_id").agg(F.min("first_at").alias("run_start"))
        fs = I.first_success(waiting, I.first_usable(P.product_probed(wanted))).join(runs, "run_id")
        best = fs.groupBy("category", "id").agg(F.min(F.struct("run_start", "run_id", "url", "snapshot_id")).alias("_f"))
        chosen = best.select(
            "category", "id", F.col("_f.url").alias("url"), F.col("_f.run_id").alias("run_id"),
            F.col("_f.snapshot_id").alias("snapshot_id"),
        )
        rows = I.materialise(I.saved_rows(chosen, product_pages))
        rows.select(*INGEST_COLUMNS).write.mode("append").partitionBy("category").parquet(self.bronze_path)

        left = waiting.join(rows.select("category", "id"), ["category", "id"], "left_anti")
        left.write.mode("overwrite").parquet(f"{self.waiting_path}/commit={number + 1}")
        spark.createDataFrame([(number + 1, newest)], COMMITS).coalesce(1).write.mode("append").parquet(self.commits_path)

    def run(self, source_path: str | None = None, max_files_per_trigger: int | None = None,
            stop_after_batches: int | None = None) -> None:
        """Consume the available listing captures, then commit (unless stopped early)."""
        checkpoint_root(self.spark)
        src = source_path or table_path(self.root, "listing_pages")
        stream = _stream(self.spark, src, LISTING_PAGES, max_files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(self._append_captures)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        _run(query, stop_after_batches)
        if stop_after_batches is None:
            self.commit()

    def result(self) -> DataFrame:
        held = _read_or_none(self.spark, self.bronze_path, INGEST_SCHEMA)
        if held is None:
            return self.spark.createDataFrame([], INGEST_SCHEMA).select(*INGEST_COLUMNS)
        return held.select(*INGEST_COLUMNS)


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    job = IncrementalIngest(spark, root)
    job.run()
    return job.result()


def health_windows_stream(spark: SparkSession, source_path: str, out_path: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> None:
    """Hourly capture-health counts; each capture counted once, late captures included.

    Deduplication state is keyed by snapshot_id with no watermark, so no
    capture is dropped for lateness; the hourly counts are rewritten in full
    (complete mode) after each micro-batch.
    """
    stream = _stream(spark, source_path, PRODUCT_PAGES, max_files_per_trigger)
    counts = (
        stream.select("snapshot_id", "fetched_at", C.page_status(F.col("html")).alias("status"))
        .dropDuplicates(["snapshot_id"])
        .groupBy(F.window("fetched_at", "1 hour").alias("w"), "status")
        .agg(F.count(F.lit(1)).alias("captures"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status", "captures")
    )

    def publish(df, batch_id):
        df.write.mode("overwrite").parquet(out_path)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    )
    _run(query, stop_after_batches)


def stream_health_windows(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(prepare(spark), "health-windows")
    health_windows_stream(spark, table_path(root, "product_pages"), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def capture_dedup_stream(spark: SparkSession, source_path: str, out_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> None:
    """Append each product capture exactly once to a Parquet table (file sink + dedup state)."""
    stream = _stream(spark, source_path, PRODUCT_PAGES, max_files_per_trigger)
    query = (
        stream.dropDuplicates(["snapshot_id"])
        .writeStream.format("parquet").option("path", out_path)
        .option("checkpointLocation", checkpoint_path).outputMode("append").trigger(availableNow=True).start()
    )
    _run(query, stop_after_batches)


def stream_capture_dedup(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(prepare(spark), "capture-dedup")
    capture_dedup_stream(spark, table_path(root, "product_pages"), f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(PRODUCT_PAGES).parquet(f"{base}/out").select(
        "snapshot_id", "url", "fetched_at", "landed_at", "html"
    )


def listing_links_stream(spark: SparkSession, source_path: str, out_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> None:
    """Append the result anchors of each listing capture once, as captures arrive.

    Captures are parsed first and deduplicated by snapshot_id on the small
    parsed rows, so the HTML never enters the deduplication shuffle.
    """
    stream = _stream(spark, source_path, LISTING_PAGES, max_files_per_trigger)
    parsed = passes.listing_pass(stream.select("snapshot_id", "run_id", "category", "page_no", "fetched_at", "html"))
    links = L.listing_links(parsed.dropDuplicates(["snapshot_id"])).drop("fetched_at")
    query = (
        links.writeStream.format("parquet").option("path", out_path)
        .option("checkpointLocation", checkpoint_path).outputMode("append").trigger(availableNow=True).start()
    )
    _run(query, stop_after_batches)


def stream_listing_links(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(prepare(spark), "listing-links")
    listing_links_stream(spark, table_path(root, "listing_pages"), f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(
        "snapshot_id bigint, run_id string, category string, page_no int, link_pos int, href string"
    ).parquet(f"{base}/out")


def price_lows_stream(spark: SparkSession, source_path: str, out_path: str, checkpoint_path: str,
                      max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> None:
    """Report every price below all earlier ones of its product, and correct the report when captures come late.

    The state of a product and currency is its lows so far, which are few however often it is captured.
    Each micro-batch writes the lows of the products it touches to a folder of its own; a repeated batch
    replaces its folder. ``read_price_lows`` takes each product's latest.
    """
    priced = prices.priced_captures(_stream(spark, source_path, PRODUCT_PAGES, max_files_per_trigger))
    numbers = priced.select(
        "url", "currency", "snapshot_id", F.unix_micros("fetched_at").alias("fetched_us"), (F.col("price_amount") * 100).cast("bigint").alias("cents")
    )
    lows = numbers.groupBy("url", "currency").applyInPandasWithState(prices.update_lows, prices.LOWS, prices.LOWS_STATE, "update", GroupStateTimeout.NoTimeout)

    def publish(df, batch_id):
        df.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    query = (
        lows.writeStream.outputMode("update").foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    )
    _run(query, stop_after_batches)


def read_price_lows(spark: SparkSession, out_path: str) -> DataFrame:
    """The lows reported so far, one row per capture."""
    schema = f"{prices.LOWS}, batch_id bigint"
    reported = _read_or_none(spark, out_path, schema)
    if reported is None:
        reported = spark.createDataFrame([], schema)
    latest = F.rank().over(Window.partitionBy("url", "currency").orderBy(F.desc("batch_id")))
    amount = lambda cents: (F.col(cents).cast("decimal(14,0)") / 100).cast("decimal(12,2)")
    return reported.withColumn("age", latest).where("age = 1 AND cents_before > 0").select(
        "snapshot_id", "url", F.timestamp_micros("fetched_us").alias("fetched_at"), "currency",
        amount("cents").alias("price_amount"), amount("cents_before").alias("lowest_before"),
    )


def stream_price_lows(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(prepare(spark), "price-lows")
    price_lows_stream(spark, table_path(root, "product_pages"), f"{base}/out", f"{base}/checkpoint")
    return read_price_lows(spark, f"{base}/out")
