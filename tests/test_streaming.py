"""Streaming jobs: results equal their batch forms, also after a stop and a restart from the checkpoint."""

import os

import pytest

from shelfline.plans import captures, listings, runs
from shelfline.streaming import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def split_copy(spark, root, table, folder, parts=5):
    """The table written as several files, so a stream sees it arrive in pieces."""
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    df.repartitionByRange(parts, "landed_at").write.mode("overwrite").parquet(folder)
    return folder


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_incremental_ingest_restart(spark, root, tmp_path):
    src = split_copy(spark, root, "listing_pages", str(tmp_path / "lp"))
    job = jobs.IncrementalIngest(spark, root, work_dir=str(tmp_path / "work"))
    job.run(source_path=src, max_files_per_trigger=1, stop_after_batches=2)
    job.run(source_path=src, max_files_per_trigger=1)
    cols = ["category", "id", "url", "title", "price", "run_id", "about_text", "image_url"]
    got = rows(job.result(), cols)
    assert len(got) == len({(r[0], r[1]) for r in got})
    assert got == rows(runs.incremental_batch(spark, root), cols)
    # A second run over the same input adds nothing.
    job.run(source_path=src, max_files_per_trigger=1)
    assert rows(job.result(), cols) == got


def test_product_page_that_arrives_after_its_listing(spark, root, tmp_path):
    folder = tmp_path / "late"
    for table in ("listing_pages", "bronze_files", "category_nodes"):
        spark.read.parquet(os.path.join(root, f"{table}.parquet")).write.parquet(str(folder / f"{table}.parquet"))
    pages = spark.read.parquet(os.path.join(root, "product_pages.parquet"))
    target = str(folder / "product_pages.parquet")
    pages.where("pmod(hash(url), 2) = 0").write.parquet(target)
    job = jobs.IncrementalIngest(spark, str(folder), work_dir=str(tmp_path / "late-work"))
    job.run()
    early = job.result().count()
    pages.where("pmod(hash(url), 2) = 1").write.mode("append").parquet(target)
    # Without new listing captures, those of earlier invocations are not read.
    os.rename(job.captures_path, f"{job.captures_path}-away")
    job.run()
    os.rename(f"{job.captures_path}-away", job.captures_path)
    assert early < job.result().count() == runs.incremental_batch(spark, root).count()


def test_commit_cut_short_is_repeated(spark, root, tmp_path):
    job = jobs.IncrementalIngest(spark, root, work_dir=str(tmp_path / "cut"))
    job.run()
    cols = ["category", "id", "url", "run_id"]
    whole = rows(job.result(), cols)
    # As if the first commit had stopped after it appended its products: its waiting links and its entry are missing.
    job.waiting_path, job.commits_path = str(tmp_path / "new-waiting"), str(tmp_path / "new-commits")
    job.run()
    assert rows(job.result(), cols) == whole


def test_listings_that_arrive_over_several_invocations(spark, root, tmp_path):
    pages = spark.read.parquet(os.path.join(root, "listing_pages.parquet")).cache()
    source = str(tmp_path / "arriving")
    job = jobs.IncrementalIngest(spark, root, work_dir=str(tmp_path / "arriving-work"))
    for part in range(3):  # pages of one run and category are spread over all three
        pages.where(f"pmod(snapshot_id, 3) = {part}").coalesce(1).write.mode("append").parquet(source)
        job.run(source_path=source)
    got = {(r.category, r.id) for r in job.result().collect()}
    assert got >= {(r.category, r.id) for r in runs.incremental_batch(spark, root).collect()}
    assert job.result().count() == len(got)


def test_capture_dedup_restart(spark, root, tmp_path):
    src = split_copy(spark, root, "product_pages", str(tmp_path / "pp"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.capture_dedup_stream(spark, src, out, ckpt, max_files_per_trigger=1, stop_after_batches=2)
    jobs.capture_dedup_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    got = rows(spark.read.parquet(out), ["snapshot_id", "url"])
    expected = rows(spark.read.parquet(os.path.join(root, "product_pages.parquet")).dropDuplicates(["snapshot_id"]), ["snapshot_id", "url"])
    assert got == expected


def test_listing_links_stream_restart(spark, root, tmp_path):
    src = split_copy(spark, root, "listing_pages", str(tmp_path / "lp2"))
    out, ckpt = str(tmp_path / "out2"), str(tmp_path / "ckpt2")
    jobs.listing_links_stream(spark, src, out, ckpt, max_files_per_trigger=1, stop_after_batches=2)
    jobs.listing_links_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    cols = ["snapshot_id", "link_pos", "href"]
    assert rows(spark.read.parquet(out), cols) == rows(listings.listing_links(spark, root), cols)


def test_health_windows_count_each_capture_once(spark, root):
    from pyspark.sql import functions as F

    got = rows(jobs.stream_health_windows(spark, root), ["window_start", "window_end", "status", "captures"])
    scan = captures.page_scan(spark, root).where("kind = 'product'").select("snapshot_id", "fetched_at")
    health = captures.page_health(spark, root).where("kind = 'product'").join(scan, "snapshot_id")
    batch = health.groupBy(F.window("fetched_at", "1 hour").alias("w"), "status").count().select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status", F.col("count").alias("captures")
    )
    assert got == rows(batch, ["window_start", "window_end", "status", "captures"])
