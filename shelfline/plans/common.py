"""Shared building blocks of the jobs: table access and the derived views most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import bronze as B
from shelfline.operators import ingest as I
from shelfline.operators import links as L
from shelfline.operators import pages as P
from shelfline.session import prepare
from shelfline.sources.tables import read_table


class Tables:
    """Input tables of one catalog folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root
        self._read = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]


def run_order(listing_pages: DataFrame) -> DataFrame:
    """Runs in time order: by earliest listing fetched_at, then run_id; run_seq from 1."""
    from pyspark.sql import Window

    firsts = listing_pages.groupBy("run_id").agg(F.min("fetched_at").alias("run_start"))
    w = Window.orderBy("run_start", "run_id")
    # A single ordered window over one row per run: the run count is small.
    return firsts.withColumn("run_seq", F.row_number().over(w))


def first_run_id(t: Tables) -> str:
    """The earliest run of the listing table, used when a job is not given a run."""
    row = run_order(t.listing_pages.select("run_id", "fetched_at")).where("run_seq = 1").select("run_id").first()
    if row is None:
        raise ValueError("listing_pages holds no run")
    return row[0]


def first_category(t: Tables) -> str:
    row = t.category_nodes.orderBy("list_order", "category").select("category").first()
    if row is None:
        raise ValueError("category_nodes is empty")
    return row[0]


def cutoff(t: Tables, run_id: str | None = None) -> DataFrame:
    lp = t.listing_pages
    if run_id is not None:
        lp = lp.where(F.col("run_id") == run_id)
    return L.listing_cutoff(P.paged_captures(lp))


def legacy_seen(t: Tables) -> DataFrame:
    return B.seen_ids(t.bronze_files)


def usable_first(t: Tables, links: DataFrame | None = None) -> DataFrame:
    """Each URL's earliest usable capture; with ``links``, only pages of their URLs are read for a title."""
    pages = t.product_pages
    if links is not None:
        pages = pages.join(links.select("url").distinct(), "url", "left_semi")
    # A minimum is the same over copies, so copies need not be removed first.
    return I.first_usable(P.product_probed(pages))


def successes(t: Tables, run_id: str | None = None, seen: DataFrame | None = None) -> DataFrame:
    """first_success rows (legacy seen ids only unless ``seen`` is given)."""
    new = L.new_links(cutoff(t, run_id), legacy_seen(t) if seen is None else seen)
    if run_id is None:
        return I.first_success(new, usable_first(t))
    new = I.stored(new)
    return I.first_success(new, usable_first(t, new))
