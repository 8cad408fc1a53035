"""Jobs that need no HTML reading, compared with DuckDB statements over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from shelfline.plans import captures, listings, sql_statements, runs

JOBS = {
    "page_health": captures.page_health,
    "duplicate_captures": captures.duplicate_captures,
    "late_arrivals": captures.late_arrivals,
    "seed_urls": listings.seed_urls,
    "image_format_audit": runs.image_format_audit,
    "capture_durations": listings.capture_durations,
    "page_scan": captures.page_scan,
    "listing_health_daily": captures.listing_health_daily,
}
TABLES = ["category_nodes", "listing_pages", "product_pages", "image_blobs", "bronze_files", "about_files"]


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_statements.NAMES)
def test_matches_duckdb(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = canon(con.execute(sql_statements.statement(name)).fetchall())
    got = canon(JOBS[name](spark, root).collect())
    assert got == expected
