"""Audit jobs on one small made-up catalog, with expected rows written by hand."""

import hashlib

import pytest

from builders import ERROR_HTML, listing_html, product_html, ts, write_tables
from shelfline.plans import captures, legacy, listings, runs

SHOP = "https://shop.example.com"
A, B, C, M, X, Z = (SHOP + path for path in ("/A/dp/P1", "/B/dp/P1", "/C/dp/P3", "/M/dp/P5", "/X", "/Z/dp/P7"))


def pid(url):
    return hashlib.md5(url.encode()).hexdigest()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    jeans = ["/A/dp/P1/ref=a", "/B/dp/P1/ref=a", "/X/ref/dp/P9", "/C/dp/P3/ref=a", "/M/dp/P5/ref=a"]
    first = (11, A, ts(2, 1), ts(2, 1), product_html(title="T1", whole="10.", fraction="00", byline="Brand: Acme", facts=[("Color", "Red"), ("Fit Type:", "Slim")]))
    return write_tables(
        spark, str(tmp_path_factory.mktemp("audits")),
        listing_pages=[
            (1, "r1", "jeans", 1, ts(1, 10), ts(1, 10), listing_html(jeans, next_link=False)),
            (2, "r1", "tees", 1, ts(1, 11), ts(1, 11), listing_html(["/A/dp/P1/ref=b", "/M/dp/P5/ref=z"], next_link=False)),
        ],
        product_pages=[
            first, first,
            (12, A, ts(3, 1), ts(3, 1), product_html(title="T1b", whole="12.", fraction="00")),
            (13, A, ts(3, 2), ts(3, 2), ERROR_HTML),
            (14, B, ts(2, 1), ts(2, 1), None),
            (15, C, ts(2, 1), ts(2, 1), product_html(title=None)),
            (16, Z, ts(2, 5), ts(2, 5), product_html(title="Z")),
        ],
        bronze_files=[("jeans_bronze.csv", "id,url\r\nx1,u\r\nx1,u\r\nx2,u\r\n"), ("old/jeans_bronze.csv", "id,url\r\nx1,u\r\n")],
        category_nodes=[("jeans", "n:1", 1), ("tees", "n:2", 2)],
    )


CASES = [
    (listings.link_pages, "category, link_pos, snapshot_id, has_title", [
        ("jeans", 1, 11, True), ("jeans", 1, 12, True), ("jeans", 1, 13, False), ("jeans", 2, 14, False), ("jeans", 4, 15, False),
        ("tees", 1, 11, True), ("tees", 1, 12, True), ("tees", 1, 13, False)]),
    (listings.missing_snapshots, "category, url, id, n_links, string(first_fetched_at)", [
        ("jeans", M, pid(M), 1, "2025-03-01 10:00:00"), ("jeans", X, pid(X), 1, "2025-03-01 10:00:00"), ("tees", M, pid(M), 1, "2025-03-01 11:00:00")]),
    (listings.orphan_captures, "url, n_captures, string(first_fetched_at)", [(Z, 1, "2025-03-02 05:00:00")]),
    (listings.url_variant_ids, "code, n_urls, n_ids, urls", [("P1", 2, 2, [A, B])]),
    (listings.collapsed_links, "href, url, id, n_links", [("/X/ref/dp/P9", X, pid(X), 1)]),
    (listings.approx_distinct_ids, "category, approx_ids", [("jeans", 5.0), ("tees", 2.0)]),
    (runs.cross_category_products, "id, n_categories, categories", [(pid(A), 2, ["jeans", "tees"])]),
    (runs.brand_counts, "category, brand, products", [("jeans", "Acme", 1), ("tees", "Acme", 1)]),
    (runs.cap_backlog, "run_id, category, eligible, saved, backlog", [("r1", "jeans", 1, 1, 0), ("r1", "tees", 1, 1, 0)]),
    (runs.approx_price_quantiles, "category, currency, n, p50, p90", [("jeans", "$", 1, 10.0, 10.0), ("tees", "$", 1, 10.0, 10.0)]),
    (captures.snapshot_history, "url, n_captures, repeated_rows, n_error, n_missing, n_no_title, string(first_usable_at), string(last_fetched_at)", [
        (A, 3, 1, 1, 0, 0, "2025-03-02 01:00:00", "2025-03-03 02:00:00"), (B, 1, 0, 0, 1, 0, None, "2025-03-02 01:00:00"),
        (C, 1, 0, 0, 0, 1, None, "2025-03-02 01:00:00"), (Z, 1, 0, 0, 0, 0, "2025-03-02 05:00:00", "2025-03-02 05:00:00")]),
    (captures.latest_usable_capture, "url, snapshot_id, string(fetched_at), title, price", [
        (A, 12, "2025-03-03 01:00:00", "T1b", "12.00 $"), (Z, 16, "2025-03-02 05:00:00", "Z", "29.99 $")]),
    (captures.product_health_daily, "string(day), captures, error, missing, no_title, usable", [
        ("2025-03-02", 4, 0, 1, 1, 2), ("2025-03-03", 2, 1, 0, 0, 1)]),
    (captures.fact_key_catalog, "key, n_captures, n_urls, base_name", [("color", 1, 1, True), ("fit_type", 1, 1, False)]),
    (captures.base_field_overrides, "snapshot_id, field, base_value, fact_value, applied", [(11, "color", "Blue", "Red", True)]),
    (captures.approx_top_urls, "url, approx_captures", [(A, 3.0), (B, 1.0), (C, 1.0), (Z, 1.0)]),
    (legacy.legacy_duplicate_ids, "category, id, n_records, n_files", [("jeans", "x1", 3, 2)]),
]


@pytest.mark.parametrize("job, columns, expected", CASES, ids=[job.__name__ for job, _, _ in CASES])
def test_values(spark, root, job, columns, expected):
    job(spark, root).createOrReplaceTempView("audited")
    assert sorted(map(tuple, spark.sql(f"SELECT {columns} FROM audited").collect())) == expected
