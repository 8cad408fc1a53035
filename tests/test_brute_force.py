"""The run jobs against plain-Python versions, on the sf0.01 tables and the odd-rows tables."""

import os

import pytest

from brute_force import Catalog
from shelfline.plans import runs

COLS = ["category", "id", "url", "title", "price", "rating", "brand", "color", "about_text", "image_url", "run_id", "save_no"]


def key(r):
    return tuple(r[c] for c in COLS) + (tuple(sorted((r["facts"] or {}).items())),)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, Catalog(root)


def test_first_run_matches(spark, folder):
    root, catalog = folder
    run = catalog.runs[0]
    expected = sorted(key(r) for r in catalog.replay(20) if r["run_id"] == run)
    got = sorted(key(r.asDict()) for r in runs.new_products_run(spark, root, run).collect())
    assert got == expected


def test_capped_replay_matches(spark, folder):
    root, catalog = folder
    expected = sorted(key(r) + (r["run_seq"],) for r in catalog.replay(5))
    got = sorted(key(r.asDict()) + (r["run_seq"],) for r in runs.history_replay(spark, root, cap=5).collect())
    assert got == expected


def test_listing_depth_and_funnel(spark, folder):
    from brute_force import link_funnel, listing_depth
    from shelfline.plans import listings

    root, catalog = folder
    depth = {(r["run_id"], r["category"]): (r["pages_kept"], r["pages_used"], r["max_page_used"], r["stop_reason"])
             for r in listings.listing_depth(spark, root).collect()}
    assert depth == listing_depth(catalog)
    names = ["anchors", "product_links", "distinct_ids", "new_ids", "captured_ids", "usable_ids", "saved"]
    funnel = {(r["run_id"], r["category"]): tuple(r[c] for c in names) for r in runs.link_funnel(spark, root).collect()}
    assert funnel == link_funnel(catalog)
