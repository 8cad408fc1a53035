"""Change history, drift, the product catalog, classification and shelf share, on small made-up tables."""

import datetime as dt
import hashlib

import pytest

from builders import ERROR_HTML, listing_html, product_html, ts, write_tables
from shelfline.operators import classifier
from shelfline.plans import catalog, runs

SHOP = "https://shop.example.com"


def url(n):
    return f"{SHOP}/Item-{n}/dp/P{n:05d}"


def href(n):
    return f"/Item-{n}/dp/P{n:05d}/ref=sr_1"


def id_of(n):
    return hashlib.md5(url(n).encode()).hexdigest()


def page(number, n, at, **fields):
    return number, url(n), at, at, product_html(**fields)


def test_versions_follow_every_change(spark, tmp_path):
    same = {"title": "One", "facts": [("Fit", "slim"), ("Origin", "here")]}
    swapped = {"title": "One", "facts": [("Origin", "here"), ("Fit", "slim")]}
    pages = [
        page(1, 1, ts(1, 10), **same),
        page(2, 1, ts(1, 11), **swapped),  # facts in another order
        page(2, 1, ts(1, 11), **swapped),  # a copy
        (3, url(1), ts(1, 12), ts(1, 12), ERROR_HTML),  # ends nothing
        page(4, 1, ts(3, 9), **same),  # two days later
        page(5, 1, ts(3, 10), **same, whole=None),
        page(7, 1, ts(3, 11), **same, whole=None),
        page(6, 1, ts(3, 11), **same),  # at the same time, but with a smaller number
        page(8, 1, ts(9, 1), **same),
        page(9, 2, ts(2), title="Two"),
    ]
    root = write_tables(spark, str(tmp_path / "v"), product_pages=list(reversed(pages)))
    rows = sorted(catalog.product_versions(spark, root).collect(), key=lambda r: (r.url, r.version_no))
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    assert [(r.version_no, utc(r.valid_from), utc(r.valid_to), r.is_current, r.n_captures, r.price) for r in rows if r.url == url(1)] == [
        (1, ts(1, 10), ts(3, 10), False, 3, "29.99 $"),
        (2, ts(3, 10), ts(3, 11), False, 1, None),
        (3, ts(3, 11), ts(3, 11), False, 1, "29.99 $"),
        (4, ts(3, 11), ts(9, 1), False, 1, None),
        (5, ts(9, 1), None, True, 1, "29.99 $"),
    ]
    assert rows[0].facts == {"fit": "slim", "origin": "here"} and rows[0].id == id_of(1)
    assert [(r.version_no, r.is_current) for r in rows if r.url == url(2)] == [(1, True)]


def test_versions_equal_a_plain_walk(spark, data_dir):
    from shelfline.plans import captures

    root = f"{data_dir}/odd"
    times = {r.snapshot_id: (r.url, r.fetched_at) for r in captures.title_gate(spark, root).collect()}
    walk = sorted((*times[r.snapshot_id], r.snapshot_id, r) for r in captures.facts_override(spark, root).collect())
    expected, last = [], None
    for link, at, _, r in walk:
        state = link, r.title, r.price, r.rating, r.brand, r.color, sorted(r.facts.items())
        if state == last:
            expected[-1][2] += 1
        else:
            expected.append([link, at, 1])
        last = state
    got = catalog.product_versions(spark, root).orderBy("url", "version_no").collect()
    assert sorted([r.url, r.valid_from, r.n_captures] for r in got) == sorted(expected)


def test_drift_counts_calendar_days(spark, tmp_path):
    pages = [
        page(1, 1, ts(1, 5), color=None), page(1, 1, ts(1, 5), color=None), page(2, 1, ts(1, 23)), page(3, 2, ts(8), color=None, facts=[("Color", "Navy")]),
        page(4, 2, ts(9), title="", image=None), (5, url(2), ts(9), ts(9), ERROR_HTML), page(6, 2, ts(20)),
    ]
    root = write_tables(spark, str(tmp_path / "d"), product_pages=pages)
    found = {(r.day.day, r.field): (r.captures, r.missing, r.missing_share, r.prior_share) for r in catalog.extraction_drift(spark, root).collect()}
    assert len(found) == 4 * 8
    assert found[1, "color"] == (2, 1, 0.5, None)
    assert found[8, "color"] == (1, 1, 1.0, 0.5)  # a fact of that name doesn't count
    assert found[9, "color"] == (1, 0, 0.0, 1.0)  # the first day is now out of reach
    assert found[9, "title"] == (1, 1, 1.0, 0.0) and found[9, "image_url"][1] == 1
    assert found[8, "facts"][1] == 0 and found[20, "color"] == (1, 0, 0.0, None)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    listing = [
        (1, "r1", "jeans", 1, ts(1), ts(1), listing_html([href(1), href(2), href(1)], next_link=True)),
        (2, "r1", "jeans", 2, ts(1, 1), ts(1, 1), listing_html([href(3), href(9), href(2)], next_link=False)),
        (2, "r1", "jeans", 2, ts(1, 1), ts(1, 1), listing_html([href(3), href(9), href(2)], next_link=False)),
        (3, "r2", "tees", 1, ts(2), ts(2), listing_html([href(1)], next_link=False)),
    ]
    products = [
        page(1, 1, ts(1, 2), title="Old", byline="Brand: A"), page(2, 1, ts(5), title="New", byline="Brand: A", facts=[("Fit", "slim")]), (3, url(1), ts(6), ts(6), ERROR_HTML),
        page(4, 2, ts(1, 3), title="Two", byline="Brand: A"), page(5, 3, ts(1, 4), title="Three", byline="Brand: a"), page(6, 4, ts(1, 4), title="Never listed"),
    ]
    record = lambda number, n, title: f"{number},{url(n) if n else ''},{title},,4,B,C,extra\r\n"
    head = "id,url,title,price,rating,brand,color,fit\r\n"
    bronze = [
        ("b/jeans_bronze.csv", head + record("x-1", 7, "Second file") + record("x-2", 2, "Captured since")),
        ("a/tees_bronze.csv", head + record("replaced", 7, "First file") + record(id_of(7), 7, "Later record") + record("x", 0, "No address")),
    ]
    about = [(f"about_item/{id_of(7)}.txt", "Seven's text"), (f"about_item/{id_of(2)}.txt", "not used")]
    images = [(id_of(7), "i", ts(1), b"bytes"), (id_of(2), "i", ts(1), b"")]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("catalog")), listing_pages=listing, product_pages=products, bronze_files=bronze, about_files=about, image_blobs=images,
        category_nodes=[("jeans", "n", 1)],
    )


def test_catalog_joins_both_sources(spark, root):
    found = {r.url: r for r in catalog.product_catalog(spark, root).collect()}
    assert sorted(found) == [url(n) for n in (1, 2, 3, 7)]
    one, two, seven = found[url(1)], found[url(2)], found[url(7)]
    assert (one.source, one.title, one.categories, one.facts, one.about_text) == ("capture", "New", ["jeans", "tees"], {"fit": "slim"}, "Soft\nWarm")
    assert (two.source, two.title, two.categories, two.image_stored, two.about_text) == ("capture", "Two", ["jeans"], False, "Soft\nWarm")
    assert (seven.id, seven.source, seven.title, seven.price, seven.categories) == (id_of(7), "legacy", "First file", None, ["jeans", "tees"])
    assert (seven.facts, seven.about_text, seven.image_url, seven.fetched_at, seven.image_stored) == ({}, "Seven's text", None, None, True)


def test_catalog_holds_all_ingested_products(spark, data_dir):
    folder = f"{data_dir}/odd"
    known = {r.id: r.categories for r in catalog.product_catalog(spark, folder).collect()}
    assert all(r.category in known[r.id] for r in runs.incremental_batch(spark, folder).select("id", "category").collect())


def test_shelf_share(spark, root):
    found = {(r.run_id, r.category, r.brand): (r.products, r.share, r.best_position) for r in catalog.shelf_share(spark, root).collect()}
    assert found == {("r1", "jeans", "A"): (2, 0.5, 1), ("r1", "jeans", "a"): (1, 0.25, 3), ("r1", "jeans", None): (1, 0.25, 4), ("r2", "tees", "A"): (1, 1.0, 1)}


def test_classifier_learns_only_from_allowed_rows(spark):
    rows = [(n, ["title:jean" if n % 2 else "title:tee", f"text:{n % 7}"], "jeans" if n % 2 else "tees", n > 20) for n in range(60)]
    wrong = [(n, words, "other", False) if not learn else (n, words, known, learn) for n, words, known, learn in rows]
    schema = "n long, words array<string>, known string, learn boolean"
    first, second = ({r.n: r.predicted for r in classifier.predict_label(spark.createDataFrame(given, schema), "known", "learn").collect()} for given in (rows, wrong))
    assert first == second == {n: known for n, _, known, _ in rows}
    nothing = classifier.predict_label(spark.createDataFrame([(1, [], None, True)], schema), "known", "learn").collect()
    assert nothing[0].predicted is None


def test_held_out_products_are_classified_well(spark, data_dir):
    rows = [r for r in catalog.classify_products(spark, f"{data_dir}/sf0.01").collect()]
    held_out = [r for r in rows if r.held_out]
    known = [r.known for r in held_out]
    most = max(map(known.count, set(known))) / len(known)
    assert len(held_out) >= 100 and all(r.predicted for r in rows)
    assert sum(r.predicted == r.known for r in held_out) / len(held_out) >= most + (1 - most) / 2
