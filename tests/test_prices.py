"""Price index, price lows, shelf moves and parity with legacy records, against plain versions and small made-up tables."""

import datetime as dt
import hashlib
import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from builders import ERROR_HTML, listing_html, product_html, ts, write_tables
from shelfline.operators import prices
from shelfline.plans import catalog, listings
from shelfline.sources.tables import PRODUCT_PAGES
from shelfline.streaming import jobs

SHOP = "https://shop.example.com"


def url(n):
    return f"{SHOP}/Item-{n}/dp/P{n:05d}"


def href(n, slug="Item"):
    return f"/{slug}-{n}/dp/P{n:05d}/ref=sr_1"


def page(number, n, at, price="10.", symbol="$", **fields):
    return number, url(n), at, at, product_html(whole=price, fraction="00", symbol=symbol, **fields)


def test_shelf_moves(spark, tmp_path):
    last = lambda *numbers: listing_html([href(n) for n in numbers], next_link=False)
    pages = [
        (1, "r1", "jeans", 1, ts(1), ts(1), listing_html([href(1), href(2), "/Set-9/dp/ref", href(1), href(3)])),
        (2, "r1", "jeans", 2, ts(1), ts(1), last(4)),
        (3, "r0", "jeans", 1, ts(2), ts(2), listing_html([href(2, "Other"), href(1), href(5)], next_link=False)),  # the later run, whatever its name
        (3, "r0", "jeans", 1, ts(2), ts(2), listing_html([href(2, "Other"), href(1), href(5)], next_link=False)),
        (4, "r2", "jeans", 1, ts(3), ts(3), listing_html([])),  # shows nothing, so it isn't compared
        (5, "r3", "jeans", 1, ts(4), ts(4), last(2, 1, 5, 6)),
        (6, "r3", "tees", 1, ts(4), ts(4), last(1)),
    ]
    root = write_tables(spark, str(tmp_path), listing_pages=pages)
    got = {(r.run_id, r.code): (r.previous_run_id, r.position, r.previous_position, r.change) for r in catalog.shelf_moves(spark, root).collect()}
    assert got == {
        ("r0", "P00001"): ("r1", 2, 1, "down"), ("r0", "P00002"): ("r1", 1, 2, "up"), ("r0", "P00003"): ("r1", None, 3, "left"),
        ("r0", "P00004"): ("r1", None, 4, "unknown"), ("r0", "P00005"): ("r1", 3, None, "entered"),
        ("r3", "P00002"): ("r0", 1, 1, "same"), ("r3", "P00001"): ("r0", 2, 2, "same"), ("r3", "P00005"): ("r0", 3, 3, "same"), ("r3", "P00006"): ("r0", 4, None, "unknown"),
    }


def plain_index(observed):
    """100 for the first week of {(product, week): mean logarithm}, by least squares over all levels at once."""
    products, weeks = sorted({p for p, _ in observed}), sorted({w for _, w in observed})
    linked, grown = {weeks[0]}, True
    while grown:
        near = {p for p, w in observed if w in linked}
        wider = linked | {w for p, w in observed if p in near}
        grown, linked = wider != linked, wider
    rows = np.zeros((len(observed), len(products) + len(weeks)))
    for row, (p, w) in zip(rows, observed):
        row[products.index(p)] = row[len(products) + weeks.index(w)] = 1
    level = np.linalg.lstsq(rows, np.array(list(observed.values())), rcond=None)[0][len(products) :]
    return {w: 100 * math.exp(level[i] - level[0]) if w in linked else None for i, w in enumerate(weeks)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_index_equals_plain_least_squares(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    product_pages = spark.read.schema(PRODUCT_PAGES).parquet(f"{root}/product_pages.parquet")
    priced = {r.snapshot_id: r for r in prices.priced_captures(product_pages).collect() if r.price_amount}
    categories = defaultdict(set)
    by_href = defaultdict(set)
    for r in listings.product_link_filter(spark, root).collect():
        by_href[r.href].add(r.category)
    for r in listings.canonical_url(spark, root).collect():
        categories[r.url] |= by_href[r.href]
    logs = defaultdict(list)
    for r in priced.values():
        day = r.fetched_at.astimezone(dt.timezone.utc).date()
        for category in categories[r.url]:
            logs[category, r.currency, r.url, day - dt.timedelta(day.weekday())].append(math.log(r.price_amount))
    groups = defaultdict(dict)
    for (category, currency, link, week), found in logs.items():
        groups[category, currency][link, week] = sum(found) / len(found)
    expected = {(*group, week): index for group, observed in groups.items() for week, index in plain_index(observed).items()}
    got = {(r.category, r.currency, r.week): r for r in catalog.price_index(spark, root).collect()}
    assert got.keys() == expected.keys() and len(got) > 20
    for key, index in expected.items():
        assert got[key].price_index == (index and pytest.approx(index, rel=1e-8))
        assert got[key].products == len({link for category, currency, link, week in logs if (category, currency, week) == key})


def test_legacy_parity(spark, tmp_path):
    records = f"id,url,title,price,rating,brand,color\r\nreplaced,{url(1)},Slim Jean,10.00 $,4.5,northpeak,\r\nx,{url(2)},Never captured,,,,\r\nx,{url(3)},Failed,,,,\r\n"
    pages = [page(1, 1, ts(1)), page(1, 1, ts(1)), page(2, 1, ts(2), price="9.", color=None), (3, url(3), ts(1), ts(1), ERROR_HTML), page(4, 1, ts(3), price=None)]
    about = [(f"about_item/{hashlib.md5(url(1).encode()).hexdigest()}.txt", "Soft\nWarm "), ("about_item/replaced.txt", "Soft\nWarm")]
    root = write_tables(spark, str(tmp_path), bronze_files=[("a/jeans_bronze.csv", records)], about_files=about, product_pages=pages)
    got = {(r.record_no, r.field): (r.legacy, r.captured, r.agrees) for r in catalog.legacy_parity(spark, root).collect()}
    assert got == {
        (1, "title"): ("Slim Jean", ["Slim Jean"], True), (1, "price"): ("10.00 $", ["", "10.00 $", "9.00 $"], True), (1, "rating"): ("4.5", ["4.5"], True),
        (1, "brand"): ("northpeak", ["Northpeak"], False), (1, "color"): ("", ["Blue", "N/A"], False), (1, "about_text"): ("Soft\nWarm ", ["Soft\nWarm"], False),
    }


def test_lows_can_be_found_in_parts():
    random = np.random.default_rng(5)
    for _ in range(200):
        captures = [(int(at), int(price), n) for n, (at, price) in enumerate(random.integers(0, 8, (12, 2)))]
        earlier = {c: [price for at, price, _ in captures if at < c[0]] for c in captures}
        expected = [(*c, min(before, default=0)) for c, before in sorted(earlier.items()) if not before or c[1] < min(before)]
        assert prices.lows(captures) == expected
        known = []
        for n in random.permutation(12):
            known = [low[:3] for low in prices.lows([*known, captures[n], captures[n]])]
        assert prices.lows(known) == expected


def test_late_captures_correct_the_price_lows(spark, tmp_path):
    source, out = str(tmp_path / "pages"), str(tmp_path / "out")

    def arrive(*pages):
        spark.createDataFrame(list(pages), PRODUCT_PAGES).coalesce(1).write.mode("append").parquet(source)
        jobs.price_lows_stream(spark, source, out, str(tmp_path / "checkpoint"))
        return {r.snapshot_id: (r.price_amount, r.lowest_before) for r in jobs.read_price_lows(spark, out).collect()}

    price = lambda *amounts: tuple(map(Decimal, amounts))
    assert arrive(page(1, 1, ts(5), "10."), page(2, 1, ts(6), "8."), page(3, 1, ts(6), "9."), page(4, 1, ts(6), "5.", symbol="€"), page(9, 2, ts(1), "3.")) == {
        2: price("8.00", "10.00"), 3: price("9.00", "10.00"),
    }
    # Late: one low now has a lower price before it, another one is none any more.
    assert arrive(page(5, 1, ts(5, 5), "9."), page(2, 1, ts(6), "8."), page(6, 1, ts(2), "11.")) == {
        1: price("10.00", "11.00"), 5: price("9.00", "10.00"), 2: price("8.00", "9.00"),
    }
    assert arrive(page(7, 2, ts(2), "2."), page(8, 2, ts(3), "2."))[7] == price("2.00", "3.00")
