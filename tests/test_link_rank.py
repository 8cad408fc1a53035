"""Ranks of linked products, against a dense solution and on small made-up pages."""

import numpy as np
import pytest

from builders import ERROR_HTML, listing_html, product_html, ts, write_tables
from shelfline.operators import link_graph
from shelfline.plans import catalog


def dense_rank(size, links):
    """The rank equations solved directly."""
    passed = np.full((size, size), 1 / size)
    for source in {a for a, _ in links}:
        targets = [b for a, b in links if a == source]
        passed[:, source] = 0
        passed[targets, source] = 1 / len(targets)
    return np.linalg.solve(np.eye(size) - 0.85 * passed, np.full(size, 0.15 / size))


def test_rank_equals_a_dense_solution(spark):
    random = np.random.default_rng(3)
    # Node 0 is linked from everywhere, 30 to 39 have no links, 40 and 41 only link to each other.
    links = {(int(a), int(b)) for a, b in random.integers(0, 30, (90, 2)) if a != b} | {(n, 0) for n in range(1, 30)} | {(3, 35), (40, 41), (41, 40)}
    found = link_graph.rank(spark.createDataFrame([(str(n),) for n in range(42)], "code string"), spark.createDataFrame([(str(a), str(b)) for a, b in links], "code string, target string")).collect()
    expected = dense_rank(42, links)
    assert len(found) == 42 and sum(r.rank for r in found) == pytest.approx(1)
    for r in found:
        assert r.rank == pytest.approx(expected[int(r.code)], rel=1e-7)
        assert r.links_in == sum(b == int(r.code) for _, b in links)


def test_products_are_ranked_by_their_newest_page(spark, tmp_path):
    url = lambda code, slug="Item": f"https://shop.example.com/{slug}/dp/{code}"
    page = lambda number, link, day, *hrefs: (number, link, ts(day), ts(day), product_html(extra="".join(f'<a class="x" href="{h}">y</a>' for h in hrefs)))
    pages = [
        page(1, url("A"), 1, "/Item/dp/OLD"),
        page(2, url("A", "Best"), 2, "/Item/dp/B/ref=1", "/New/dp/B?x=1", "/Item/dp/A", "/help", "/Item/dp/C&amp;D"),
        page(2, url("A", "Best"), 2, "/Item/dp/B/ref=1", "/New/dp/B?x=1", "/Item/dp/A", "/help", "/Item/dp/C&amp;D"),
        (3, url("A"), ts(3), ts(3), ERROR_HTML), page(4, url("B"), 1), (5, url("E"), ts(1), ts(1), None), page(6, "https://shop.example.com/none", 1, "/Item/dp/F"),
    ]
    root = write_tables(spark, str(tmp_path), product_pages=pages, listing_pages=[(1, "r", "c", 1, ts(1), ts(1), listing_html(["/Item/dp/L/ref", "/Set/ref/dp/M"]))])
    found = {r.code: (r.url, r.links_in, r.captured) for r in catalog.link_rank(spark, root).collect()}
    assert found == {
        "A": (url("A", "Best"), 0, True), "B": (url("B"), 1, True), "C&D": (url("C&D"), 1, False), "E": (url("E"), 0, False), "L": (url("L"), 0, False),
    }
    assert catalog.link_rank(spark, write_tables(spark, str(tmp_path / "none"))).collect() == []
