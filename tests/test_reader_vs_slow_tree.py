"""The fast HTML reader builds the same tree as a slow html.parser-based builder, on every stored page."""

import os

import pyarrow.parquet as pq
import pytest

from slow_tree import slow_tree, shape
from shelfline.functions import markup

TRICKY = [
    '<p class="a b" id=x><b>Slim</b> Fit &amp; <!-- c --> X<br/><img src=a.jpg alt="a>b"><script>var a="</div>";</script>tail</p>',
    "<div><span>unclosed<div>inner</div></span></div></p>stray",
    "<ul><li>one<li>two</ul>",
    "a < b and c <> d <3 </ e>",
    '<a href="/x?a=1&amp;b=2" data-x=\'q"\' checked>t</a>',
    "<STYLE>p{}</style><Script type=x>if (a<b) {}</SCRIPT><P>x</P>",
    "<!DOCTYPE html><?xml x?><![CDATA[z]]>text",
    "&lt;b&gt; &#233; &eacute &notit;",
]


@pytest.mark.parametrize("html", TRICKY)
def test_tricky_markup(html):
    assert shape(markup.parse(html)) == shape(slow_tree(html))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_all_stored_pages(data_dir, folder):
    mismatches = []
    for table in ("listing_pages", "product_pages"):
        for html in pq.read_table(os.path.join(data_dir, folder, f"{table}.parquet"), columns=["html"]).column("html").to_pylist():
            if html is not None and shape(markup.parse(html)) != shape(slow_tree(html)):
                mismatches.append(html[:80])
    assert mismatches == []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_title_reader_stops_early_with_the_same_title(data_dir, folder):
    path = os.path.join(data_dir, folder, "product_pages.parquet")
    for html in pq.read_table(path, columns=["html"]).column("html").to_pylist():
        if html is not None:
            assert markup.read_title(html)["title_raw"] == markup.read_product(html)["title_raw"]


def test_title_reader_cases():
    # The unclosed p stays inside the title until the div closes both.
    html = '<div><span id="productTitle"><b>A</b> B<p>tail</div><span id="productTitle">2</span>'
    assert markup.read_title(html)["title_raw"] == "ABtail" == markup.read_product(html)["title_raw"]
    assert markup.read_title('<img id="productTitle"><p>x</p>')["title_raw"] == ""
    assert markup.read_title("<p>none</p>")["title_raw"] is None
