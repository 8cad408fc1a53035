"""Small input tables built by the tests. All pages, names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from shelfline.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def listing_html(hrefs, next_link=True, extra=""):
    anchors = []
    for h in hrefs:
        if h is None:
            anchors.append('<a class="a-link-normal s-no-outline">no href</a>')
        else:
            anchors.append(f'<a class="a-link-normal s-no-outline" href="{h}">x</a>')
    nxt = '<a class="s-pagination-next" href="/s?page=2">Next</a>' if next_link else (
        '<span class="s-pagination-next s-pagination-disabled">Next</span>'
    )
    return "<html><body>" + "".join(anchors) + nxt + extra + "</body></html>"


def product_html(title="Slim Jean", whole="29.", fraction="99", symbol="$", rating="4.5 out of 5 stars",
                 byline="Visit the Northpeak Store", color="Blue", facts=(), bullets=("Soft", "", "Warm"),
                 image='data-old-hires="" src="https://img.example.com/1.jpg"', extra=""):
    parts = ["<html><body>"]
    if title is not None:
        parts.append(f'<span id="productTitle"> {title} </span>')
    if byline is not None:
        parts.append(f'<a id="bylineInfo">{byline}</a>')
    if rating is not None:
        parts.append(f'<span class="a-icon-alt">{rating}</span>')
    if symbol is not None:
        parts.append(f'<span class="a-price-symbol">{symbol}</span>')
    if whole is not None:
        parts.append(f'<span class="a-price-whole">{whole}</span>')
    if fraction is not None:
        parts.append(f'<span class="a-price-fraction">{fraction}</span>')
    if color is not None:
        parts.append(f'<span class="selection">{color}</span>')
    for label, value in facts:
        parts.append(
            '<div class="product-facts-detail"><div class="a-col-left"><span class="a-color-base">'
            f'{label}</span></div><div class="a-col-right"><span class="a-color-base">{value}</span></div></div>'
        )
    if bullets is not None:
        items = "".join(f'<li><span class="a-list-item">{b}</span></li>' for b in bullets)
        parts.append(f"<h3>About this item</h3><ul>{items}</ul>")
    if image is not None:
        parts.append(f"<img id=\"landingImage\" {image}>")
    parts.append(extra + "</body></html>")
    return "".join(parts)


ERROR_HTML = '<html><body><img src="/error/500_503.png">Sorry! Something went wrong</body></html>'
CHALLENGE_HTML = "<html><body><p>Type the characters you see</p></body></html>"


def write_tables(spark, root: str, **tables) -> str:
    """Write the given tables (name -> list of tuples in schema order) as Parquet under ``root``."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
