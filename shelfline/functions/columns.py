"""Native column expressions for everything that follows an HTML lookup.

All functions take and return ``Column`` and stay inside whole-stage codegen
or Spark's higher-order functions; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's whitespace set for str.strip/str.split: Unicode White_Space plus U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+\z"

# Base fields of a product record, in output order.
BASE_FIELDS = ["id", "url", "title", "price", "rating", "brand", "color"]
# Base fields that a fact of the same name replaces; id and url are never replaced.
OVERRIDABLE = ["title", "price", "rating", "brand", "color"]

SHOP_ORIGIN = "https://shop.example.com"
SEARCH_BASE = "https://shop.example.com/s?i=apparel&rh="


def py_strip(c: Column) -> Column:
    """Strip leading and trailing whitespace as Python's ``str.strip`` does."""
    return F.regexp_replace(c, _STRIP_RE, "")


def first_token(c: Column) -> Column:
    """First whitespace-separated token, '' when there is none."""
    return F.regexp_extract(c, rf"(?U)^{_WS}*([^\s\x1c-\x1f]+)", 1)


def page_status(html: Column) -> Column:
    """Page health from markers anywhere in the lower-cased source."""
    low = F.lower(html)
    return (
        F.when(html.isNull(), F.lit("missing"))
        .when(low.contains("error/500_503.png") | low.contains("sorry! something went wrong"), F.lit("error"))
        .when(low.contains("we're sorry"), F.lit("suspect"))
        .otherwise(F.lit("ok"))
    )


def title_value(title_raw: Column) -> Column:
    return F.coalesce(title_raw, F.lit("N/A"))


def price_value(whole: Column, fraction: Column, symbol: Column) -> Column:
    """whole + fraction + ' ' + symbol; null when whole or symbol is absent. No point is inserted."""
    return F.concat(whole, F.coalesce(fraction, F.lit("")), F.lit(" "), symbol)


def price_amount(price: Column) -> Column:
    """The price before its last space as a decimal, thousands separators removed; null if it isn't a plain number."""
    text = F.regexp_replace(F.regexp_extract(price, r"(?s)^(.*) [^ ]*\z", 1), ",", "")
    plain = price.contains(" ") & text.rlike(r"^[0-9]+(\.[0-9]{0,2})?\z")
    return F.when(plain, text.try_cast("decimal(12,2)")).cast("decimal(12,2)")


def price_currency(price: Column) -> Column:
    """What follows the price's last space; null without one."""
    return F.when(price.contains(" "), F.regexp_extract(price, r"(?s) ([^ ]*)\z", 1))


def rating_value(rating_raw: Column) -> Column:
    tok = first_token(rating_raw)
    return F.when(rating_raw.isNull() | (tok == ""), F.lit("N/A")).otherwise(tok)


def brand_value(brand_raw: Column) -> Column:
    """Remove 'Visit the', then 'Store', then 'Brand:' (case-sensitive, anywhere), strip; 'N/A' if absent."""
    cleaned = F.replace(F.replace(F.replace(brand_raw, F.lit("Visit the"), F.lit("")), F.lit("Store"), F.lit("")), F.lit("Brand:"), F.lit(""))
    return F.coalesce(py_strip(cleaned), F.lit("N/A"))


def color_value(color_raw: Column) -> Column:
    return F.coalesce(color_raw, F.lit("N/A"))


def fact_key(label: Column) -> Column:
    """Trailing colons removed, lower case, each space and hyphen turned into '_'."""
    return F.translate(F.lower(F.regexp_replace(label, r":+\z", "")), " -", "__")


def facts_map(pairs: Column) -> Column:
    """Fold (label, value) pairs into a map of fact_key -> value; the last repeated key wins."""
    keyed = F.transform(pairs, lambda p: F.struct(fact_key(p["label"]).alias("key"), p["value"].alias("value")))
    keys = F.array_distinct(F.transform(keyed, lambda e: e["key"]))
    entries = F.transform(
        keys,
        lambda k: F.struct(
            k.alias("key"),
            F.element_at(F.filter(keyed, lambda e: e["key"] == k), -1)["value"].alias("value"),
        ),
    )
    return F.when(pairs.isNull(), F.create_map().cast("map<string,string>")).otherwise(F.map_from_entries(entries))


def about_value(bullets: Column) -> Column:
    """Non-empty bullets joined by newlines; '' when there is no list."""
    return F.coalesce(F.array_join(F.filter(bullets, lambda b: b != ""), "\n"), F.lit(""))


def image_url_value(hires: Column, src: Column, dynamic_key: Column) -> Column:
    return F.coalesce(F.nullif(hires, F.lit("")), F.nullif(src, F.lit("")), dynamic_key)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def product_id(url: Column) -> Column:
    """MD5 hex digest of the URL's UTF-8 bytes."""
    return F.md5(url)


def _remove_dot_segments(path: Column) -> Column:
    """RFC 3986 dot-segment removal for an absolute path ('/...')."""
    segs = F.slice(F.split(path, "/", -1), 2, 1 << 30)
    folded = F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.try_element_at(segs, F.lit(-1))
    folded = F.when(last.isin(".", ".."), F.concat(folded, F.array(F.lit("")))).otherwise(folded)
    has_dots = path.rlike(r"(^|/)\.\.?(/|$)")
    return F.when(has_dots, F.concat(F.lit("/"), F.array_join(folded, "/"))).otherwise(path)


def canonical_url(href: Column, origin: str = SHOP_ORIGIN) -> Column:
    """Cut the href before the first '/ref' and resolve the rest against ``origin`` (RFC 3986)."""
    rest = F.substring_index(href, "/ref", 1)
    # RFC 3986 appendix B split: scheme, authority, path, query+fragment.
    pattern = r"(?s)^(([a-zA-Z][a-zA-Z0-9+.-]*):)?(//([^/?#]*))?([^?#]*)(.*)$"
    has_scheme = F.regexp_extract(rest, pattern, 1) != ""
    has_authority = F.regexp_extract(rest, pattern, 3) != ""
    authority = F.regexp_extract(rest, pattern, 4)
    path = F.regexp_extract(rest, pattern, 5)
    tail = F.regexp_extract(rest, pattern, 6)
    scheme = origin.split(":", 1)[0]
    return (
        F.when(rest.isNull(), F.lit(None).cast("string"))
        .when(has_scheme, rest)
        .when(has_authority, F.concat(F.lit(scheme + "://"), authority, _remove_dot_segments(path), tail))
        .when(path == "", F.concat(F.lit(origin), tail))
        .when(path.startswith("/"), F.concat(F.lit(origin), _remove_dot_segments(path), tail))
        .otherwise(F.concat(F.lit(origin), _remove_dot_segments(F.concat(F.lit("/"), path)), tail))
    )


def dp_code(url: Column) -> Column:
    """Text after the last '/dp/' up to the next '/', '?' or '#', or the end; null without '/dp/'."""
    after = F.substring_index(url, "/dp/", -1)
    return F.when(url.contains("/dp/"), F.regexp_extract(after, r"^([^/?#]*)", 1))


def override_fields(facts: Column) -> dict:
    """Values for title..color after facts named like them replace them (coalesce with the fact)."""
    return {f: F.try_element_at(facts, F.lit(f)) for f in OVERRIDABLE}


def remaining_facts(facts: Column) -> Column:
    return F.map_filter(facts, lambda k, v: ~k.isin(*OVERRIDABLE))
