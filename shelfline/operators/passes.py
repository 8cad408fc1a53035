"""The two page passes: Arrow-batched Python over captured HTML.

Each pass reads every page once and returns only small columns, dropping the
HTML from the plan. ``mapInArrow`` makes the pass a plan node of its own, so
Catalyst never evaluates it twice, and other columns travel through it as
Arrow arrays without a pandas round trip.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfline.functions import markup

BUTTON = T.StructType([
    T.StructField("css_class", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("alt", T.StringType()),
])

LISTING_FIELDS = [
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("has_next", T.BooleanType()),
    T.StructField("buttons", T.ArrayType(BUTTON)),
]

FACT_PAIR = T.StructType([T.StructField("label", T.StringType()), T.StructField("value", T.StringType())])

PRODUCT_FIELDS = [
    T.StructField("title_raw", T.StringType()),
    T.StructField("price_whole", T.StringType()),
    T.StructField("price_fraction", T.StringType()),
    T.StructField("price_symbol", T.StringType()),
    T.StructField("rating_raw", T.StringType()),
    T.StructField("brand_raw", T.StringType()),
    T.StructField("color_raw", T.StringType()),
    T.StructField("fact_pairs", T.ArrayType(FACT_PAIR)),
    T.StructField("bullets", T.ArrayType(T.StringType())),
    T.StructField("list_items", T.ArrayType(T.StringType())),
    T.StructField("has_image_el", T.BooleanType()),
    T.StructField("image_hires", T.StringType()),
    T.StructField("image_src", T.StringType()),
    T.StructField("image_dynamic", T.StringType()),
    T.StructField("image_dynamic_key", T.StringType()),
    T.StructField("buttons", T.ArrayType(BUTTON)),
]

LINK_FIELDS = [T.StructField("hrefs", T.ArrayType(T.StringType()))]
TITLE_FIELDS = [T.StructField("has_title", T.BooleanType())]
TITLE_TEXT_FIELDS = [T.StructField("title_raw", T.StringType())]


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over as many tasks as the setting ``spark.shelfline.spreadPartitions`` says, if it is set.

    For local runs over tables stored in a few row groups, which a few tasks would parse otherwise.
    On a cluster leave it unset, so that pages are parsed where they are read.
    """
    tasks = df.sparkSession.conf.get("spark.shelfline.spreadPartitions", None)
    return df.repartition(int(tasks)) if tasks else df


def _run_pass(df: DataFrame, html_col: str, fields: list, reader, parse_col: str | None) -> DataFrame:
    keep = [f for f in df.schema.fields if f.name not in (html_col, parse_col)]
    out_schema = T.StructType(keep + fields)
    names = [f.name for f in keep]
    arrow_types = [(f.name, _arrow_type(f.dataType)) for f in fields]
    empty = {f.name: None for f in fields}

    def run(batches):
        for batch in batches:
            htmls = batch.column(html_col).to_pylist()
            flags = batch.column(parse_col).to_pylist() if parse_col else None
            rows = []
            for i, html in enumerate(htmls):
                if html is None or (flags is not None and not flags[i]):
                    rows.append(empty)
                else:
                    rows.append(reader(html))
            arrays = [batch.column(n) for n in names]
            arrays += [pa.array([r[name] for r in rows], type=t) for name, t in arrow_types]
            yield pa.RecordBatch.from_arrays(arrays, names=names + [n for n, _ in arrow_types])

    return df.mapInArrow(run, out_schema)


def listing_pass(df: DataFrame, html_col: str = "html", parse_col: str | None = None) -> DataFrame:
    """Adds hrefs (result anchors, document order, null href kept), has_next and buttons; drops html."""
    return _run_pass(spread(df), html_col, LISTING_FIELDS, markup.read_listing, parse_col)


def product_pass(df: DataFrame, html_col: str = "html", parse_col: str | None = None) -> DataFrame:
    """Adds the raw product targets (see ``markup.read_product``); drops html.

    When ``parse_col`` names a boolean column, rows where it is false are not
    parsed and get null fields.
    """
    return _run_pass(spread(df), html_col, PRODUCT_FIELDS, markup.read_product, parse_col)


def link_pass(df: DataFrame, html_col: str = "html") -> DataFrame:
    """Adds hrefs (of every link on the page, in document order); drops html."""
    return _run_pass(spread(df), html_col, LINK_FIELDS, markup.read_links, None)


def title_probe(df: DataFrame, html_col: str = "html", parse_col: str | None = None) -> DataFrame:
    """Adds has_title (an element with id 'productTitle' exists); drops html. Builds no tree."""

    def probe(html):
        return {"has_title": markup.has_title_element(html)}

    return _run_pass(spread(df), html_col, TITLE_FIELDS, probe, parse_col)


def title_pass(df: DataFrame, html_col: str = "html", parse_col: str | None = None) -> DataFrame:
    """Adds title_raw (node text of the first productTitle element); reads each page only up to it."""
    return _run_pass(spread(df), html_col, TITLE_TEXT_FIELDS, markup.read_title, parse_col)
