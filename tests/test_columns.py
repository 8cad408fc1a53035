"""Native column rules after the HTML lookups."""

from pyspark.sql import functions as F

from shelfline.functions import columns as C
from shelfline.functions.markup import first_json_key


def one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_canonical_url_and_id(spark):
    cases = {
        "/Slim-Jean/dp/B000000001/ref=sr_1_1?k=jeans": ("https://shop.example.com/Slim-Jean/dp/B000000001", "e5253a7c91ea48c17c4c41a3f1621694"),
        "/Slim-Jean/dp/B000000001?th=1": ("https://shop.example.com/Slim-Jean/dp/B000000001?th=1", "8822841b3dfbfeac15f5a8d75043e2d3"),
        "/reflective-vest/dp/B000000002/ref=x": ("https://shop.example.com", "9cb0e7e1db448383bb45e93e98180690"),
        "https://other.example.org/dp/B000000003/ref=x": ("https://other.example.org/dp/B000000003", "c6ca3f6a0194e89bb7c309f3965ee2bc"),
        "//cdn.example.org/dp/B000000004": ("https://cdn.example.org/dp/B000000004", "dd214b53cbe74a835e2a322a4e29d342"),
        "x/dp/B000000005": ("https://shop.example.com/x/dp/B000000005", "ee08ea064faa9fe488c5e124dafb46f6"),
    }
    hrefs = list(cases)
    urls = one(spark, hrefs, "h string", C.canonical_url)
    ids = one(spark, hrefs, "h string", lambda c: C.product_id(C.canonical_url(c)))
    assert [(u, i) for u, i in zip(urls, ids)] == [cases[h] for h in hrefs]
    dots = one(spark, ["/a/../b/dp/B000000006", "../x/dp/1", "/a/b/..", "/a/./b"], "h string", C.canonical_url)
    assert dots == [
        "https://shop.example.com/b/dp/B000000006",
        "https://shop.example.com/x/dp/1",
        "https://shop.example.com/a/",
        "https://shop.example.com/a/b",
    ]


def test_fact_key(spark):
    got = one(spark, ["Care-Instructions::", "Origin :", "No. of pockets", ""], "l string", C.fact_key)
    assert got == ["care_instructions", "origin_", "no._of_pockets", ""]


def test_facts_map_last_key_wins(spark):
    df = spark.createDataFrame([([("a", "1"), ("b", "2"), ("A", "3")],)], "p array<struct<label:string,value:string>>")
    assert df.select(C.facts_map(F.col("p"))).first()[0] == {"a": "3", "b": "2"}


def test_first_json_key():
    cases = {
        '{"z.jpg":[1,1],"a.jpg":[9,9]}': "z.jpg", "{bad": None, "{}": None, "[1]": None, '{"a":1} tail': None,
        '{"a":1} x}': None, '{"a":1}{"b":2}': None, '{"a":NaN}': None, "": None, None: None, ' {"a":{"b":1}}\n': "a",
    }
    assert {raw: first_json_key(raw) for raw in cases} == cases


def test_scheme_of_relative_links(spark):
    hrefs = ["3:1-pack/dp/B1", "https://x.example/dp/B1", "a+b:c"]
    assert one(spark, hrefs, "h string", C.canonical_url) == ["https://shop.example.com/3:1-pack/dp/B1", hrefs[1], hrefs[2]]


def test_price_rating_brand(spark):
    df = spark.createDataFrame(
        [("29.", "99", "$"), ("29", "99", "$"), ("1,299.", None, "$"), (None, "99", "$"), ("29", None, None)],
        "w string, f string, s string",
    )
    assert [r[0] for r in df.select(C.price_value(F.col("w"), F.col("f"), F.col("s"))).collect()] == [
        "29.99 $", "2999 $", "1,299. $", None, None,
    ]
    assert one(spark, ["4,5 von 5", "Previous page", "", None], "r string", C.rating_value) == ["4,5", "Previous", "N/A", "N/A"]
    assert one(
        spark, ["Brand: Acme", "Visit the Storey & Co Store", "visit the acme store", "", None], "b string", C.brand_value
    ) == ["Acme", "y & Co", "visit the acme store", "", "N/A"]


def test_page_status(spark):
    got = one(
        spark,
        ["SORRY! Something went wrong", "x error/500_503.png", "We're sorry, size sold out", "We’re sorry", "fine", None],
        "h string",
        C.page_status,
    )
    assert got == ["error", "error", "suspect", "ok", "ok", "missing"]
