"""New products per run, the capped replay and the bronze table, on small made-up tables."""

import pytest

from builders import CHALLENGE_HTML, ERROR_HTML, listing_html, product_html, ts, write_tables
from shelfline.plans import legacy, listings, runs
from shelfline.streaming import jobs

SHOP = "https://shop.example.com"


def href(n, suffix="ref=sr_1"):
    return f"/Item-{n}/dp/P{n:05d}/{suffix}"


def url(n):
    return f"{SHOP}/Item-{n}/dp/P{n:05d}"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    import hashlib

    seen_id = hashlib.md5(url(7).encode()).hexdigest()
    jeans_p1 = [href(1), href(2), href(3), href(4), href(5), href(7), "/Item-8/gp/P00008/ref=x", href(1, "ref=dup"), None]
    listing = [
        (1, "r1", "jeans", 1, ts(1, 10), ts(1, 11), listing_html(jeans_p1)),
        (1, "r1", "jeans", 1, ts(1, 10), ts(1, 11), listing_html(jeans_p1)),  # exact repeat
        (2, "r1", "jeans", 2, ts(1, 10, 5), ts(1, 11), listing_html([href(6)], next_link=False)),
        (3, "r1", "jeans", 3, ts(1, 10, 9), ts(1, 11), listing_html([href(11)])),  # after the last page
        (4, "r1", "tees", 1, ts(1, 10, 20), ts(1, 11), listing_html([href(1), href(9), href(10)], next_link=False)),
        (5, "r2", "jeans", 1, ts(5, 10), ts(5, 11), listing_html([href(1), href(2), href(3), href(4), href(5)], next_link=False)),
        (6, "r2", "tees", 1, ts(5, 10, 1), ts(5, 11), listing_html([], next_link=False)),
    ]
    products = [
        (101, url(1), ts(1, 12), ts(1, 12), ERROR_HTML),
        (102, url(1), ts(1, 13), ts(1, 13), product_html(title="One", facts=[("Color", "Navy"), ("ID", "x")])),
        (102, url(1), ts(1, 13), ts(1, 13), product_html(title="One", facts=[("Color", "Navy"), ("ID", "x")])),
        (103, url(1), ts(2, 13), ts(2, 13), product_html(title="One later")),
        (200, url(2), ts(1, 12), ts(1, 12), product_html(title="Two", whole="29", fraction="99", rating="", byline="Brand: Acme")),
        (300, url(3), ts(1, 12), ts(1, 12), product_html(title="Three", whole=None, bullets=None, image=None)),
        (400, url(4), ts(1, 12), ts(1, 12), product_html(title="Four")),
        (500, url(5), ts(1, 12), ts(1, 12), product_html(title="Five", extra="We're sorry, size sold out")),
        (600, url(6), ts(1, 12), ts(1, 12), product_html(title="")),
        (700, url(7), ts(1, 12), ts(1, 12), product_html(title="Seven")),
        (900, url(9), ts(1, 12), ts(1, 12), ERROR_HTML),
        (1000, url(10), ts(1, 12), ts(1, 12), CHALLENGE_HTML),
        (1100, url(11), ts(1, 12), ts(1, 12), product_html(title="Eleven")),
        (1200, url(12), ts(1, 12), ts(1, 12), None),
    ]
    bronze = [("bronze/a/jeans_bronze.csv", f"id,url,title,price,rating,brand,color\r\n{seen_id},{url(7)},Seven,,N/A,N/A,N/A\r\n")]
    nodes = [("jeans", "n:1", 1), ("tees", "n:2", 2), ("empty", "n:3", 3)]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("catalog")),
        listing_pages=listing, product_pages=products, bronze_files=bronze, category_nodes=nodes,
    )


def keyed(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cutoff(spark, root):
    got = keyed(listings.listing_cutoff(spark, root), "run_id", "category", "page_no", "used")
    assert got == [
        ("r1", "jeans", 1, True), ("r1", "jeans", 2, True), ("r1", "jeans", 3, False),
        ("r1", "tees", 1, True), ("r2", "jeans", 1, True), ("r2", "tees", 1, False),
    ]
    depth = keyed(listings.listing_depth(spark, root), "run_id", "category", "pages_used", "stop_reason")
    assert depth == [("r1", "jeans", 2, "no_next"), ("r1", "tees", 1, "no_next"), ("r2", "jeans", 1, "no_next"), ("r2", "tees", 0, "no_anchors")]


def test_new_products_run_cap_and_fields(spark, root):
    rows = runs.new_products_run(spark, root, "r1", cap=3)
    got = {(r["category"], r["title"]): r for r in rows.collect()}
    assert sorted(got) == [("jeans", "One"), ("jeans", "Three"), ("jeans", "Two"), ("tees", "One")]
    one = got[("jeans", "One")]
    # The healthy capture after the error one is read; the Color fact overrides the variant, ID stays a fact.
    assert one["color"] == "Navy" and one["facts"] == {"id": "x"} and one["save_no"] == 1
    two = got[("jeans", "Two")]
    assert (two["price"], two["rating"], two["brand"]) == ("2999 $", "N/A", "Acme")
    three = got[("jeans", "Three")]
    assert three["price"] is None and three["about_text"] == "" and three["image_url"] is None
    assert one["about_text"] == "Soft\nWarm" and one["image_url"] == "https://img.example.com/1.jpg"


def test_rerun_replaces_only_its_partitions(spark, root, tmp_path):
    path = str(tmp_path / "bronze")
    first = keyed(runs.new_products_run(spark, root, "r1", cap=3, bronze_path=path), "category", "id")
    again = keyed(runs.new_products_run(spark, root, "r1", cap=3, bronze_path=path), "category", "id")
    assert first == again
    assert runs.read_bronze(spark, path).count() == len(first)
    second = runs.new_products_run(spark, root, "r2", cap=3, bronze_path=path)
    assert sorted(r["title"] for r in second.collect()) == ["Five", "Four"]


def test_history_replay_caps_each_run(spark, root):
    hist = runs.history_replay(spark, root, cap=2)
    got = keyed(hist, "run_seq", "category", "save_no", "title")
    assert got == [
        (1, "jeans", 1, "One"), (1, "jeans", 2, "Two"), (1, "tees", 1, "One"),
        (2, "jeans", 1, "Three"), (2, "jeans", 2, "Four"),
    ]
    zero = runs.history_replay(spark, root, cap=0)
    assert zero.count() == 0


def test_successive_runs_drain_the_backlog(spark, tmp_path):
    # Five eligible products, cap 2, four runs: 2, 2, 1 and 0 rows added.
    hrefs = [href(n) for n in range(1, 6)]
    listing = [(i, f"r{i}", "jeans", 1, ts(i, 1), ts(i, 1), listing_html(hrefs, next_link=False)) for i in range(1, 5)]
    products = [(n, url(n), ts(1), ts(1), product_html(title=f"T{n}")) for n in range(1, 6)]
    root = write_tables(spark, str(tmp_path / "t"), listing_pages=listing, product_pages=products,
                        category_nodes=[("jeans", "n", 1)])
    hist = runs.history_replay(spark, root, cap=2)
    per_run = {}
    for r in hist.collect():
        per_run[r["run_seq"]] = per_run.get(r["run_seq"], 0) + 1
    assert [per_run.get(k, 0) for k in (1, 2, 3, 4)] == [2, 2, 1, 0]


def test_first_success_and_funnel_laws(spark, root):
    fs = keyed(runs.first_success(spark, root), "run_id", "category", "page_no", "link_pos", "snapshot_id")
    assert ("r1", "jeans", 1, 1, 102) in fs
    assert all(row[-1] != 101 for row in fs)
    funnel = runs.link_funnel(spark, root, n=3).collect()
    for r in funnel:
        chain = [r[c] for c in ("anchors", "product_links", "distinct_ids", "new_ids", "captured_ids", "usable_ids", "saved")]
        assert chain == sorted(chain, reverse=True)


def test_saved_counts_include_empty_categories(spark, root):
    got = dict(keyed(runs.saved_counts(spark, root), "category", "saved"))
    assert got["empty"] == 0 and got["jeans"] > 0


def test_streaming_ingest_matches_batch(spark, root):
    cols = ("category", "id", "title", "run_id")
    assert keyed(jobs.incremental_ingest(spark, root), *cols) == keyed(runs.incremental_batch(spark, root), *cols)


def test_typed_view(spark):
    rows = spark.createDataFrame(
        [("c", "1", "N/A", "x", "N/A", "2999 $", "4,5"), ("c", "2", "t", "N/A", "Blue", "1,299.5 €", "Previous"),
         ("c", "3", "t", "b", "c", None, "5.1"), ("c", "4", "t", "b", "c", "29.999 $", "0")],
        "category string, id string, title string, brand string, color string, price string, rating string",
    )
    got = {r["id"]: r for r in runs.typed_view(rows).collect()}
    assert got["1"]["title"] is None and str(got["1"]["price_amount"]) == "2999.00" and got["1"]["rating_value"] == 4.5
    assert str(got["2"]["price_amount"]) == "1299.50" and got["2"]["currency"] == "€" and got["2"]["brand"] is None
    assert got["3"]["currency"] is None and got["3"]["rating_value"] is None
    assert got["4"]["price_amount"] is None and got["4"]["rating_value"] == 0.0


def test_seen_ids_from_legacy_files(spark, root):
    assert legacy.seen_ids(spark, root).count() == 1


def test_price_history(spark, root):
    from shelfline.plans import captures

    got = {(r["url"], r["price"]): r["captures"] for r in captures.price_history(spark, root).collect()}
    assert got[(url(1), "29.99 $")] == 2
    assert got[(url(2), "2999 $")] == 1
    assert (url(9), None) not in got


def test_capture_gaps(spark, tmp_path):
    listing = [
        (1, "r1", "jeans", 1, ts(1, 1), ts(1, 1), listing_html([href(1)])),
        (2, "r1", "jeans", 3, ts(1, 2), ts(1, 2), listing_html([href(2)])),
        (3, "r1", "tees", 1, ts(1, 3), ts(1, 3), listing_html([href(3)])),
        (4, "r1", "hats", 0, ts(1, 3), ts(1, 3), listing_html([href(3)])),
    ]
    root = write_tables(spark, str(tmp_path / "g"), listing_pages=listing, category_nodes=[("jeans", "n", 1)])
    got = [(r["run_id"], r["category"], r["missing_pages"]) for r in listings.capture_gaps(spark, root).collect()]
    assert got == [("r1", "jeans", [2])]


def test_spread_facts(spark):
    schema = "id string, facts map<string,string>"
    rows = spark.createDataFrame([("a", {"id": "x", "origin": "USA"}), ("b", {}), ("c", {"no._of_pockets": "2"})], schema)
    wide = runs.spread_facts(rows, ["id", "no._of_pockets"])
    assert wide.columns == ["id", "fact_id", "no._of_pockets", "facts"]
    got = {r["id"]: tuple(r)[1:3] + (r["facts"].toPython(),) for r in wide.collect()}
    assert got == {"a": ("x", None, {"id": "x", "origin": "USA"}), "b": (None, None, {}), "c": (None, "2", {"no._of_pockets": "2"})}
    both = runs.spread_facts(spark.createDataFrame([("a", {"id": "1", "fact_id": "2"})], schema), ["id", "fact_id"])
    assert sorted(both.columns) == ["fact_fact_id", "fact_id", "facts", "id"]
    assert both.select("fact_id", "fact_fact_id").first() == ("2", "1")


def test_ten_thousand_fact_keys(spark):
    rows = spark.range(100).selectExpr("id", "map_from_entries(transform(sequence(0, 99), i -> (concat('key ', id * 100 + i), string(i)))) AS facts")
    wide = runs.spread_facts(rows, ["key 205"])
    assert wide.where("`key 205` = '5'").count() == 1
    assert wide.selectExpr("sum(variant_get(facts, '$[\"key 9999\"]', 'int'))").first()[0] == 99


def test_history_replay_restarts_on_same_table(spark, root, tmp_path):
    path = str(tmp_path / "hist")
    first = keyed(runs.history_replay(spark, root, cap=2, bronze_path=path), "run_seq", "category", "id", "save_no")
    again = keyed(runs.history_replay(spark, root, cap=2, bronze_path=path), "run_seq", "category", "id", "save_no")
    assert first == again


def test_stopped_replay_leaves_earlier_runs(spark, root, tmp_path, monkeypatch):
    path, write = str(tmp_path / "stopped"), runs.B.write_partitions
    whole = keyed(runs.history_replay(spark, root, cap=2), "run_seq", "id")

    def stop_at_second_run(rows, *args):
        if rows.where("run_seq = 2").count():
            raise RuntimeError("stopped by the test")
        write(rows, *args)

    monkeypatch.setattr(runs.B, "write_partitions", stop_at_second_run)
    with pytest.raises(RuntimeError):
        runs.history_replay(spark, root, cap=2, bronze_path=path)
    assert keyed(runs.read_bronze(spark, path), "run_seq", "id") == [row for row in whole if row[0] == 1]
    monkeypatch.undo()
    assert keyed(runs.history_replay(spark, root, cap=2, bronze_path=path), "run_seq", "id") == whole
    assert runs.history_replay(spark, root, cap=0, bronze_path=path).count() == 0


@pytest.mark.parametrize("category", ["jeans", "empty"])
def test_silver_overwrite_replaces_one_category(spark, root, tmp_path, category):
    path = str(tmp_path / f"silver-{category}")
    out = runs.silver_overwrite(spark, root, category=category, silver_path=path)
    stored = spark.read.parquet(path)
    assert set(stored.columns) == set(runs.SAVED) and stored.where("title IS NULL OR facts IS NULL").count() == 0
    got = keyed(out, "category", "id", "run_id")
    hist = keyed(runs.history_replay(spark, root), "category", "id", "run_id")
    ingest = keyed(runs.incremental_batch(spark, root), "category", "id", "run_id")
    expected = sorted([r for r in hist if r[0] == category] + [r for r in ingest if r[0] != category])
    assert got == expected


def test_silver_overwrite_searches_the_captures_once(spark, root, monkeypatch):
    successes, calls = runs.common.successes, []
    monkeypatch.setattr(runs.common, "successes", lambda t: calls.append(t) or successes(t))
    assert runs.silver_overwrite(spark, root).count() > 0
    assert len(calls) == 1


def test_image_jobs(spark, tmp_path):
    import hashlib

    listing = [(1, "r1", "jeans", 1, ts(1, 1), ts(1, 1), listing_html([href(1), href(2), href(3)], next_link=False))]
    products = [
        (1, url(1), ts(1, 2), ts(1, 2), product_html(title="A", image='src="https://img.example.com/a.jpg"')),
        (2, url(2), ts(1, 2), ts(1, 2), product_html(title="B", image='src="https://img.example.com/b.jpg"')),
        (3, url(3), ts(1, 2), ts(1, 2), product_html(title="C", image=None)),
    ]
    ida, idb = (hashlib.md5(url(n).encode()).hexdigest() for n in (1, 2))
    jpeg, png = b"\xff\xd8\xff\xe0old", b"\x89PNG\r\n\x1a\nnew"
    blobs = [
        (ida, "https://img.example.com/a.jpg", ts(2), jpeg),
        (ida, "https://img.example.com/a.jpg", ts(3), png),
        ("f" * 32, "https://img.example.com/x.jpg", ts(3), b""),
    ]
    root = write_tables(spark, str(tmp_path / "img"), listing_pages=listing, product_pages=products, image_blobs=blobs,
                        category_nodes=[("jeans", "n", 1)])
    status = {r["id"]: r["image_status"] for r in runs.image_status(spark, root).collect()}
    assert status[ida] == "stored" and status[idb] == "missing" and list(status.values()).count("no_url") == 1
    manifest = {r["id"]: r for r in runs.image_manifest(spark, root).collect()}
    assert sorted(manifest) == sorted([ida, idb])
    assert bytes(manifest[ida]["content"]) == png and manifest[idb]["content"] is None
    assert manifest[ida]["image_path"] == f"images/{ida}.jpg"
    formats = {r["format"]: r["rows"] for r in runs.image_format_audit(spark, root).collect()}
    assert formats == {"jpeg": 1, "png": 1, "empty": 1}
    orphans = {(r["kind"], r["id"]) for r in runs.orphan_assets(spark, root).collect()}
    assert orphans == {("image", "f" * 32)}


def test_run_summary_totals(spark, root):
    rows = runs.run_summary(spark, root).collect()
    per_cat = [r for r in rows if r["category"] is not None]
    per_run = {r["run_id"]: r for r in rows if r["category"] is None}
    assert sorted((r["run_id"], r["category"]) for r in per_cat) == [
        (run, cat) for run in ("r1", "r2") for cat in ("empty", "jeans", "tees")
    ]
    for run, total in per_run.items():
        mine = [r for r in per_cat if r["run_id"] == run]
        for c in ("saved", "pages_used", "product_links"):
            assert total[c] == sum(r[c] for r in mine)
    empty = [r for r in per_cat if r["category"] == "empty"]
    assert all(r["saved"] == 0 and r["pages_used"] == 0 and r["span_seconds"] is None for r in empty)
    r1_jeans = [r for r in per_cat if (r["run_id"], r["category"]) == ("r1", "jeans")][0]
    assert r1_jeans["pages_used"] == 2 and r1_jeans["span_seconds"] == 540


def test_asset_paths_and_about_store(spark, root):
    paths = runs.asset_paths(spark, root).collect()
    assert paths
    for r in paths:
        assert r["bronze_path"] == f"{r['category']}_bronze.csv"
        assert r["about_path"].rsplit("/", 1)[-1].rsplit(".", 1)[0] == r["id"]
        assert r["image_path"] == f"images/{r['id']}.jpg"
    stored = {r["id"]: r for r in runs.about_text_sink(spark, root).collect()}
    assert sorted(stored) == sorted({r["id"] for r in paths})
    assert all(r["path"] == f"about_item/{i}.txt" and r["about_text"] is not None for i, r in stored.items())
    assert "" in {r["about_text"] for r in stored.values()}


def test_rerun_with_lower_cap_leaves_no_old_rows(spark, root, tmp_path):
    path = str(tmp_path / "rerun")
    assert runs.new_products_run(spark, root, bronze_path=path).count() > 1
    assert runs.new_products_run(spark, root, cap=0, bronze_path=path).count() == 0
    assert runs.new_products_run(spark, root, bronze_path=path).count() > 1


def test_sketches_read_only_new_days(spark, tmp_path):
    from pyspark.sql import functions as F

    listing = lambda number, day, hrefs: (number, "r1", "jeans", number, ts(day), ts(day, 12), listing_html(hrefs))
    first, second, third = (listing(n, n, [href(i) for i in range(30 * n, 30 * n + 40)]) for n in (1, 2, 3))
    changed = listing(1, 1, [href(i) for i in range(500, 900)])  # would show if the first day were read again
    path = str(tmp_path / "sketches")
    counts = []
    for name, rows in {"a": [first, second], "b": [changed, second, third]}.items():
        root = write_tables(spark, str(tmp_path / name), listing_pages=rows)
        counts += [r.approx_ids for r in listings.approx_distinct_ids(spark, root, sketch_path=path).collect()]
    assert counts == [70, 100]
    assert spark.read.parquet(path).agg(F.count_distinct("day")).first()[0] == 3


def test_replay_broadcasts_nothing_for_its_runs(spark, tmp_path, monkeypatch):
    # Five products on nine runs' listings, one saved by each run until none is left.
    listing = [(i, f"r{i}", "jeans", 1, ts(i, 1), ts(i, 1), listing_html([])) for i in range(1, 10)]
    root = write_tables(spark, str(tmp_path / "t"), listing_pages=listing)
    found = [(f"r{i}", "jeans", f"p{n}", url(n), 1, n, n) for i in range(1, 10) for n in range(1, 6)]
    rows = spark.createDataFrame(found, "run_id string, category string, id string, url string, page_no int, link_pos int, snapshot_id long")
    monkeypatch.setattr(runs.common, "successes", lambda t: rows)
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1b")
    try:
        saves = keyed(runs.replayed_saves(runs.Tables(spark, root), cap=1), "run_seq", "run_id", "id", "save_no")
    finally:
        spark.conf.unset(limit)
    assert saves == [(i, f"r{i}", f"p{i}", 1) for i in range(1, 6)]


@pytest.mark.parametrize("job, expected", [
    (runs.saved_counts, [("jeans", 2), ("tees", 0)]),
    (runs.run_summary, [("r1", None, 1), ("r1", "jeans", 1), ("r1", "tees", 0), ("r2", None, 1), ("r2", "jeans", 1), ("r2", "tees", 0)]),
])
def test_saves_are_counted_without_tables_for_every_task(spark, tmp_path, monkeypatch, job, expected):
    listing = [(i, f"r{i}", "jeans", 1, ts(i, 1), ts(i, 1), listing_html([])) for i in (1, 2)]
    root = write_tables(spark, str(tmp_path / "t"), listing_pages=listing, category_nodes=[("jeans", "n:1", 1), ("tees", "n:2", 2)])
    saves = spark.createDataFrame([("jeans", f"p{i}", url(i), i, 1, i, f"r{i}") for i in (1, 2)], runs.SAVES)
    monkeypatch.setattr(runs, "replayed_saves", lambda t: saves)
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1m")  # a hash table for a join takes more, however few its rows are
    try:
        rows = [tuple(r[c] for c in ("run_id", "category", "saved") if c in r) for r in job(spark, root).collect()]
    finally:
        spark.conf.unset(limit)
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_last_save_follows_the_order_of_categories(spark, tmp_path, monkeypatch):
    root = write_tables(spark, str(tmp_path / "t"), category_nodes=[("jeans", "n:1", 2), ("tees", "n:2", 1)])
    saves = [("a", "tees", 1, 1), ("a", "jeans", 1, 1), ("b", "other", 1, 1), ("b", "jeans", 1, 2), ("c", "other", 1, 1), ("c", "tees", 2, 1)]
    rows = spark.createDataFrame(saves, "id string, category string, run_seq int, save_no int").selectExpr("*", "category AS about_text")
    monkeypatch.setattr(runs, "history_replay", lambda spark, root: rows)
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1m")  # a hash table for a join takes more, however few its rows are
    try:
        stored = keyed(runs.about_text_sink(spark, root), "id", "about_text")
    finally:
        spark.conf.unset(limit)
    assert stored == [("a", "jeans"), ("b", "other"), ("c", "tees")]


def test_few_stored_rows_go_to_the_pages(spark, root):
    few = spark.range(5_000_000).where("id < 3").withColumnRenamed("id", "snapshot_id")
    pages = runs.Tables(spark, root).product_pages
    plan = runs.I.capture_fields(runs.I.stored(few), pages.unionAll(pages))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_pairs_of_a_much_captured_url_are_made_by_many_tasks(spark, tmp_path):
    from pyspark.sql import functions as F

    listing = [(1, "r1", "jeans", 1, ts(1, 1), ts(1, 1), listing_html([href(1), href(1), href(2)]))]
    products = [(n, url(1), ts(1, 2), ts(1, 2), None) for n in range(4500)] + [(9000, url(2), ts(1, 2), ts(1, 2), None)]
    root = write_tables(spark, str(tmp_path / "t"), listing_pages=listing, product_pages=products)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        pairs = listings.link_pages(spark, root).groupBy("link_pos", F.spark_partition_id().alias("task")).agg(F.count_distinct("snapshot_id").alias("n"), F.count("*").alias("rows")).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert [sum(r["n"] for r in pairs if r["link_pos"] == k) for k in (1, 2, 3)] == [4500, 4500, 1]
    assert sum(r["rows"] for r in pairs) == 9001
    assert len({r["task"] for r in pairs if r["link_pos"] == 1}) > 1
