"""Operators on pairs of rows, archives and pages, on small tables made up for the tests."""

import hashlib
import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from shelfline.llm import components, embedding_duplicates, html_text, near_duplicates, queries, warc
from shelfline.session import scratch_path


def components_of(nodes, links):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(20)] + [(5, 5), (3, 2)]
    star = [(100, i) for i in range(101, 140)]
    edges = spark.createDataFrame([*chain, *star, (None, 7), (500, 400)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    want = components_of({n for e in [*chain, *star, (500, 400)] for n in e}, [*chain, *star, (500, 400)])
    assert got == {n: low for n, low in want.items() if n != low}


def plain_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(make_docs, odd_texts):
    rng = random.Random(3)
    texts = list(odd_texts)
    for _ in range(12):
        base = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.choice([3, 30, 120, 300]))]
        for edits in [0, 0, *range(8)] * 2:
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 10**6)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = {i: plain_shingles(text) for i, text in enumerate(texts)}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components_of(sets, links)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(make_docs(list(enumerate(texts)))).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (i == want[i]) for i, r in got.items())
    assert near_duplicates.near_duplicates(make_docs([])).count() == 0


def test_near_duplicates_without_doc_id(make_docs):
    copied, other = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = near_duplicates.near_duplicates(make_docs([(None, copied), (7, copied), (5, copied), (None, copied + " end"), (None, other)])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows if r.component_id < 100) == [(0, 5, False), (0, 5, False), (5, 5, True), (7, 5, False)]
    assert [(r.doc_id, r.kept) for r in rows if r.component_id >= 100] == [(None, True)]


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows, nan, inf = [], float("nan"), float("inf")
    for centre in rng.normal(size=(25, 16)):
        for spread in (0, 0, 0.1, 0.15, 0.2, 0.25):
            rows.append((len(rows), (centre + spread * rng.normal(size=16)).tolist(), len(rows) % 2 if len(rows) % 5 else 1))
    sound = len(rows)
    odd = [(None, 1), ([], 1), ([0.0] * 16, 1), ([1.0, None] * 8, 1), ([nan] * 16, 1), ([inf] * 16, 1), (rows[0][1], None), (rows[0][1][:4], 1)]
    rows += [(sound + i, vector, label) for i, (vector, label) in enumerate(odd)]
    table = spark.createDataFrame([(*row, "own") for row in [*rows, rows[3]]], "vec_id long, embedding array<double>, label int, component_id string")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:sound]}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    want = components_of([r[0] for r in rows], links)
    for cell_rows, part_rows in ((1000, 4000), (20, 4000), (1000, 30), (20, 4)):
        got = {r.vec_id: r for r in embedding_duplicates.near_duplicate_vectors(table, cell_rows=cell_rows, part_rows=part_rows).collect()}
        assert {i: r.component_id for i, r in got.items()} == want
        assert all(r.n_links == sum(i in link for link in links) for i, r in got.items())
    assert embedding_duplicates.near_duplicate_vectors(table.where("false")).count() == 0


def test_a_tight_cluster_of_vectors_is_compared_in_little_memory():
    size = 5000
    vectors = 1 + 0.01 * np.random.default_rng(6).normal(size=(size, 8))
    zeros = np.zeros(size, np.int32)
    rows = pa.table({"vec_id": np.arange(size), "copies": np.ones(size, np.int64), "cell": zeros, "part": zeros, "embedding": vectors.tolist()})
    tracemalloc.start()
    links = embedding_duplicates._compare_cells(0.98)((pa.scalar("1:8"), *[pa.scalar(0)] * 4), rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(links["linked"].to_pylist()) == {size - 1} and set(links["lowest"].to_pylist()) == {0}
    assert peak < 600 << 20  # a list of all 25 million pairs and its copies take nearly twice that


def test_archives_round_trip(spark):
    large = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n é</p>" * 40
    rows = [(1, "http://a/x y", large), (2, "http://b/", large), (3, None, "small"), (4, "http://c/", "small"), (5, "http://d/\r\nX: 1", None), (6, "", large + "!"), (6, "", large + "!")]
    path = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([(*row, "own") for row in rows], "page_id long, url string, html string, payload string"), path)
    found = {int(r.record_id.split(":")[2]): r for r in warc.assemble(warc.read_records(spark, path)).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    assert found[1].response.type == "revisit" and found[1].response.refers_to == found[2].record_id and found[1].response.payload == b""
    for page, _, html in rows[1:]:
        payload = (html or "").encode()
        assert found[page].response.type == "response" and found[page].response.payload == payload
        assert found[page].response.payload_digest == "sha1:" + hashlib.sha1(payload).hexdigest()
        assert f"payloadLength: {len(payload)}".encode() in found[page].metadata.payload
        assert found[page].request.payload == b""
    empty = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.assemble(warc.read_records(spark, empty)).count() == 0


def test_archived_pages_without_page_id(spark, tmp_path):
    pages = [(None, "http://a/", "one"), (None, "http://b/", "two"), (3, "http://c/", "two")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.archived_captures(spark, str(tmp_path)).collect()
    digest = lambda text: hashlib.sha1(text.encode()).hexdigest()
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in found) == sorted((page or 0, 3, digest(html)) for page, _, html in pages)


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body>
<header><h1>The site</h1><a href=/>Home</a></header><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav>
<div class="cookie-notice"><p>We keep small files on your machine to remember what you have chosen, is that fine?</p></div>
<article><header><h1>Head &amp; line</h1></header><p title=It's>First  <a href=a>linked</a>
 words &lt;here&gt;.<br><p>Short.<script>var a="</p>"</script></p><aside>See also this</aside><form>Mail <input> <button>Go</button></form><p>Let <math><mi>x</mi></math> be real.</p><p>End.</p></article>
<section id=comments><p>What a great read, I really liked all the parts about the sea and the ships.</p></section>
<footer>Made by us</footer></body></html>"""


def test_main_text_of_pages(spark):
    plain = "<div><h2>A head</h2><p>" + "running text " * 20 + "</p><p>Short one.</p><p>" + "more text " * 20 + "</p></div><div class='sidebar'>aside</div>"
    odd = [None, "", "   ", "<", "<p", "<!-- open", "&am", "<article>&am", "<a " * 20_000, "</" * 10_000, "<div>" * 20_000 + "deep"]
    rows = [(1, "u", PAGE), (2, None, plain), *((10 + i, "u", page) for i, page in enumerate(odd))]
    pages = spark.createDataFrame([(*row, "own") for row in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got[1] == "Head & line\nFirst linked words <here>.\nShort.\nLet x be real.\nEnd."
    assert got[2].split("\n")[0] == "A head" and got[2].split("\n")[2] == "Short one." and "aside" not in got[2]
    assert [got[10 + i] for i in range(6)] == ["", "", "", got[13], "", ""] and got[17] == "&am"
    assert html_text.extract_text(pages.where("false")).count() == 0


def test_main_text_in_common_layouts(spark):
    tree = html_text.train_tree(spark)

    def main_text(page):
        blocks = html_text.text_blocks(page)
        return [b.text for b, x in zip(blocks, html_text.block_features(blocks)) if html_text.is_main(x, tree)]

    story = "<h1>Head</h1><p>" + "running text " * 20 + "</p>"
    want = ["Head", ("running text " * 20).strip()]
    comments = "<div id='comments' class='comments-area'><article class=comment><p>" + "I liked it " * 10 + "</p></article></div>"
    side = "<div class='sidebar'><p>" + "about us " * 20 + "</p></div>"
    for name in ("has-sidebar", "no-sidebar", "sidebar", "search", "content with-share-bar"):
        assert main_text(f"<body><div class='{name}'><article>{story}</article>{comments}</div></body>") == want, name
        assert main_text(f"<body><div id='{name}'><main><div class=header>{story}</div></main></div>{side}</body>") == want, name
    assert main_text(f"<body><form><article><div class='post-header'><h1>Head</h1></div>{story[13:]}</article></form>{comments}{side}") == want
    assert main_text(f"<body><div class='has-sidebar'><div>{story}</div>{side}</div></body>") == want
    for head in ("<head><title>t</title><meta charset=utf-8>", "<html><head>\n<style>p{}</style><script>1</script>\n"):
        assert main_text(f"{head}<article>{story}</article>") == want
        assert main_text(f"{head}<div>{story}</div>") == want
    assert main_text("<head><title>t</title>" + "running text " * 20) == want[1:]


def test_tree_agrees_with_its_labelled_blocks(spark):
    tree = html_text.train_tree(spark)
    assert all(html_text.is_main(row[:-1], tree) == bool(row[-1]) for row in html_text.LABELLED_BLOCKS)
