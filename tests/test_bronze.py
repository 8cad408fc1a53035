"""Legacy bronze CSV files: tokenising, silver rows, named records and audits. File contents are made up."""

import pytest

from builders import write_tables
from shelfline.plans import legacy

RAGGED = (
    "id,url,title,price,rating,brand,color,fabric_type,origin\r\n"
    'a,u1,"Slim 32"" leg, blue",29.99 $,4.5,Northpeak,Blue,Cotton,Imported\r\n'
    "b,u2,Plain,,N/A,N/A,N/A,Imported\r\n"
    'c,u3,Wide,"1,299.00 $",4.0,Acme,Black,Wool,Zipper,USA\r\n'
)
OTHER_HEADER = "id,url,title,price,rating,brand,color,size,size\r\nd,u4,T,1 $,1,B,C,M,L\r\n"
NEWLINE = 'id,url,title,price,rating,brand,color\n e,u5,"two\nlines",,N/A,N/A,N/A\n'
DIGITS = "id,url,title,price,rating,brand,color\r\n11111111111111111111111111111111,https://shop.example.com/x,P,,N/A,N/A,N/A\r\n"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    files = [
        ("bronze/s0/jeans_bronze.csv", RAGGED),
        ("bronze/s1/jeans_bronze.csv", OTHER_HEADER),
        ("bronze/s0/tees_bronze.csv", NEWLINE),
        ("bronze/m/misc_bronze.csv", DIGITS),
        ("bronze/empty/tees_bronze.csv", ""),
    ]
    about = [("about_item/a.txt", "Soft\nWarm"), ("about_item/b.txt", ""), ("about_item/zz.txt", "orphan")]
    return write_tables(spark, str(tmp_path_factory.mktemp("bronze")), bronze_files=files, about_files=about)


def test_csv_scan_keeps_quotes_and_overflow(spark, root):
    recs = {(r["source_file"], r["record_no"]): r["fields"] for r in legacy.csv_scan(spark, root).collect()}
    assert recs[("bronze/s0/jeans_bronze.csv", 1)][2] == 'Slim 32" leg, blue'
    assert recs[("bronze/s0/jeans_bronze.csv", 3)][-1] == "USA"
    assert recs[("bronze/s0/tees_bronze.csv", 1)][2] == "two\nlines"
    assert not any(k[0] == "bronze/empty/tees_bronze.csv" for k in recs)


def test_silver_rows(spark, root):
    rows = {(r["source_file"], r["record_no"]): r for r in legacy.bronze_to_silver(spark, root).collect()}
    b = rows[("bronze/s0/jeans_bronze.csv", 2)]
    assert b["category"] == "jeans" and b["price"] is None and b["rating"] == "N/A" and b["extra"] == ["Imported"]
    assert b["header_extra"] == ["fabric_type", "origin"]
    assert rows[("bronze/m/misc_bronze.csv", 1)]["id"] == "11111111111111111111111111111111"
    assert rows[("bronze/s0/tees_bronze.csv", 1)]["id"] == " e"
    assert len(rows) == 6


def test_named_records(spark, root):
    got = {(r["source_file"], r["record_no"]): r["named"] for r in legacy.all_categories(spark, root).collect()}
    assert got[("bronze/s1/jeans_bronze.csv", 1)]["size"] == "L"
    assert "origin" not in got[("bronze/s0/jeans_bronze.csv", 2)]
    assert got[("bronze/s0/jeans_bronze.csv", 3)]["origin"] == "Zipper"


def test_ragged_and_integrity(spark, root):
    ragged = sorted((r["source_file"], r["record_no"], r["n_fields"], r["n_header"]) for r in legacy.ragged_records(spark, root).collect())
    assert ragged == [("bronze/s0/jeans_bronze.csv", 2, 8, 9), ("bronze/s0/jeans_bronze.csv", 3, 10, 9)]
    bad = {r["id"] for r in legacy.id_integrity_check(spark, root).collect()}
    assert "11111111111111111111111111111111" in bad and "a" in bad


def test_seen_ids_and_about_import(spark, root):
    seen = sorted((r["category"], r["id"]) for r in legacy.seen_ids(spark, root).collect())
    assert ("jeans", "a") in seen and ("tees", " e") in seen and len(seen) == 6
    about = {(r["category"], r["id"]): (r["about_text"], r["has_file"]) for r in legacy.about_text_import(spark, root).collect()}
    assert about[("jeans", "a")] == ("Soft\nWarm", True)
    assert about[("jeans", "b")] == ("", True)
    assert about[("jeans", "c")] == ("", False)


def test_preview_order(spark, root):
    got = [(r["category"], r["id"]) for r in legacy.preview(spark, root).collect()]
    assert got[0] == ("jeans", "a") and len(got) == 6


def test_long_field(spark, tmp_path):
    long = "x" * 200_000
    root = write_tables(spark, str(tmp_path / "long"), bronze_files=[("a_bronze.csv", f"id,url\r\n1,{long}\r\n")])
    assert {r["record_no"]: r["fields"] for r in legacy.csv_scan(spark, root).collect()}[1] == ["1", long]


def test_promotion_empties_categories_without_records(spark, tmp_path):
    silver = str(tmp_path / "silver")
    header = "id,url,title,price,rating,brand,color\r\n"
    for name, tees in (("one", header + "t,u,T,,,,\r\n"), ("two", header)):
        root = write_tables(spark, str(tmp_path / name), bronze_files=[("jeans_bronze.csv", header + "j,u,J,,,,\r\n"), ("tees_bronze.csv", tees)])
        found = {r["category"] for r in legacy.promote_bronze(spark, root, silver).collect()}
    assert found == {"jeans"}


def test_long_files_are_read_in_short_batches():
    import pyarrow as pa

    from shelfline.operators import bronze

    text = "id,url\r\n" + "a,b\r\n" * 5000
    files = pa.RecordBatch.from_pydict({"file_name": ["one", "none", "two"], "content": [text, None, text]})
    sizes, last = [], None
    for batch in bronze._tokenise([files]):
        sizes.append(batch.num_rows)
        last = batch.to_pylist()[-1]
    assert sum(sizes) == 10_002 and max(sizes) == 1000
    assert last == {"source_file": "two", "record_no": 5000, "fields": ["a", "b"], "header": ["id", "url"]}
