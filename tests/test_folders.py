"""Importing a collector's folder of made-up files."""

from shelfline import __main__ as cli
from shelfline.plans import folders

HEADER = "id,url,title,price,rating,brand,color\n"


def test_folder_import(spark, tmp_path):
    files = {
        "jeans_bronze.csv": HEADER + "a,u1,First,1 $,5,Acme,Blue,more\na,u2,Second\n,u3,No id\nb,u4,B\n",
        "an older/jeans_bronze.csv": HEADER + "b,u5,Older B\n",
        "tees_bronze.csv": HEADER + "a,u6,Tee\n",
        "empty_bronze.csv": HEADER,
        "about_item/a.txt": "Soft\r\nWarm\n", "about_item/b.txt": "", "about_item/unknown.txt": "x", "notes/b.txt": "x",
        "images/a.jpg": "bytes", "images/b.jpg": "",
    }
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    out = folders.folder_import(spark, str(tmp_path / "in"), str(tmp_path / "silver"))
    got = sorted(map(tuple, out.select("category", "id", "title", "extra", "about_text", "image_bytes", "source_file").collect()))
    assert got == [
        ("jeans", "a", "First", ["more"], "Soft\r\nWarm\n", 5, "jeans_bronze.csv"),
        ("jeans", "b", "Older B", [], "", None, "an older/jeans_bronze.csv"),
        ("tees", "a", "Tee", [], "Soft\r\nWarm\n", 5, "tees_bronze.csv"),
    ]


def test_job_settings_take_the_type_of_their_default():
    job = cli.job_table()["new_products_run"]
    assert cli.job_settings(job, ["cap=5", "run_id=7", "bronze_path=s3://b/x=1"]) == {"cap": 5, "run_id": "7", "bronze_path": "s3://b/x=1"}
