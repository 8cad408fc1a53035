"""Inputs are read with declared schemas; a missing column or another type fails the read."""

import pytest

from shelfline.sources.tables import SchemaMismatch, read_table


def test_missing_column_fails(spark, tmp_path):
    spark.createDataFrame([(1, "u")], "snapshot_id bigint, url string").write.parquet(str(tmp_path / "product_pages.parquet"))
    with pytest.raises(SchemaMismatch, match="missing"):
        read_table(spark, str(tmp_path), "product_pages")


def test_other_type_fails(spark, tmp_path):
    spark.createDataFrame([("a", "b", "c")], "file_name string, content string, extra string").write.parquet(
        str(tmp_path / "bronze_files.parquet")
    )
    read_table(spark, str(tmp_path), "bronze_files")
    spark.createDataFrame([(1, "n", 1)], "category int, node_id string, list_order int").write.parquet(
        str(tmp_path / "category_nodes.parquet")
    )
    with pytest.raises(SchemaMismatch, match="category"):
        read_table(spark, str(tmp_path), "category_nodes")
