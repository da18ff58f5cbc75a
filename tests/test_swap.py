"""Replacing a stored table at once."""

from __future__ import annotations

import uuid

import pytest

from emporia.sources.tables import Lakehouse


def test_swap_replaces_rows_made_from_the_table_itself(spark, scratch_dir):
    lake = Lakehouse(spark, scratch_dir, prefix=f"swap_{uuid.uuid4().hex[:8]}_")
    lake.write(spark.range(10), "bronze", "numbers")
    assert lake.swap(lake.read("bronze", "numbers").filter("id > 5"), "bronze", "numbers").count() == 4
    before = lake.read("bronze", "numbers")
    failing = before.selectExpr("id", "raise_error('stopped') AS x")
    with pytest.raises(Exception, match="stopped"):
        lake.swap(failing, "bronze", "numbers")
    assert lake.read("bronze", "numbers").count() == 4
    lake.write(spark.range(3), "bronze", "numbers", "append")
    assert lake.read("bronze", "numbers").count() == 7
    assert lake.swap(spark.range(2).selectExpr("id", "'x' AS name"), "bronze", "numbers").columns == ["id", "name"]
    lake.write(spark.range(1), "bronze", "numbers")
    assert lake.read("bronze", "numbers").count() == 1


def test_layer_tables_are_stored_compactly(spark, scratch_dir):
    lake = Lakehouse(spark, scratch_dir, prefix=f"small_{uuid.uuid4().hex}_")
    stored = lake.write_and_read(spark.range(3), "silver", "numbers").inputFiles()
    stored += lake.swap(spark.range(4), "silver", "numbers").inputFiles()
    assert stored and all(".zstd." in file for file in stored)
