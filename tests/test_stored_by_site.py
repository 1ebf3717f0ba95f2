"""Test the bucketed writes that let weather data stored by site avoid another shuffle."""

import re

import pytest
from sillon.sources.stored import read_stored, store_bucketed
from tests.helpers import collect_sorted


def test_bucketed_write_overwrites_previous_output_and_leaves_no_catalog_entry(
    spark, tmp_path
):
    path = str(tmp_path / "été 100%")
    tables_before = spark.catalog.listTables()
    for count in (50, 20, 0):
        bucketed_df = store_bucketed(spark.range(count).repartition("id"), path, "id")
        assert (
            collect_sorted(bucketed_df)
            == collect_sorted(read_stored(spark, path))
            == [(key,) for key in range(count)]
        )
    assert spark.catalog.listTables() == tables_before


def test_bucketed_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        store_bucketed(spark.range(3), str(tmp_path), "id")
    assert (tmp_path / "notes.txt").read_text() == "kept"
