"""Tests for typed CSV input and result files. All file contents are synthetic."""

from __future__ import annotations

import pytest
from foldcast.sources.inputs import read_input, read_table
from foldcast.sources.schemas import DATASETS, FLATS
from tests.helpers import assert_rows


def write_csv_file(tmp_path, text):
    path = tmp_path / "input.csv"
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("name", DATASETS)
def test_pandas_csv_round_trip_preserves_types_and_values(
    spark, small_dir, tmp_path, name
):
    expected_df = read_table(spark, small_dir, f"{name}_train").replace(
        ["", "None"], None
    )
    path = write_csv_file(
        tmp_path, expected_df.toArrow().to_pandas().to_csv(index=False)
    )
    actual_df = read_input(spark, path, DATASETS[name])
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(actual_df, expected_df, tolerance=0)


def test_catalog_tables_are_read_with_nan_as_null(spark):
    spark.sql("SELECT 1 AS id, double('NaN') AS area").createOrReplaceTempView(
        "new_listings"
    )
    assert_rows(read_input(spark, "new_listings", FLATS, "table"), [(1, None)])
