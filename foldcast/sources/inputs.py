"""Read job input from a catalog table, Parquet or CSV, converting NaN to null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcast.core.storage import join_path
from foldcast.core.tables import materialize, nan_to_null
from foldcast.sources.csv_files import read_csv
from foldcast.sources.schemas import Dataset

FORMATS = ("parquet", "csv", "table")

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return nan_to_null(spark.read.parquet(join_path(data_dir, f"{name}.parquet")))


def read_input(
    spark: SparkSession, source: str, dataset: Dataset, input_format: str | None = None
) -> DataFrame:
    """Read a path or catalog table. The format defaults to CSV for CSV suffixes, otherwise Parquet.

    CSV is parsed once and materialized in shared storage, because jobs scan their input repeatedly.
    """
    if input_format is None:
        input_format = (
            "csv" if source.rstrip("/").lower().endswith(_CSV_SUFFIXES) else "parquet"
        )
    if input_format == "csv":
        return materialize(read_csv(spark, source, dataset), "parsed-csv")
    if input_format == "parquet":
        return nan_to_null(spark.read.parquet(source))
    if input_format == "table":
        return nan_to_null(spark.read.table(source))
    raise ValueError(f"unknown format {input_format!r}; choose from {FORMATS}")
