"""Helpers for validating, unioning and writing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldcast.core.storage import (
    join_path,
    list_file_sizes,
    create_scratch_folder,
    write_result,
)
from foldcast.functions.expressions import quoted

# The primary key column of every table.
ID = "id"


class InputError(ValueError):
    """Raised when a job's input fails validation."""


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts and aggregates NaN as a numeric value."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if sql_type in ("double", "float")
                else quoted(name)
            )
            for name, sql_type in df.dtypes
        )
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise :class:`InputError` if ``df`` is missing any required column."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise InputError(f"{description} lack the columns {', '.join(missing_columns)}")


def require_same_features(
    train_features: Sequence[str], score_features: Sequence[str]
) -> None:
    """Raise :class:`InputError` unless both lists have the same features in the same order."""
    if list(train_features) != list(score_features):
        mismatched = sorted(set(train_features) ^ set(score_features))
        detail = ", ".join(mismatched) if mismatched else "their order"
        raise InputError(f"training and scoring features differ in {detail}")


def compute_id_fingerprint(df: DataFrame) -> tuple[int, int | None]:
    """Return the row count and an order-independent hash of the ids, which must be unique."""
    return tuple(df.selectExpr("count(*)", f"bit_xor(xxhash64(bigint({ID})))").first())


def union_with_origin(train: DataFrame, score: DataFrame) -> DataFrame:
    """Union training and scoring rows, tagged by ``origin``. Missing columns are null-filled."""
    return train.selectExpr("'train' AS origin", "*").unionByName(
        score.selectExpr("'score' AS origin", "*"), allowMissingColumns=True
    )


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table, and read it back."""
    write_result(df, folder, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_new_table(df: DataFrame, folder: str) -> DataFrame:
    """Like :func:`write_table`, but raise if the folder already contains any files."""
    if list_file_sizes(df.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    return write_table(df, folder)


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    folder = join_path(create_scratch_folder(df.sparkSession, prefix), "rows")
    return write_table(df, folder, partition_by)


def create_local_table(
    spark: SparkSession, records: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters or metrics that needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema)
    records = list(records)
    columns = {
        name: [record[i] for record in records]
        for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
