"""Aggregates for exploratory plots. Output size does not grow with the input row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.core.tables import create_local_table, union_with_origin
from foldcast.functions.expressions import array_literal
from foldcast.operators.cells import string_columns, unpivot_columns

_EDGES_SCHEMA = "bin int, lower_edge double, upper_edge double"


def _assign_equal_width_bin(
    value: Column, low: float | None, high: float | None, bins: int
) -> Column:
    """Return the bin index of ``value``. Bins are right-open, but the last includes ``high``."""
    if low == high:
        return F.lit(0)
    return F.least(F.floor(bins * (value - low) / (high - low)), F.lit(bins - 1)).cast(
        "int"
    )


def histogram(df: DataFrame, value: Column, bins: int) -> DataFrame:
    """Count non-null values in equal-width bins, returning ``bin``, its edges and ``n_rows``.

    Empty bins are included. If all values are equal, the range is padded by 0.5 on each side.
    """
    values_df = df.select(value.alias("value")).dropna()
    low, high = values_df.selectExpr("min(value)", "max(value)").first()
    if low is None:
        return create_local_table(
            df.sparkSession, [], f"{_EDGES_SCHEMA}, n_rows bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + (high - low) / bins * i for i in range(bins)] + [high]

    # Floating-point error can shift a value near an edge by one bin, so check the reported edges.
    value_col = F.col("value")
    edge_array = array_literal(edges, "double")
    approx_bin = _assign_equal_width_bin(value_col, low, high, bins)
    exact_bin = (
        F.when(value_col < edge_array[approx_bin], approx_bin - 1)
        .when(
            (value_col >= edge_array[approx_bin + 1]) & (approx_bin < bins - 1),
            approx_bin + 1,
        )
        .otherwise(approx_bin)
    )
    counts_df = values_df.groupBy(exact_bin.alias("bin")).agg(
        F.count("*").alias("n_rows")
    )
    bins_df = create_local_table(
        df.sparkSession, zip(range(bins), edges, edges[1:]), _EDGES_SCHEMA
    )
    return bins_df.join(F.broadcast(counts_df), "bin", "left").fillna(0, ["n_rows"])


def density_grid(df: DataFrame, x_col: str, y_col: str, bins: int) -> DataFrame:
    """Return a 2D histogram (``x_bin``, ``y_bin``, ``n_rows``), omitting nulls and empty bins."""
    xy_df = df.select(F.col(x_col).alias("x"), F.col(y_col).alias("y")).dropna()
    x_low, x_high, y_low, y_high = xy_df.selectExpr(
        "min(x)", "max(x)", "min(y)", "max(y)"
    ).first()
    return xy_df.groupBy(
        _assign_equal_width_bin(F.col("x"), x_low, x_high, bins).alias("x_bin"),
        _assign_equal_width_bin(F.col("y"), y_low, y_high, bins).alias("y_bin"),
    ).agg(F.count("*").alias("n_rows"))


def profile_columns(
    train: DataFrame, score: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's ``kind`` and exact row, missing and distinct counts per dataset."""
    categorical_cols = string_columns(train, columns)
    value_counts_df = (
        unpivot_columns(union_with_origin(train, score), columns, keep=["origin"])
        .groupBy("origin", "column_name", "text", "number")
        .count()
        .selectExpr(
            "origin",
            "column_name",
            "text IS NULL AND number IS NULL AS is_gap",
            "count",
        )
    )
    # Add a zero count for every column so that an empty dataset still appears in the profile.
    zero_counts_df = create_local_table(
        train.sparkSession,
        [(origin, name, True, 0) for origin in ("train", "score") for name in columns],
        "origin string, column_name string, is_gap boolean, count bigint",
    )
    kind = F.when(F.col("column_name").isin(categorical_cols), "categorical").otherwise(
        "numeric"
    )
    return (
        value_counts_df.unionByName(zero_counts_df)
        .groupBy("origin", "column_name")
        .agg(
            kind.alias("kind"),
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(is_gap, count, 0)) AS n_missing"),
            F.expr("count_if(NOT is_gap) AS n_distinct"),
        )
    )
