"""Unpivot wide tables to long format so that one aggregation covers any number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.expressions import array_literal, quoted


def string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the string-typed ``columns``, which are treated as categorical."""
    dtypes = dict(df.dtypes)
    return [name for name in columns if dtypes[name] == "string"]


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per cell: ``keep``, ``column_name``, ``text`` and ``number``.

    String columns populate ``text`` and all others ``number``, so both are null for missing values.
    """
    string_cols = set(string_columns(df, columns))
    text_sql = ", ".join(quoted(c) if c in string_cols else "NULL" for c in columns)
    number_sql = ", ".join(
        "NULL" if c in string_cols else f"double({quoted(c)})" for c in columns
    )
    cells = F.arrays_zip(
        array_literal(columns, "string").alias("column_name"),
        F.expr(f"cast(array({text_sql}) AS array<string>)").alias("text"),
        F.expr(f"cast(array({number_sql}) AS array<double>)").alias("number"),
    )
    return df.select(*keep, F.inline(cells))
