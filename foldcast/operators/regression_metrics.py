"""Regression metrics for price predictions. Rows with a null label or prediction are ignored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.numeric import to_log_scale


def absolute_error(label_col: str, pred_col: str) -> Column:
    """Return ``|label - prediction|``, or null if either is null."""
    return F.abs(F.col(label_col) - F.col(pred_col))


def mae_by_model(
    df: DataFrame,
    label_col: str,
    pred_cols: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows`` and ``mae`` per ``model`` and group in a single pass.

    ``pred_cols`` maps each model to its prediction column. Without ``group_cols``, every model
    gets a row even if the input is empty.
    """
    metrics = []
    for model, pred_col in pred_cols.items():
        error = absolute_error(label_col, pred_col)
        metrics.append(
            F.struct(
                F.lit(model).alias("model"),
                F.count(error).alias("n_rows"),
                F.avg(error).alias("mae"),
            )
        )
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*metrics).alias("all"))
        .select(*group_cols, F.inline("all"))
    )


def mae_report(
    df: DataFrame, label_col: str, pred_cols: Mapping[str, str]
) -> DataFrame:
    """Return each model's MAE per ``scope``: a fold number, or ``'all'`` for all rows pooled."""
    # A zero-count, null-fold row per model ensures the 'all' scope exists even for empty input.
    placeholder_df = mae_by_model(df.limit(0), label_col, pred_cols)
    return (
        mae_by_model(df, label_col, pred_cols, ["fold"])
        .unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn(
            "scope", F.expr("explode(array_compact(array(string(fold), 'all')))")
        )
        .groupBy("model", "scope")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("try_divide(sum(mae * n_rows), sum(n_rows)) AS mae"),
        )
    )


def squared_error_report(
    df: DataFrame, label_col: str, pred_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_negative``, ``rmse`` and ``rmsle`` per group.

    Rows with a negative label or prediction are included in ``rmse`` but excluded from ``rmsle``.
    """
    actual = F.col(label_col)
    predicted = F.col(pred_col)
    error = actual - predicted
    log_error = to_log_scale(actual) - to_log_scale(predicted)
    return df.groupBy(*group_cols).agg(
        F.count(error).alias("n_rows"),
        (F.count(error) - F.count(log_error)).alias("n_negative"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg(log_error * log_error)).alias("rmsle"),
    )
