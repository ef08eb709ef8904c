"""Stored predictions in long format: one row per id and model, or per id, model and fold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.core.tables import ID


def prediction_column(model: str) -> str:
    """Return the name of the column that holds a model's predictions in a wide table."""
    return f"pred_{model}"


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep the row with the highest ``version_col`` per key, even if its values are null.

    Rows with the same key and version must be exact duplicates. Map-side aggregation deduplicates
    them, however many there are.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.max_by(name, version_col).alias(name) for name in value_cols)
    )


def align_models(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot ``pred`` to one column per model, keeping only ids predicted by every model."""
    pred_cols = [
        F.max(F.when(F.col("model") == model, F.col("pred"))).alias(
            prediction_column(model)
        )
        for model in models
    ]
    return (
        predictions.where(F.col("model").isin(*models))
        .groupBy(ID)
        .agg(*pred_cols)
        .dropna()
    )


def attach_labels(
    predictions: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Deduplicate predictions and left join the labels by id. Unmatched ids get a null label."""
    return predictions.distinct().join(labels.select(ID, label_col), ID, "left")


def average_folds(predictions: DataFrame) -> DataFrame:
    """Average each fold's latest prediction per id and model, as ``pred`` with ``n_folds``."""
    return (
        latest_per_key(predictions, [ID, "model", "fold"], "saved_at")
        .groupBy(ID, "model")
        .agg(F.expr("int(count(pred)) AS n_folds"), F.expr("avg(pred) AS pred"))
    )


class FoldGrid:
    """The latest prediction for each expected model and fold, pivoted to one row per id.

    Predictions for other models and folds are ignored, but their ids still appear. The pivot takes
    a single aggregation by id.
    """

    def __init__(
        self, predictions: DataFrame, models: Sequence[str], folds: Sequence[int]
    ) -> None:
        self._models = list(models)
        self._folds = sorted(folds)
        model_index = F.array_position(F.lit(self._models), F.col("model")) - 1
        pivot_exprs = [
            F.expr(
                f"max_by(pred, saved_at) FILTER (WHERE model_no = {i} AND fold = {fold})"
                f" AS slot_{i}_{fold}"
            )
            for i in range(len(self._models))
            for fold in self._folds
        ]
        self._slots = (
            predictions.withColumn("model_no", model_index)
            .groupBy(ID)
            .agg(*pivot_exprs)
        )

    def fold_means(self) -> DataFrame:
        """Return each model's mean prediction across folds per id, or null if a fold is missing."""
        mean_cols = []
        for i, model in enumerate(self._models):
            total = F.expr(" + ".join(f"slot_{i}_{fold}" for fold in self._folds))
            mean_cols.append((total / len(self._folds)).alias(prediction_column(model)))
        return self._slots.select(ID, *mean_cols)

    def gaps(self) -> DataFrame:
        """Return an array of ``missing`` folds for each incomplete id and ``model`` pair."""
        model_structs = []
        for i, model in enumerate(self._models):
            checks = ", ".join(
                f"if(slot_{i}_{fold} IS NULL, {fold}, NULL)" for fold in self._folds
            )
            missing = F.expr(f"array_compact(array({checks}))")
            model_structs.append(
                F.struct(F.lit(model).alias("model"), missing.alias("missing"))
            )
        return self._slots.select(ID, F.inline(F.array(*model_structs))).where(
            "size(missing) > 0"
        )
