"""Named queries over the ``loss_logs`` table, which has one row per logged iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcast.plans.loss_logs.status import (
    FIT_KEY_COLUMNS,
    compute_early_stopping_status,
)
from foldcast.sources.inputs import read_table


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping on each logged fit to determine the number of trees for a refit.

    ``stop_iter`` is null if the log ends before early stopping is triggered.
    """
    return compute_early_stopping_status(
        read_table(spark, data_dir, "loss_logs")
    ).selectExpr(
        *FIT_KEY_COLUMNS,
        "best_iter",
        "best_loss",
        "best_iter + 1 AS n_trees",
        "stop_iter",
    )
