"""Early stopping status of each logged fit, using task-specific patience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.operators.early_stopping import stopping_points

FIT_KEY_COLUMNS = ("run_id", "task")

FLAT_PATIENCE = 200
OTHER_PATIENCE = 150


def compute_early_stopping_status(logs: DataFrame) -> DataFrame:
    """Return each fit's ``best_iter``, ``best_loss`` and ``stop_iter``."""
    patience = F.when(F.col("task") == "flats", FLAT_PATIENCE).otherwise(OTHER_PATIENCE)
    return stopping_points(logs, FIT_KEY_COLUMNS, "valid_loss", patience)
