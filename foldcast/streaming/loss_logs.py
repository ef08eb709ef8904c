"""Early stopping for model fits, computed from streaming loss logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.core.storage import join_path
from foldcast.operators.lookup import lookup
from foldcast.plans.loss_logs.status import (
    FIT_KEY_COLUMNS,
    compute_early_stopping_status,
)
from foldcast.sources.schemas import LOSS_LOGS_SCHEMA
from foldcast.sources.stored_tables import AppendTable, MergeTable
from foldcast.streaming.job import StreamJob

_STATUS_SCHEMA = (
    "run_id bigint, task string, best_iter int, best_loss double, stop_iter int"
)

# Bucket IDs wrap around to cap the partition directories per batch, regardless of its run IDs.
MAX_BUCKETS = 4096


class EarlyStoppingStream(StreamJob):
    """Tracks the best iteration and the stopping iteration of each fit.

    A late row can change the best iteration or invalidate a stop, after which any logged row may
    become the stopping point. The full log is therefore stored in a table, and each batch
    recomputes the fits it affects. The log is partitioned into buckets of consecutive run IDs, and
    a batch reads only the affected buckets. A late row thus requires scanning a single bucket,
    regardless of how much has been logged since.

    Args:
        runs_per_bucket: Ideally close to the number of fits that log concurrently. Must not change
            between runs that use the same job directory.
    """

    input_schema = LOSS_LOGS_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, runs_per_bucket: int = 256
    ) -> None:
        super().__init__(spark, folder)
        self._bucket = F.expr(f"pmod(run_id div {runs_per_bucket}, {MAX_BUCKETS})")
        schema = f"{LOSS_LOGS_SCHEMA}, bucket bigint"
        self._log = AppendTable(
            spark, join_path(folder, "log"), schema, partition_by=["bucket"]
        )
        self._status = MergeTable.upserting(
            spark, join_path(folder, "status"), _STATUS_SCHEMA, FIT_KEY_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.append(batch_df.withColumn("bucket", self._bucket), batch_id)
        affected_fits_df = (
            self._log.read([batch_id]).select(*FIT_KEY_COLUMNS, "bucket").distinct()
        )
        n_affected, buckets = affected_fits_df.agg(
            F.count("*"), F.collect_set("bucket")
        ).first()
        pruned_log_df = self._log.read().where(F.col("bucket").isin(buckets))
        history_df = lookup(
            pruned_log_df, affected_fits_df, FIT_KEY_COLUMNS, n_affected, "left_semi"
        )
        self._status.merge(compute_early_stopping_status(history_df), batch_id)

    def result(self) -> DataFrame:
        return self._status.read()
