"""Parquet tables written incrementally in numbered, atomic batches.

Each batch has its own ``delivery`` partition and becomes visible only once its write completes.
Committed data is immutable, so an interruption leaves the last committed state readable, and
writes are idempotent per batch ID. Each table supports only one writer at a time.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.core.storage import (
    SUCCESS_MARKER,
    join_path,
    is_write_complete,
    glob_paths,
    write_result,
)
from foldcast.core.tables import create_local_table
from foldcast.operators.predictions import latest_per_key

DELIVERY = "delivery"

SNAPSHOT_INTERVAL = 32


class AppendTable:
    """An append-only table that exposes each row's batch ID in the ``delivery`` column."""

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = table_dir
        self._schema = f"{schema}, {DELIVERY} bigint"
        self._partition_by = list(partition_by)

    def deliveries(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob_paths(self._spark, join_path(self._path("*"), SUCCESS_MARKER))
        return sorted(
            int(posixpath.dirname(marker).rpartition("=")[2]) for marker in markers
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch unless it is already committed. ``batch_id`` defaults to the next ID."""
        if batch_id is None:
            batch_id = max(self.deliveries(), default=-1) + 1
        if is_write_complete(self._spark, self._path(batch_id)):
            # A replayed micro-batch must still be consumed to keep the streaming state up to date.
            df.write.format("noop").mode("append").save()
            return
        write_result(df, self._path(batch_id), partition_by=self._partition_by)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.deliveries() if batch_ids is None else batch_ids
        if not batch_ids:
            return create_local_table(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return reader.parquet(*map(self._path, batch_ids))

    def _path(self, batch_id: int | str) -> str:
        return join_path(self._folder, f"{DELIVERY}={batch_id}")


class MergeTable:
    """A merge-on-read table with one row per key across all batches.

    A merge writes only the incoming rows, so its cost does not grow with the table. Reads combine
    the latest snapshot with subsequent batches, and a new snapshot is written every
    ``SNAPSHOT_INTERVAL`` batches. Older partitions are no longer read and may be expired.

    Args:
        combine: Reduces rows, which include the ``delivery`` column, to one per key. It must give
            the same result whether or not older rows have already been combined.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._changes = AppendTable(spark, join_path(table_dir, "changes"), schema)
        self._snapshots = AppendTable(spark, join_path(table_dir, "snapshots"), schema)
        self._combine = combine

    @classmethod
    def upserting(
        cls, spark: SparkSession, table_dir: str, schema: str, keys: Sequence[str]
    ) -> MergeTable:
        """Return a table that upserts incoming rows on ``keys``."""
        return cls(
            spark, table_dir, schema, lambda df: latest_per_key(df, keys, DELIVERY)
        )

    @classmethod
    def summing(
        cls, spark: SparkSession, table_dir: str, schema: str, keys: Sequence[str]
    ) -> MergeTable:
        """Return a table that adds incoming values to running totals grouped by ``keys``."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            value_columns = [
                name for name in df.columns if name not in (*keys, DELIVERY)
            ]
            return df.groupBy(*keys).agg(
                *(F.sum(name).alias(name) for name in value_columns)
            )

        return cls(spark, table_dir, schema, sum_by_key)

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert new keys and update existing ones. Batch IDs must not decrease."""
        snapshot_ids, pending_ids = self._current()
        latest_id = max(snapshot_ids + pending_ids, default=-1)
        batch_id = latest_id + 1 if batch_id is None else batch_id
        self._changes.append(df, batch_id)
        if batch_id > latest_id:
            pending_ids.append(batch_id)
        if len(pending_ids) >= SNAPSHOT_INTERVAL:
            self._snapshots.append(
                self._combined(snapshot_ids, pending_ids), pending_ids[-1]
            )

    def read(self) -> DataFrame:
        """Return the table as of the last committed merge."""
        return self._combined(*self._current())

    def _combined(self, snapshot_ids: list[int], pending_ids: list[int]) -> DataFrame:
        df = self._changes.read(pending_ids)
        if snapshot_ids:
            df = df.unionByName(self._snapshots.read(snapshot_ids))
        return self._combine(df).drop(DELIVERY)

    def _current(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID (as a list of at most one) and the subsequent batch IDs."""
        snapshot_ids = self._snapshots.deliveries()[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.deliveries()
            if batch_id > last_compacted_id
        ]
