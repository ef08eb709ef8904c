"""Base class for Structured Streaming jobs.

A job stores its checkpoint and tables in one directory. After a restart, Spark replays an
uncommitted micro-batch with the same batch ID, and table writes are idempotent per batch ID. This
gives exactly-once results: a job can be stopped and restarted at any time without losing or
double-counting rows. No job uses a watermark, so late data is never dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldcast.core.storage import join_path
from foldcast.core.tables import nan_to_null

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """Processes a stream of rows matching ``input_schema`` and writes the result to a table."""

    input_schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def arrivals(self, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
        """Read Parquet files from ``landing_dir`` and its subdirectories as a stream."""
        reader = self.spark.readStream.schema(self.input_schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            landing_dir, recursiveFileLookup=True
        )

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists.

        Args:
            interval: Trigger interval. If omitted, the job processes all available data and stops.
            partitions: Shuffle partitions per micro-batch; defaults to the session setting. Spark
                commits one state store per partition, and the count is fixed at the first start.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.transform(nan_to_null(stream_df))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", join_path(self.folder, "progress"))
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the setting can be restored immediately.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS)
        self.spark.conf.set(_SHUFFLE_PARTITIONS, partitions or original_partitions)
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def catch_up(self, stream_df: DataFrame, partitions: int | None = None) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(stream_df, partitions=partitions).awaitTermination()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state Spark manages. Defaults to a no-op."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""
