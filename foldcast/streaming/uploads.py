"""Streaming ingestion of uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcast.core.storage import join_path
from foldcast.sources.schemas import UPLOADS_SCHEMA, Dataset
from foldcast.sources.uploads import UploadTable
from foldcast.streaming.job import StreamJob


class UploadStream(StreamJob):
    """Validates the records in a dataset's incoming files and stores each exactly once."""

    input_schema = UPLOADS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, dataset: Dataset) -> None:
        super().__init__(spark, folder)
        self._records = UploadTable(spark, join_path(folder, "records"), dataset)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._records.load(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._records.accepted()

    def quarantine(self) -> DataFrame:
        """Return the rejected records, with their ``file_id`` and ``reason``."""
        return self._records.quarantine()
