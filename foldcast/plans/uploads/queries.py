"""Named queries over the ``csv_files`` table, which holds one uploaded file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcast.core.storage import join_path, generate_shared_path
from foldcast.sources import uploads
from foldcast.sources.inputs import read_table
from foldcast.sources.schemas import FLATS, HOUSES, POSTS, Dataset


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_files")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a load would accept and reject for each file, without loading them."""
    return uploads.audit_files(_read_uploads(spark, data_dir))


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every record that a load would quarantine, with the reason and the invalid column."""
    return uploads.get_rejected_records(
        uploads.validate_records(_read_uploads(spark, data_dir))
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header for the label and for missing, extra or reordered columns.

    A load fills missing columns with nulls, so use this check to detect renamed columns.
    """
    return uploads.check_headers(_read_uploads(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file, as a starting point for declaring a schema.

    All values are scanned, so a single non-numeric value makes the column a string.
    """
    return uploads.infer_column_types(_read_uploads(spark, data_dir))


def _ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None, dataset: Dataset
) -> DataFrame:
    table_dir = join_path(
        output_dir or generate_shared_path(spark, "uploads"), dataset.name
    )
    table = uploads.UploadTable(spark, table_dir, dataset)
    table.load_new(_read_uploads(spark, data_dir))
    return table.accepted()


def flat_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new listing files into ``<output_dir>/flats`` and return all accepted rows.

    Rejected records are quarantined. Previously loaded files are skipped.
    """
    return _ingest(spark, data_dir, output_dir, FLATS)


def house_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`flat_csv_ingest`, for house files. Missing values are not imputed."""
    return _ingest(spark, data_dir, output_dir, HOUSES)


def post_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`flat_csv_ingest`, for post files. Text is preserved verbatim."""
    return _ingest(spark, data_dir, output_dir, POSTS)
