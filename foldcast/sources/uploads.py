"""Uploaded CSV files, stored as rows of ``file_id``, ``dataset``, ``file_name`` and ``body``.

Each file is parsed using its own header. Column names must match exactly: declared columns missing
from the header are null in every record, and undeclared columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.core.execution import repartition_small_input
from foldcast.core.tables import ID
from foldcast.functions import csv_text
from foldcast.functions.expressions import array_literal, quoted
from foldcast.functions.months import is_year_month
from foldcast.operators.lookup import MaterializedLookup
from foldcast.sources.schemas import DATASETS, Dataset, to_ddl
from foldcast.sources.stored_tables import AppendTable

# Record validation outcomes.
ACCEPTED = "accepted"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

_REJECT_COLUMNS = "record_no int, bad_column string, record string, outcome string"


def _array_for_dataset(get_values: Callable[[Dataset], Sequence[str]]) -> Column:
    """Return an array column with the result of ``get_values`` for each row's dataset."""
    arrays = array_literal(
        (list(get_values(d)) for d in DATASETS.values()), "array<string>"
    )
    return F.map_from_arrays(array_literal(DATASETS, "string"), arrays)[
        F.col("dataset")
    ]


def _get_validation_types(dataset: Dataset) -> list[str]:
    type_overrides = {ID: "id", **dict.fromkeys(dataset.month_columns, "month")}
    return [
        type_overrides.get(name, sql_type) for name, sql_type in dataset.columns.items()
    ]


def _is_valid_value(value: Column, kind: Column) -> Column:
    return (
        F.when(kind == "month", is_year_month(value))
        .when(value.isNull(), kind != "id")
        .when(kind == "string", True)
        .when(kind == "double", csv_text.is_decimal(value))
        .when(kind == "int", csv_text.is_integer(value, "int"))
        .otherwise(csv_text.is_integer(value, "bigint"))
    )


def _records(files: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per ``record`` with its ``fields``. The header is record 0."""
    metadata_columns = [name for name in files.columns if name != "body"]
    records = files.select(
        *metadata_columns,
        F.posexplode(csv_text.split_records("body")).alias("record_no", "record"),
    )
    return _with_parsed_fields(records)


def _with_parsed_fields(records: DataFrame) -> DataFrame:
    # Repartition records rather than files so that one large file does not cause task skew.
    # Wrapping the split in a generator keeps Spark from re-evaluating it at every reference.
    fields = F.explode(F.array(csv_text.split_fields(F.col("record"))))
    return repartition_small_input(records).withColumn("fields", fields)


def validate_records(uploads: DataFrame) -> DataFrame:
    """Return each record with its validation ``outcome`` and its ``values`` in schema order.

    The outcome is ``bad_shape`` if the field count differs from the header's. It is ``bad_value``
    if the ID is missing, a number is invalid for its type or a month is malformed; ``bad_column``
    then names the first invalid column.
    """
    files = uploads.select(
        "file_id", "dataset", header_layout(csv_text.parse_header("body")), "body"
    )
    return _with_validation_outcome(_records(files))


def validate_split_records(records: DataFrame) -> DataFrame:
    """Like :func:`validate_records`, for files already split into one row per record.

    Each row has ``file_id``, ``dataset``, ``record_no``, ``record`` and its file's
    :func:`header_layout`.
    """
    return _with_validation_outcome(_with_parsed_fields(records))


def header_layout(header: Column) -> Column:
    """Return a header's field count (``width``) and the ``positions`` of the declared columns."""

    def locate_columns(names: Column) -> Column:
        positions = F.transform(
            _declared_columns(), lambda name: F.array_position(names, name).cast("int")
        )
        return F.struct(F.size(names).alias("width"), positions.alias("positions"))

    return F.inline(F.transform(F.array(header), locate_columns))


def _declared_columns() -> Column:
    return _array_for_dataset(lambda dataset: dataset.columns)


def _with_validation_outcome(records: DataFrame) -> DataFrame:
    values = F.transform(
        "positions",
        lambda position: csv_text.null_if_missing(F.get("fields", position - 1)),
    )

    def validate_values(record_values: Column) -> Column:
        bad_position = F.array_position(
            F.zip_with(
                record_values,
                _array_for_dataset(_get_validation_types),
                _is_valid_value,
            ),
            False,
        )
        return F.struct(
            record_values.alias("values"),
            bad_position.cast("int").alias("bad_position"),
        )

    outcome = f"""CASE WHEN size(fields) <> width THEN '{BAD_SHAPE}'
                       WHEN bad_position > 0 THEN '{BAD_VALUE}'
                       ELSE '{ACCEPTED}' END"""
    bad_column = F.get(_declared_columns(), F.col("bad_position") - 1)
    return (
        records.where("record_no > 0")
        .select("*", F.inline(F.transform(F.array(values), validate_values)))
        .withColumn("outcome", F.expr(outcome))
        .withColumn("bad_column", F.when(F.col("outcome") == BAD_VALUE, bad_column))
        .drop("width", "positions", "fields", "bad_position")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that failed validation, with their location and ``reason``."""
    return records.where(F.col("outcome") != ACCEPTED).selectExpr(
        "file_id", "record_no", "outcome AS reason", "bad_column", "record"
    )


def audit_files(uploads: DataFrame) -> DataFrame:
    """Count each file's records by outcome. Files with no records get zero counts."""
    outcomes = validate_records(uploads).select("file_id", "dataset", "outcome")
    counts = (
        F.expr(f"count_if(outcome = '{o}') AS {o}")
        for o in (ACCEPTED, BAD_SHAPE, BAD_VALUE)
    )
    return (
        outcomes.unionByName(
            uploads.select("file_id", "dataset"), allowMissingColumns=True
        )
        .groupBy("file_id", "dataset")
        .agg(*counts)
    )


def check_headers(uploads: DataFrame) -> DataFrame:
    """Compare each file's header with its dataset's schema, reporting the label separately."""
    return (
        uploads.select(
            "file_id",
            csv_text.parse_header("body").alias("header"),
            _array_for_dataset(lambda dataset: dataset.scoring_columns).alias(
                "expected"
            ),
            _array_for_dataset(lambda dataset: [dataset.label])[0].alias("label"),
        )
        .selectExpr("*", "array_remove(header, label) AS features")
        .selectExpr(
            "file_id",
            "array_contains(header, label) AS has_label",
            "array_join(sort_array(array_except(expected, features)), ',') AS absent_columns",
            "array_join(sort_array(array_except(features, expected)), ',') AS extra_columns",
            "features = expected AS in_order",
        )
    )


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Infer each file's column types from all records whose field count matches the header."""
    header = csv_text.parse_header("body").alias("header")
    fields = (
        _records(uploads.select("file_id", header, "body"))
        .where("size(fields) = size(header)")
        .selectExpr(
            "file_id",
            "record_no",
            "posexplode(arrays_zip(header, fields)) AS (i, pair)",
        )
    )
    # Keep the header row, excluded from the counts, so that header-only files are still listed.
    is_data = F.col("record_no") > 0
    value = csv_text.null_if_missing(F.col("pair.fields"))
    column_keys = F.expr("i + 1 AS column_no"), F.expr("pair.header AS column_name")
    return fields.groupBy("file_id", *column_keys).agg(
        csv_text.inferred_type(value, is_data).alias("inferred_type"),
        F.count_if(is_data & value.isNotNull()).alias("n_present"),
        F.count_if(is_data & value.isNull()).alias("n_missing"),
    )


class UploadTable:
    """Stores the typed rows and quarantined records of one dataset.

    Both come from a single pass and a single write, so each file is loaded atomically.
    """

    def __init__(self, spark: SparkSession, table_dir: str, dataset: Dataset) -> None:
        self.dataset = dataset
        schema = f"file_id bigint, {to_ddl(dataset.columns)}, {_REJECT_COLUMNS}"
        self._table = AppendTable(spark, table_dir, schema, partition_by=["outcome"])

    def not_loaded(self, files: DataFrame) -> DataFrame:
        """Return the rows whose ``file_id`` is not in the table yet."""
        if not self._table.deliveries():
            return files
        loaded_ids = MaterializedLookup.of(
            self._table.read().select("file_id").distinct(), ["file_id"]
        )
        return loaded_ids.join(files, "left_anti", skewed=False)

    def load_new(self, uploads: DataFrame) -> None:
        """Load the dataset's files that are not in the table yet, making reruns idempotent."""
        self.load(self.not_loaded(uploads))

    def load(self, uploads: DataFrame, batch_id: int | None = None) -> None:
        """Load the dataset's files as one batch, without deduplicating against earlier batches."""
        self.store(
            validate_records(uploads.where(F.col("dataset") == self.dataset.name)),
            batch_id,
        )

    def store(self, records: DataFrame, batch_id: int | None = None) -> None:
        """Write validated records as one batch."""
        typed_columns = (
            f"cast(accepted[{position}] AS {sql_type}) AS {quoted(name)}"
            for position, (name, sql_type) in enumerate(self.dataset.columns.items())
        )
        df = records.selectExpr(
            "*", f"if(outcome = '{ACCEPTED}', values, NULL) AS accepted"
        )
        df = df.selectExpr(
            "file_id",
            *typed_columns,
            "record_no",
            "bad_column",
            f"if(outcome = '{ACCEPTED}', NULL, record) AS record",
            "outcome",
        )
        self._table.append(df, batch_id)

    def accepted(self) -> DataFrame:
        """Return ``file_id`` and the typed columns of every accepted record."""
        accepted_df = self._table.read().where(F.col("outcome") == ACCEPTED)
        return accepted_df.selectExpr("file_id", *map(quoted, self.dataset.columns))

    def quarantine(self) -> DataFrame:
        """Return the raw text of every rejected record, with its location and ``reason``."""
        return get_rejected_records(self._table.read())
