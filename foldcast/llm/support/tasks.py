"""Helpers for running NumPy code on Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import foldcast
from foldcast.core.execution import repartition_small_input
from foldcast.core.storage import join_path, create_scratch_folder, write_bytes
from foldcast.functions.expressions import quoted
from foldcast.llm.support.arrays import mark_run_starts

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Intermediate arrays are about 10x the size of the text and should roughly fit in the CPU cache.
SLICE_BYTES = 1 << 20

# Spark keeps several off-heap copies of an Arrow batch, each up to 64 MB by default.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-row overhead on top of the text. Caps the row count of a slice when texts are very short.
ROW_BYTES = 512

# Given the per-byte cost of text, repartitioning only pays off for inputs too small to be split.
REPARTITION_BYTES_PER_CORE = 4 << 20

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def column(name: str) -> Column:
    """Return a column reference, escaping any special characters in its name."""
    return F.col(quoted(name))


def sanitize_text_column(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def repartition_small_texts(df: DataFrame) -> DataFrame:
    """Repartition a small text DataFrame to one partition per core."""
    return repartition_small_input(df, REPARTITION_BYTES_PER_CORE)


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        column(id_col).cast("long").alias("id"),
        sanitize_text_column(text_col).alias("text"),
    )


def _prepare_session(spark: SparkSession) -> None:
    """Configure a session for Python tasks, preserving any user-defined Arrow batch size."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this library importable in Python workers, once per application."""
    context = spark.sparkContext
    root = Path(foldcast.__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if context in _contexts_with_package or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(root.rglob("*.py")):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    path = join_path(
        create_scratch_folder(spark, "code"), f"foldcast-{uuid.uuid4().hex}.zip"
    )
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)


def slices(batches: Batches, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose string data exceeds ``max_bytes`` by at most the last row."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, ROW_BYTES)
        for values in batch.columns:
            if values.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(values).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            mark_run_starts((np.cumsum(row_sizes) - row_sizes) // max_bytes)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch[start:end]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` independently to each size-bounded slice."""
    return map_batches(
        df, lambda batches: map(func, slices(batches, max_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns | None],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. Keys must be non-null and groups must be bounded in size.

    Unlike ``applyInArrow``, this sends many small groups to Python in a single batch.
    """
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        sorted_df,
        lambda batches: filter(None, map(func, _iter_groups(batches, keys))),
        schema,
    )


def _iter_groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        key_changes = [
            mark_run_starts(batch[key].to_numpy(zero_copy_only=False)) for key in keys
        ]
        starts = np.flatnonzero(np.any(key_changes, axis=0))
        for start, end in pairwise(starts):
            yield batch[start:end]
        pending_group = batch[starts[-1] :] if len(starts) else None
    if pending_group is not None:
        yield pending_group


def map_values(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    *inputs: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``inputs`` as an Arrow UDF that returns one value per row.

    Only the input columns are serialized to Python. All other columns stay in the JVM.
    """
    _prepare_session(spark)

    @F.arrow_udf(result_type)
    def apply_to_slices(*values: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(values), names=[str(i) for i in range(len(values))]
        )
        return pa.concat_arrays(
            [func(*chunk.columns) for chunk in slices([batch], max_bytes)]
        )

    # Mark as nondeterministic so Spark does not re-evaluate the UDF in every pushed-down filter.
    return apply_to_slices.asNondeterministic()(*inputs)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
