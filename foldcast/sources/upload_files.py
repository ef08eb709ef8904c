"""Load CSV files of any size from storage as uploads.

Files are read line by line so that large files can be split across tasks. A file with multiline
quoted fields must be read whole by one task, because its line breaks may not be record boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldcast.core.execution import collect_bounded
from foldcast.core.tables import materialize
from foldcast.functions import csv_text
from foldcast.operators.lookup import MAX_BROADCAST_ROWS, MaterializedLookup
from foldcast.sources.uploads import (
    UploadTable,
    validate_records,
    validate_split_records,
    header_layout,
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the non-empty lines, each with its file ``path`` and ``block`` start offset.

    ``position`` values are consecutive within a block.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        r"regexp_replace(value, '\r\\z', '') AS record",
    )
    return lines.where("record != ''").withColumn(
        "position", F.monotonically_increasing_id()
    )


def load_new_files(spark: SparkSession, path: str, table: UploadTable) -> None:
    """Load the files under ``path`` as one batch, skipping those already in the table.

    A file's ID is a hash of its path and lines, so a modified file is reloaded in full under a
    new ID.
    """
    lines = materialize(read_lines(spark, path), "upload-lines")
    blocks = _compute_block_offsets(lines).withColumn(
        "dataset", F.lit(table.dataset.name)
    )
    blocks = materialize(table.not_loaded(blocks), "upload-blocks")

    layout = header_layout(csv_text.split_fields(F.col("header")))
    splittable_blocks = (
        blocks.where("NOT multi_line").select("*", layout).drop("header", "multi_line")
    )
    numbered_lines = (
        MaterializedLookup.of(splittable_blocks, ["path", "block"])
        .join(lines)
        .dropna(subset="file_id")
    )
    numbered_lines = numbered_lines.withColumn(
        "record_no", F.expr("int(position + shift)")
    )
    records = validate_split_records(
        numbered_lines.drop("path", "block", "position", "shift")
    )

    multiline_files = (
        blocks.where("multi_line").select("path", "file_id", "dataset").distinct()
    )
    if not multiline_files.isEmpty():
        records = records.unionByName(
            validate_records(_with_file_contents(multiline_files, path))
        )
    table.store(records)


def _with_file_contents(files: DataFrame, pattern: str) -> DataFrame:
    """Add each file's contents as ``body``. The path filter keeps Spark from opening other files."""
    hashes = collect_bounded(
        files.select(F.xxhash64("path")), MAX_BROADCAST_ROWS, "whole files"
    )
    path_filter = f"xxhash64(_metadata.file_path) IN ({', '.join(f'{row[0]}L' for row in hashes)})"
    contents = files.sparkSession.read.text(pattern, wholetext=True).where(path_filter)
    contents = contents.selectExpr("_metadata.file_path AS path", "value AS body")
    return contents.join(F.broadcast(files), "path")


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Return each block's file metadata and the offset (``shift``) from position to record number."""
    blocks = lines.groupBy("path", "block").agg(
        F.count("*").alias("n_lines"),
        F.min("position").alias("first_position"),
        F.min_by("record", "position").alias("first_line"),
        F.sum(F.xxhash64("record").cast("decimal(20)")).alias("content"),
        F.bool_or(csv_text.ends_inside_quotes(F.col("record"))).alias("open_quote"),
    )
    file_window = Window.partitionBy("path")
    lines_before = F.sum("n_lines").over(file_window.orderBy("block")) - F.col(
        "n_lines"
    )
    return blocks.select(
        "path",
        "block",
        F.xxhash64("path", F.sum("content").over(file_window)).alias("file_id"),
        F.min_by("first_line", "block").over(file_window).alias("header"),
        F.bool_or("open_quote").over(file_window).alias("multi_line"),
        (lines_before - F.col("first_position")).alias("shift"),
    )
