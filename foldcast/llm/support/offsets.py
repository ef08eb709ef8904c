"""Distributed prefix sums that compute row offsets without a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 128

# A single task sums the bucket sizes of each group, so cap the bucket count at 2 ** 22.
MAX_BUCKET_BITS = 22


def with_offsets(
    df: DataFrame, group_col: str, size_col: str, order_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Add ``position``: the sum of ``size_col`` over all preceding rows in the same group.

    Args:
        df: The input, which should be materialized because it is scanned twice.
        group_col: The grouping column. Groups may be arbitrarily skewed.
        size_col: The column containing each row's size.
        order_cols: The sort columns. The first must be a 64-bit hash, whose leading bits split each
            group into evenly sized buckets. The result does not depend on the bucket count.
        n_rows: The number of rows.
    """
    bucket_bits = min(max((n_rows // ROWS_PER_BUCKET).bit_length(), 1), MAX_BUCKET_BITS)
    df = df.withColumn("bucket", F.shiftright(order_cols[0], 64 - bucket_bits))

    bucket_sizes = df.groupBy(group_col, "bucket").agg(F.sum(size_col).alias("total"))
    bucket_cumsum = F.sum("total").over(Window.partitionBy(group_col).orderBy("bucket"))
    bucket_starts = bucket_sizes.select(
        group_col, "bucket", (bucket_cumsum - F.col("total")).alias("bucket_start")
    )

    bucket_window = Window.partitionBy(group_col, "bucket").orderBy(*order_cols)
    row_cumsum = F.sum(size_col).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(bucket_starts.hint("shuffle_hash"), [group_col, "bucket"])
        .withColumn("position", F.col("bucket_start") + row_cumsum - F.col(size_col))
        .drop("bucket", "bucket_start")
    )
