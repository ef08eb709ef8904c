"""Helpers for bounded collects and broadcasts, checkpointing, partitioning and concurrent jobs."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from foldcast.core.storage import get_shared_folder

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SMALL_BYTES_PER_CORE = 32 * 1024 * 1024

# Target rows per training partition, applied until the partition count reaches the cap below.
MIN_TRAINING_PARTITION_ROWS = 25_000
MAX_SMALL_TRAINING_PARTITIONS = 256

# Tree training adds partitions in multiples of 12, which divides evenly across most core counts.
TREE_PARTITION_STEP = 12
MAX_TREE_PARTITION_ROWS = 500_000


class TooManyRowsError(RuntimeError):
    """Raised when a DataFrame exceeds its row limit, instead of silently truncating it."""


class GroupSizes(NamedTuple):
    """A table's group count, largest group size and total row count."""

    groups: int
    largest: int
    rows: int


def compute_group_sizes(rows: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Compute group size statistics, used to choose a safe plan for joins and medians."""
    return group_sizes_from_counts(rows.groupBy(*keys).count())


def group_sizes_from_counts(counts_df: DataFrame) -> GroupSizes:
    """Like :func:`compute_group_sizes`, but from a precomputed ``count`` per group."""
    sizes = counts_df.selectExpr("count(*)", "max(count)", "sum(count)").first()
    return GroupSizes(*(size or 0 for size in sizes))


def _check_row_limit(n_rows: int, limit: int, what: str) -> None:
    if n_rows > limit:
        raise TooManyRowsError(f"expected at most {limit} {what}")


def collect_bounded(rows: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a DataFrame to the driver, raising if it has more than ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    _check_row_limit(len(collected), limit, what)
    return collected


def pin(rows: DataFrame, limit: int, what: str) -> DataFrame:
    """Materialize a DataFrame of at most ``limit`` rows on the driver for safe broadcasting."""
    arrow_table = rows.limit(limit + 1).toArrow()
    _check_row_limit(arrow_table.num_rows, limit, what)
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to avoid recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def repartition_small_input(
    rows: DataFrame, bytes_per_core: int = SMALL_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small input to one partition per core before expensive per-row work.

    A small input may be a single Parquet row group, which only one task can read. Inputs that
    Spark estimates to be large already have enough partitions and are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        rows.repartition(cores)
        if int(str(size_bytes)) < cores * bytes_per_core
        else rows
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    If an action fails or the caller is interrupted, the remaining jobs are cancelled.
    """
    if max_workers == 1:
        return [action() for action in actions]
    sc = spark.sparkContext
    tag = f"foldcast-{uuid.uuid4().hex}"

    def run_with_tag(action: Callable[[], Result]) -> Result:
        sc.addJobTag(tag)
        return action()

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), a)
            for a in actions
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            while unfinished := [f for f in futures if not (f.done() or f.cancel())]:
                sc.cancelJobsWithTag(tag)
                wait(unfinished, timeout=0.2)
    return [future.result() for future in futures]


def get_training_partition_count(
    n_rows: int, max_partition_rows: int = 1_000_000
) -> int:
    """Return the partition count for iterative training on ``n_rows`` rows.

    Training runs hundreds of short jobs. Scheduling overhead dominates tiny partitions, while those
    above ``max_partition_rows`` are hard to cache and expensive to recompute. Cluster size is
    ignored because MLlib samples per partition, which would make the model depend on the cluster.
    """
    base_count = min(
        math.ceil(n_rows / MIN_TRAINING_PARTITION_ROWS), MAX_SMALL_TRAINING_PARTITIONS
    )
    return max(base_count, math.ceil(n_rows / max_partition_rows), 1)


def get_tree_partition_count(n_rows: int) -> int:
    """Like :func:`get_training_partition_count`, but for trees, which need much larger partitions.

    At each tree level, every partition shuffles one histogram per node and feature regardless of
    its row count. For small partitions, that overhead exceeds the cost of processing the rows.
    """
    steps = max(math.ceil(n_rows / (TREE_PARTITION_STEP * MAX_TREE_PARTITION_ROWS)), 1)
    return min(
        get_training_partition_count(n_rows, MAX_TREE_PARTITION_ROWS),
        steps * TREE_PARTITION_STEP,
    )
