"""Throttle concurrent model fits when their combined data exceeds executor cache capacity."""

from __future__ import annotations

import statistics
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Leave headroom: sorts, joins and broadcasts share this memory, and partition placement is uneven.
CACHE_MEMORY_FRACTION = 0.6

_cache_released = threading.Condition()
_reserved_bytes: list[int] = []


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate the total usable cache capacity of the active executors, in bytes."""
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = [info.totalOnHeapStorageMemory() for info in executor_infos] or [0]
    # The list includes the driver, which only caches data when it is the sole entry (local mode).
    return int(
        statistics.median(sizes) * max(len(sizes) - 1, 1) * CACHE_MEMORY_FRACTION
    )


@contextmanager
def cache_room(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Reserve ``n_bytes`` of cache, blocking until there is capacity or no other fit is running.

    Training scans its data hundreds of times. If concurrent fits evict each other's data to disk,
    every scan has to read and deserialize it again, which is much slower than waiting.
    """
    with _cache_released:
        _cache_released.wait_for(
            lambda: not _reserved_bytes
            or sum(_reserved_bytes) + n_bytes <= get_cache_capacity_bytes(spark)
        )
        _reserved_bytes.append(n_bytes)
    try:
        yield
    finally:
        with _cache_released:
            _reserved_bytes.remove(n_bytes)
            _cache_released.notify_all()
