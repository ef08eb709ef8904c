"""A SparkSession builder with defaults tuned for these jobs. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Without this, Spark keeps every checkpoint of a long-running application.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of keys, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs reuse plans across many folds and stages, exceeding the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and the isolated class loader slows all code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than planning a wide table does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str,
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder if master is None else builder.master(master)).getOrCreate()
