"""Keep Spark's generated code for wide tables within the JVM's JIT compilation limit."""

from __future__ import annotations

from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

# HotSpot does not JIT-compile methods above this bytecode size; they are interpreted for every row.
MAX_COMPILED_METHOD_BYTES = 8000


def split_long_methods(spark: SparkSession) -> None:
    """Cap the size of generated methods so that code for wide tables can be JIT-compiled.

    The setting stays in effect for the rest of the session because evaluation is lazy. It does
    not affect results, and a user-configured limit is not overridden.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, MAX_COMPILED_METHOD_BYTES)
