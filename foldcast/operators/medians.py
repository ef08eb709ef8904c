"""Grouped medians that scale to groups of any size.

Spark's exact ``median`` collects a group's distinct values in a single task. Clamping values to
bounds around the median leaves it unchanged and collapses all values outside them to the two
endpoints. The bounds of each oversized group are therefore first narrowed until few values remain
inside, using histograms that are aggregated map-side and distributed across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.core.execution import truncate_lineage
from foldcast.core.tables import materialize
from foldcast.functions.numeric import clamp
from foldcast.operators.lookup import lookup

# Maximum number of distinct values that a task holds for one group.
MAX_GROUP_VALUES = 250_000

# A group's first histogram uses log-scale bins to be robust to outliers; the full range of doubles
# fits in fewer than 400,000 bins. Later histograms use equal-width bins between the bounds.
_LOGARITHMIC_BIN = "floor(signum(_value) * log1p(abs(_value)) * 256)"
_EVEN_BIN = """CASE WHEN _value = _low THEN -1
                    WHEN _value = _high THEN 4097
                    ELSE floor((_value - _low) / (_high - _low) * 4096) END"""


def needs_multipass_median(largest_group: int) -> bool:
    """Tell whether medians of groups up to this size take several passes over their rows."""
    return largest_group > MAX_GROUP_VALUES


def exact_median_by(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *other_aggregates: Column,
    largest_group: int,
) -> DataFrame:
    """Group by ``keys`` and return the exact median of ``value_col`` as ``output_col``.

    Null values are ignored, an even count gives the mean of the two middle values, and rows with
    a null key are dropped. With no keys, the result is a single row.

    Args:
        other_aggregates: Computed in the same pass, from the original, unclamped columns.
        largest_group: An upper bound on any group's row count, such as the table's row count.
    """
    keys = list(keys)
    values_df = df.dropna(subset=keys) if keys else df
    values_df = values_df.withColumns(
        {"_value": F.col(value_col).cast("double"), "_copies": F.lit(1)}
    )
    if needs_multipass_median(largest_group):
        values_df = _clamp_to_median_bounds(values_df, keys)
    return values_df.groupBy(*keys).agg(
        F.median("_value").alias(output_col), *other_aggregates
    )


def exact_median_of_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    largest_group: int,
) -> DataFrame:
    """Like :func:`exact_median_by`, from a materialized table with the ``count`` of each value.

    Suited to low-cardinality values, such as years. Groups with no non-null values are omitted.
    """
    keys = list(keys)
    values_df = counts_df.dropna(subset=[*keys, value_col]).select(
        *keys,
        F.col(value_col).cast("double").alias("_value"),
        F.col("count").alias("_copies"),
    )
    if needs_multipass_median(largest_group):
        values_df = _clamp_to_median_bounds(values_df, keys)
    return values_df.groupBy(*keys).agg(
        F.expr("percentile(_value, 0.5, _copies)").alias(output_col)
    )


def approximate_median(value_col: Column | str, rank_error: float) -> Column:
    """Approximate the median in a single pass, with a rank error of at most ``rank_error``.

    The sketch is mergeable and grows only logarithmically with the group size.
    """
    return F.percentile_approx(value_col, 0.5, math.ceil(2 / rank_error))


def _clamp_to_median_bounds(values_df: DataFrame, keys: list[str]) -> DataFrame:
    """Clamp ``_value`` in each oversized group to median bounds that enclose few rows."""
    bounds_df = (
        values_df.groupBy(*keys)
        .agg(F.min("_value"), F.max("_value"), F.count("_value"))
        .toDF(*keys, "_low", "_high", "_inside")
        .where(f"_inside > {MAX_GROUP_VALUES}")
    )
    bounds_df = truncate_lineage(bounds_df)
    n_oversized = bounds_df.count()
    if n_oversized == 0:
        return values_df

    def clamp_to_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
        clamped = clamp(F.col("_value"), F.col("_low"), F.col("_high"))
        return lookup(df, bounds.drop("_inside"), keys, n_oversized).withColumn(
            "_value", clamped
        )

    # Materialize only the oversized groups so the iterations below do not rescan the source.
    oversized_df = clamp_to_bounds(values_df, bounds_df).dropna(
        subset=["_low", "_value"]
    )
    oversized_df = materialize(
        oversized_df.select(*keys, "_value", "_copies"), "oversized-groups"
    )
    bin_expr = _LOGARITHMIC_BIN
    while True:
        binned_df = clamp_to_bounds(oversized_df, bounds_df).withColumn(
            "_bin", F.expr(bin_expr)
        )
        bounds_df = truncate_lineage(_find_median_bins(binned_df, keys))
        bin_expr = _EVEN_BIN
        if not needs_multipass_median(bounds_df.agg(F.max("_inside")).first()[0]):
            return clamp_to_bounds(values_df, bounds_df)


def _find_median_bins(binned_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return bounds on each group's median from the one or two bins holding its middle values.

    With two bins, the middle values are the maximum of the lower bin and the minimum of the upper
    bin, and no values lie between them.
    """
    histogram_df = (
        binned_df.groupBy(*keys, "_bin")
        .agg(F.count("*"), F.sum("_copies"), F.min("_value"), F.max("_value"))
        .toDF(*keys, "_bin", "_rows", "_n", "_first", "_last")
    )
    window = Window.partitionBy(*keys)
    cumulative_df = histogram_df.withColumns(
        {
            "_upto": F.sum("_n").over(window.orderBy("_bin")),
            "_total": F.sum("_n").over(window),
        }
    )
    median_bins_df = cumulative_df.where(
        "2 * _upto >= _total AND 2 * (_upto - _n) <= _total"
    )
    return median_bins_df.groupBy(*keys).agg(
        F.expr("least(max(_first), min(_last)) AS _low"),
        F.expr("greatest(max(_first), min(_last)) AS _high"),
        F.expr("if(max(_first) < min(_last), max(_rows), 0) AS _inside"),
    )
