"""Target encoding of categorical columns, without smoothing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.core.execution import (
    GroupSizes,
    run_concurrently,
    compute_group_sizes,
    pin,
    group_sizes_from_counts,
)
from foldcast.core.tables import materialize
from foldcast.operators.lookup import lookup
from foldcast.operators.medians import exact_median_by, needs_multipass_median
from foldcast.operators.time_folds import TimeFolds

# Exclusive fold cutoff: a horizon's statistics come from source rows with fold < horizon.
_HORIZON = "_horizon"


class StatisticNames(NamedTuple):
    """Output column names for the four per-category statistics."""

    mean: str
    median: str
    per_unit: str
    n_values: str


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each ``key`` with the mean, exact median, mean per unit and count of ``target``.

    The mean per unit averages ``target / units``, skipping rows with zero units. Null keys never
    match. A missing statistic falls back to its value over all source rows, and the count to 0.
    """

    key: str
    target: str
    units: str
    names: StatisticNames

    @property
    def fallback_names(self) -> StatisticNames:
        """Output column names for the overall statistics used as fallbacks."""
        return StatisticNames(*(f"overall_{name}" for name in self.names))

    def running_statistics(self) -> list[Column]:
        """Return the aggregates that need only sums and counts (all except the median)."""
        return [
            F.avg(self.target).alias(self.names.mean),
            F.avg(F.try_divide(self.target, self.units)).alias(self.names.per_unit),
            F.count(self.target).alias(self.names.n_values),
        ]

    def fit(self, df: DataFrame) -> TargetEncoding:
        """Compute statistics over all of ``df``, for encoding unlabelled rows."""
        sizes = compute_group_sizes(df, [self.key])
        by_key_df, overall_df = self._both_levels(df, sizes)
        return TargetEncoding(
            self, by_key_df, sizes.groups, pin(overall_df, 1, "rows of fallbacks")
        )

    def by_key(self, df: DataFrame) -> DataFrame:
        """Return the statistics for each non-null key over all of ``df``."""
        return self._statistics(df, [self.key], df.count())

    def fit_folds(
        self,
        df: DataFrame,
        folds: TimeFolds,
        fold_counts: DataFrame | None = None,
        include_full_fit: bool = False,
    ) -> FoldEncoding:
        """Compute each fold's statistics from all earlier folds. Requires a ``fold`` column.

        All folds are computed together, with the fold as a grouping key.

        Args:
            fold_counts: Optional precomputed row ``count`` by key and ``fold``, to save passes.
            include_full_fit: Also compute statistics over the whole table, as an extra fold.
        """
        if fold_counts is None:
            fold_counts = df.groupBy(self.key, "fold").count()
        sizes = group_sizes_from_counts(
            fold_counts.groupBy(self.key).agg(F.sum("count").alias("count"))
        )
        n_horizons = (
            len(folds.starts) + 1 if include_full_fit else _count_horizons(folds)
        )
        by_key_df, overall_df = self._both_levels(df, sizes, n_horizons)
        return FoldEncoding(
            self, by_key_df, overall_df, sizes.groups, n_horizons, fold_counts
        )

    def out_of_fold(
        self, df: DataFrame, folds: TimeFolds, encode_warm_up: bool = True
    ) -> DataFrame:
        """Fit on ``df`` and encode each row from all earlier folds. Requires a ``fold`` column."""
        return self.fit_folds(df, folds).transform(df, encode_warm_up)

    def fold_fallbacks(self, df: DataFrame, folds: TimeFolds) -> DataFrame:
        """Return per-fold fallback statistics, ``n_rows`` and ``n_unseen`` (rows needing them)."""
        source_df = self._source_rows(df, _count_horizons(folds))
        overall_df = self._statistics(source_df, [_HORIZON], df.count())
        counts_df = df.groupBy(self.key, "fold").agg(
            F.count("*").alias("n_rows"), F.count(self.target).alias("n_values")
        )
        # Each key has at most one row per fold, so window partitions stay small even for hot keys.
        first_seen_fold = F.min(F.when(F.col("n_values") > 0, F.col("fold"))).over(
            Window.partitionBy(self.key)
        )
        is_seen = F.col(self.key).isNotNull() & (first_seen_fold < F.col(_HORIZON))
        coverage_df = (
            _with_horizon(counts_df)
            .withColumn("seen", is_seen)
            .groupBy("fold", _HORIZON)
            .agg(
                F.expr("sum(n_rows) AS n_rows"),
                F.expr("sum(if(seen, 0, n_rows)) AS n_unseen"),
            )
        )
        report_df = lookup(coverage_df, overall_df, [_HORIZON], _count_horizons(folds))
        return report_df.fillna(0, [self.names.n_values]).drop(_HORIZON)

    def fall_back(
        self,
        df: DataFrame,
        overall_df: DataFrame,
        join_keys: Sequence[str],
        n_overall_rows: int,
    ) -> DataFrame:
        """Fill each null statistic independently from ``overall_df``, and null counts with 0."""
        fallbacks = dict(zip(self.names, self.fallback_names))
        fill_exprs = {
            name: F.coalesce(name, fallback) for name, fallback in fallbacks.items()
        }
        fill_exprs[self.names.n_values] = F.coalesce(self.names.n_values, F.lit(0))
        joined_df = lookup(
            df, overall_df.withColumnsRenamed(fallbacks), join_keys, n_overall_rows
        )
        return joined_df.withColumns(fill_exprs)

    def _both_levels(
        self, df: DataFrame, sizes: GroupSizes, n_horizons: int = 0
    ) -> list[DataFrame]:
        """Return per-key and overall statistics, grouped by horizon if ``n_horizons`` is set."""
        horizon_cols = [_HORIZON] if n_horizons else []
        if needs_multipass_median(sizes.rows):
            required_cols = [
                self.key,
                self.target,
                self.units,
                *(["fold"] if n_horizons else []),
            ]
            df = materialize(df.select(*required_cols), "target-values")
        if n_horizons:
            df = self._source_rows(df, n_horizons)
        groupings = [
            ([self.key, *horizon_cols], sizes.largest),
            (horizon_cols, sizes.rows),
        ]
        tasks = [
            partial(self._statistics, df, keys, max_size)
            for keys, max_size in groupings
        ]
        return run_concurrently(df.sparkSession, tasks)

    def _statistics(
        self, df: DataFrame, keys: Sequence[str], max_group_size: int
    ) -> DataFrame:
        stats_df = exact_median_by(
            df,
            keys,
            self.target,
            self.names.median,
            *self.running_statistics(),
            largest_group=max_group_size,
        )
        return stats_df.select(*keys, *self.names)

    def _source_rows(self, df: DataFrame, max_horizon: int) -> DataFrame:
        """Replicate each labelled row for every later horizon, since medians cannot be merged."""
        labelled_df = df.where(
            F.col(self.target).isNotNull() & (F.col("fold") < max_horizon)
        )
        return labelled_df.select(self.key, self.target, self.units, "fold").withColumn(
            _HORIZON, F.expr(f"explode(sequence(fold + 1, {max_horizon}))")
        )


@dataclass(frozen=True)
class TargetEncoding:
    """Statistics fitted on a whole table: up to ``n_keys`` per-key rows and one overall row."""

    encoder: TargetEncoder
    by_key: DataFrame
    n_keys: int
    overall: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the four statistics to ``df``. Each row is encoded independently."""
        encoded_df = lookup(df, self.by_key, [self.encoder.key], self.n_keys)
        return self.encoder.fall_back(encoded_df, self.overall, [], 1)


@dataclass(frozen=True)
class FoldEncoding:
    """Per-key and overall statistics for each of ``n_horizons`` folds, fitted on earlier folds."""

    encoder: TargetEncoder
    by_key: DataFrame
    overall: DataFrame
    n_keys: int
    n_horizons: int
    fold_counts: DataFrame

    def stored(self) -> FoldEncoding:
        """Return a copy with the statistics materialized for reuse."""
        tasks = [
            lambda: materialize(self.by_key, "fold-statistics"),
            lambda: pin(self.overall, self.n_horizons, "rows of fallbacks"),
        ]
        by_key_df, overall_df = run_concurrently(self.by_key.sparkSession, tasks)
        return replace(self, by_key=by_key_df, overall=overall_df)

    def transform(self, df: DataFrame, encode_warm_up: bool = True) -> DataFrame:
        """Add the four statistics, computed from all earlier folds, to the training rows.

        The warm-up fold has no earlier folds. With ``encode_warm_up`` it is encoded in-sample,
        including each row's own target. Otherwise it is left null.
        """
        horizon = F.expr("greatest(fold, 1)" if encode_warm_up else "fold").alias(
            _HORIZON
        )
        join_keys = [self.encoder.key, _HORIZON]
        max_rows = self.n_keys * self.n_horizons
        counts_df = self.fold_counts.groupBy(join_keys[0], horizon).agg(
            F.sum("count").alias("count")
        )
        encoded_df = lookup(
            df.select("*", horizon),
            self.by_key,
            join_keys,
            max_rows,
            key_counts=counts_df,
        )
        filled_df = self.encoder.fall_back(
            encoded_df, self.overall, [_HORIZON], self.n_horizons
        )
        return filled_df.drop(_HORIZON)

    def of_all_rows(self) -> TargetEncoding:
        """Return the last horizon's encoding, which covers all rows with ``include_full_fit``."""
        by_key_df, overall_df = (
            stats_df.where(F.col(_HORIZON) == self.n_horizons).drop(_HORIZON)
            for stats_df in (self.by_key, self.overall)
        )
        return TargetEncoding(self.encoder, by_key_df, self.n_keys, overall_df)


def _count_horizons(folds: TimeFolds) -> int:
    return max(len(folds.starts), 1)


def _with_horizon(df: DataFrame) -> DataFrame:
    """Add the horizon column. The warm-up and first fold share source rows and statistics."""
    return df.withColumn(_HORIZON, F.expr("greatest(fold, 1)"))
