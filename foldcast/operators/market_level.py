"""Historical level of a target: the mean of its monthly means, weighting each month equally."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.core.execution import pin
from foldcast.functions.months import MAX_MONTHS
from foldcast.operators.time_folds import WARM_UP_FOLD, TimeFolds, validate_month_span


def mean_over_preceding(value_col: str, order_col: str) -> Column:
    """Average ``value_col`` over rows of a monthly table with a strictly smaller ``order_col``."""
    return F.avg(value_col).over(
        Window.orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    )


class MonthlyMeans:
    """The row count and target mean of each observed month.

    The table's size is bounded by the number of calendar months. Window functions therefore run
    only on this table, never on the input rows, and their results are broadcast-joined back.

    Attributes:
        month: The name of the month index column, in both this table and the input DataFrames.
        table: One row per month, with ``n_rows``, ``n_values`` and ``mean_value``.
        months: The observed months in chronological order, with or without target values.
        overall_mean: The mean of all target values, weighting each row equally.
    """

    def __init__(self, monthly_df: DataFrame, month_col: str) -> None:
        self.month = month_col
        self.table = pin(monthly_df, MAX_MONTHS, "months")
        monthly_rows = self.table.collect()
        self.months = sorted(row[month_col] for row in monthly_rows)
        validate_month_span(self.months)
        labeled = [row for row in monthly_rows if row.n_values]
        total = math.fsum(row.n_values * row.mean_value for row in labeled)
        self.overall_mean = (
            total / sum(row.n_values for row in labeled) if labeled else None
        )
        self._last_valued = max((row[month_col] for row in labeled), default=0)

    @classmethod
    def fit(cls, df: DataFrame, month_col: str, target_col: str) -> MonthlyMeans:
        """Aggregate ``target_col`` by month in a single pass."""
        monthly_df = df.groupBy(month_col).agg(
            F.count("*").alias("n_rows"),
            F.count(target_col).alias("n_values"),
            F.avg(target_col).alias("mean_value"),
        )
        return cls(monthly_df, month_col)

    @classmethod
    def from_sums(cls, sums_df: DataFrame, month_col: str) -> MonthlyMeans:
        """Roll up partial aggregates (row ``count``, ``n_values`` and ``total``) by month."""
        monthly_df = sums_df.groupBy(month_col).agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(n_values) AS n_values"),
            F.expr("try_divide(sum(total), sum(n_values)) AS mean_value"),
        )
        return cls(monthly_df, month_col)

    @property
    def first_month(self) -> int | None:
        """The earliest observed month, if there is one."""
        return self.months[0] if self.months else None

    def level_before_fold(
        self, df: DataFrame, folds: TimeFolds, output_col: str
    ) -> DataFrame:
        """Add the level over all earlier folds to each training row as ``output_col``.

        The warm-up fold has no earlier fold, so its rows use the preceding months instead.
        """
        level = F.when(
            F.col("fold") == WARM_UP_FOLD, mean_over_preceding("mean_value", self.month)
        ).otherwise(mean_over_preceding("mean_value", "fold"))
        levels_df = folds.assign(self.table, self.month).select(
            self.month, level.alias(output_col)
        )
        return df.join(F.broadcast(levels_df), self.month, "left")

    def level_as_of(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the level over each row's preceding months as ``output_col``, plus ``months_used``.

        Rows can be from any month; those with no earlier month fall back to the overall mean.
        Levels are forward-filled across calendar months, turning the as-of join into an equi-join.
        """
        month = F.col(self.month)
        window = Window.orderBy(self.month)
        levels_df = self.table.where("n_values > 0").select(
            F.sequence(
                month + 1, F.coalesce(F.lead(month).over(window), month + 1)
            ).alias("span"),
            F.row_number().over(window).alias("months_used"),
            F.avg("mean_value").over(window).alias(output_col),
        )
        calendar_df = levels_df.select(
            F.explode("span").alias("_as_of"), "months_used", output_col
        )
        return (
            df.withColumn("_as_of", F.least(month, F.lit(self._last_valued + 1)))
            .join(F.broadcast(calendar_df), "_as_of", "left")
            .withColumns(
                {
                    "months_used": F.coalesce("months_used", F.lit(0)),
                    output_col: F.coalesce(output_col, F.lit(self.overall_mean)),
                }
            )
            .drop("_as_of")
        )
