"""Expanding-window folds: each validates on a block of months and trains on all earlier months."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.core.execution import TooManyRowsError, collect_bounded
from foldcast.functions.expressions import array_literal, quoted
from foldcast.functions.months import MAX_MONTHS

WARM_UP_FOLD = 0


def validate_month_span(months: Collection[int]) -> None:
    """Raise if the months span more than ``MAX_MONTHS``, which keeps per-month lookups small."""
    if months and max(months) - min(months) > MAX_MONTHS:
        raise TooManyRowsError(f"expected a time span of at most {MAX_MONTHS} months")


@dataclass(frozen=True)
class TimeFolds:
    """A time series split into a warm-up period (fold 0) and validation folds numbered from 1.

    A row's fold is looked up by month in an array literal, so no join is needed.

    Attributes:
        starts: The first month of each validation fold.
    """

    starts: tuple[int, ...]

    @classmethod
    def over(cls, months: Iterable[int], n_folds: int) -> TimeFolds:
        """Split the observed months into folds, ignoring calendar gaps.

        The last fold takes the remainder, and a short history gives fewer folds.
        """
        if n_folds < 1:
            raise ValueError("n_folds must be at least 1")
        observed = sorted(set(months))
        validate_month_span(observed)
        n_warm_up = len(observed) // (n_folds + 1) or 1
        validation_months = observed[n_warm_up:]
        return cls(
            tuple(
                validation_months[:: len(validation_months) // n_folds or 1][:n_folds]
            )
        )

    @classmethod
    def fit(cls, df: DataFrame, month_col: str, n_folds: int) -> TimeFolds:
        """Build folds from the distinct months in ``df``."""
        months = collect_bounded(df.select(month_col).distinct(), MAX_MONTHS, "months")
        return cls.over((row[0] for row in months), n_folds)

    @property
    def numbers(self) -> range:
        """The validation fold numbers."""
        return range(1, len(self.starts) + 1)

    def fold_of(self, month_col: str) -> Column:
        """Return the fold number for the month in ``month_col``."""
        # An array lookup references the month only once. Spark inlines the month expression into
        # each filter on the fold, where a chain of comparisons would parse the date repeatedly.
        first_month = min(self.starts, default=0) - 1
        months = range(first_month, max(self.starts, default=first_month) + 1)
        fold_lookup = array_literal(
            (bisect_right(self.starts, m) for m in months), "int"
        )
        return fold_lookup[
            F.expr(
                f"least(greatest({quoted(month_col)} - {first_month}, 0), {len(months) - 1})"
            )
        ]

    def assign(self, df: DataFrame, month_col: str) -> DataFrame:
        """Add a ``fold`` column based on each row's month."""
        return df.withColumn("fold", self.fold_of(month_col))

    def training_rows(self, df: DataFrame) -> DataFrame:
        """Explode each assigned row into one row per ``fold`` that trains on it."""
        last_fold = len(self.starts)
        return df.where(f"fold < {last_fold}").withColumn(
            "fold", F.expr(f"explode(sequence(fold + 1, {last_fold}))")
        )

    def membership(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the key and ``split`` (train or valid) of the assigned rows each ``fold`` uses."""
        last_fold = len(self.starts)
        return (
            df.selectExpr(
                quoted(key_col), "fold AS own_fold", "greatest(fold, 1) AS first_fold"
            )
            .where(f"first_fold <= {last_fold}")
            .selectExpr("*", f"explode(sequence(first_fold, {last_fold})) AS fold")
            .selectExpr(
                "fold",
                quoted(key_col),
                "if(fold = own_fold, 'valid', 'train') AS split",
            )
        )
