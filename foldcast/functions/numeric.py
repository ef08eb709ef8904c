"""Numeric expressions with well-defined handling of nulls and division by zero."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldcast.functions.expressions import quoted


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null values stay null; null bounds are ignored."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the sum of ``weight * column``, or null if any column is null."""
    terms = (f"{float(weight)!r}D * {quoted(name)}" for name, weight in weights.items())
    return F.expr(" + ".join(terms))


def to_log_scale(amount: Column) -> Column:
    """Return ``ln(1 + amount)``, or null for a negative amount."""
    return F.when(amount >= 0, F.log1p(amount))


def from_log_scale(value: Column) -> Column:
    """Invert :func:`to_log_scale`."""
    return F.expm1(value)


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite; false for null, NaN and infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))
