"""Year-month parsing and indexing: ``2012-2`` and ``2012-02`` both map to ``2012 * 12 + 2``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = "([0-9]{4})-(0?[1-9]|1[0-2])"

# Upper bound on distinct months with four-digit years, so a table with one row per month is small.
MAX_MONTHS = 10_000 * 12


def is_year_month(text: Column) -> Column:
    """Return whether ``text`` is a valid ``YYYY-M`` or ``YYYY-MM`` string; false for null."""
    return F.coalesce(text.rlike(rf"\A{MONTH_PATTERN}\z"), F.lit(False))


def extract_year(year_month: Column | str) -> Column:
    """Return the year of a year-month string."""
    return F.substring_index(year_month, "-", 1).cast("int")


def extract_month(year_month: Column | str) -> Column:
    """Return the month (1-12) of a year-month string."""
    return F.substring_index(year_month, "-", -1).cast("int")


def month_index(year_month: Column | str) -> Column:
    """Return ``year * 12 + month``, a chronological sort key for year-month strings."""
    return extract_year(year_month) * 12 + extract_month(year_month)


def parse_month_index(year_month: str) -> int:
    """Parse a Python string, such as a cutoff month parameter, into its :func:`month_index`."""
    match = re.fullmatch(MONTH_PATTERN, year_month)
    if match is None:
        raise ValueError(f"{year_month!r} is not a year and a month, such as '2012-2'")
    return int(match[1]) * 12 + int(match[2])
