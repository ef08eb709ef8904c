"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, allowing dots, spaces and leading digits."""
    return "`" + name.replace("`", "``") + "`"


def parse_sql_expressions(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Parse ``{name: SQL expression}`` into a column mapping for ``DataFrame.withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Return an array literal.

    ``F.lit(list)`` costs one JVM call and one plan node per element. This passes the array as a
    single JSON string, which the optimizer constant-folds into one literal.
    """
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark does not eliminate common subexpressions across higher-order functions, so an expensive
    array referenced inside a lambda would otherwise be recomputed for every element.
    """
    return F.get(F.transform(F.array(value), body), 0)
