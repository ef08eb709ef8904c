"""Tests that every query with reference SQL returns the same result as DuckDB."""

from __future__ import annotations

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from foldcast.plans.catalog import discover_queries
from tests.helpers import assert_matches_sql, executed_plans


def find_reference_sql(query):
    """Return the SQL constant named after the query, if its package defines one."""
    module = query.__module__.replace(".queries", ".duckdb_sql")
    return find_spec(module) and getattr(
        import_module(module), query.__name__.upper(), None
    )


CASES = {
    name: (query, sql)
    for name, query in discover_queries().items()
    if (sql := find_reference_sql(query))
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, any_dir, name):
    query, sql = CASES[name]
    with executed_plans(spark) as plans:
        assert_matches_sql(query(spark, any_dir), sql, any_dir)
    assert plans
    assert not re.search(
        r"\(\d+\) \w*(Cartesian|NestedLoop|Python|Pandas|Arrow)", "".join(plans)
    )
