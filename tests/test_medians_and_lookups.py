"""Tests for the skew-resistant operators against brute-force results."""

from __future__ import annotations

import random
import statistics

import pytest
from foldcast.core.tables import write_table
from foldcast.plans.flats.duckdb_sql import WITH_LISTINGS
from foldcast.plans.flats.queries import approx_street_medians
from tests.helpers import to_tuples, run_sql

INFINITY = float("inf")


def make_edge_case_groups():
    rng = random.Random(1)
    return {
        "normal": [rng.gauss(0, 1) for _ in range(3001)],
        "narrow": [1e9 + rng.random() * 1e-3 for _ in range(2000)],
        "narrow with outliers": [1 + rng.random() * 1e-9 for _ in range(500)]
        + [1.001, 0.999, 1e300],
        "any size": [
            rng.choice([-1, 1]) * 10.0 ** rng.randint(-300, 300) for _ in range(900)
        ],
        "tiny": [2.0**-power for power in range(60)],
        "two far halves": [-1e12] * 50 + [3.0] * 50,
        "mostly one value": [7.0] * 400 + [rng.random() * 14 for _ in range(100)],
        "infinite middle": [INFINITY] * 30 + [1.0] * 11,
        "infinite ends": [INFINITY, -INFINITY] * 10 + [0.0, -0.0, 4.0],
        "small": [1.0, 2.0, 3.0, 10.0],
    }


def assert_approx_median(estimate, values, rank_bound):
    assert min(values) <= estimate <= max(values)
    assert sum(value < estimate for value in values) <= rank_bound * len(values)
    assert sum(value > estimate for value in values) <= rank_bound * len(values)


def test_approx_street_medians_are_within_rank_bound(spark, any_dir):
    sql = f"""{WITH_LISTINGS} SELECT fold, street_id, list(price) FROM sources
              WHERE fold > 0 AND street_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""
    prices = {
        (fold, street): values
        for fold, street, values in to_tuples(run_sql(sql, any_dir))
    }
    actual = to_tuples(approx_street_medians(spark, any_dir))
    assert sorted(row[:2] for row in actual) == sorted(prices)
    for fold, street, n_prices, estimate in actual:
        assert n_prices == len(prices[fold, street])
        assert_approx_median(estimate, prices[fold, street], 0.51)
