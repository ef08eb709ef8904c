"""Example-based tests for missing-value imputation, outliers and data profiling."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldcast.core.tables import create_local_table
from foldcast.operators.profiling import density_grid, histogram
from foldcast.plans.houses import features, queries
from foldcast.sources.inputs import read_table
from tests.helpers import assert_rows


@pytest.mark.parametrize(
    "values", [[i / 10 for i in range(101)], [0.1 * i for i in range(71)], [3.0] * 4]
)
def test_histogram_matches_numpy_on_bin_edges(spark, values):
    df = create_local_table(spark, zip([*values, None]), "v double")
    counts, edges = np.histogram(values, bins=100)
    expected = zip(range(100), edges.tolist(), edges[1:].tolist(), counts.tolist())
    assert_rows(histogram(df, F.col("v"), 100), list(expected))


def test_density_grid_handles_constant_axis(spark):
    points = [(0.0, 5.0), (2.0, 5.0), (4.0, 5.0), (9.0, None)]
    df = create_local_table(spark, points, "a double, b double")
    assert_rows(density_grid(df, "a", "b", 2), [(0, 0, 1), (1, 0, 2)])
