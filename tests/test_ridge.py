"""Tests that ridge regression meets its optimality conditions with high-cardinality features."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from foldcast.operators.ridge import RidgeModel
from tests.helpers import to_pandas

PENALTY = 2.0


def sales(spark, n_places):
    return spark.range(0, 3 * n_places, 1, 2).selectExpr(
        "2000 + id % 11 AS year",
        "if(id % 13 = 0, NULL, string(id % 4)) AS kind",
        f"if(id % 17 = 0, NULL, string(id % {n_places})) AS place",
        "string(id % 7) AS roof",
        f"sin(id) + cos(id % {n_places}) + id % 4 + year / 10 AS y",
    )


def assert_optimal(model, df, tolerance):
    """Assert that residuals sum to zero and dot(feature, residuals) = penalty * coefficient."""
    scored = to_pandas(model.predict(df, "pred").selectExpr("*", "y - pred AS error"))
    assert scored.error.sum() == pytest.approx(0, abs=tolerance)
    for (name, scale), slope in zip(
        model.features.spreads.items(), model.slopes, strict=True
    ):
        standardized = (scored[name] - scored[name].mean()) / scale
        assert standardized @ scored.error == pytest.approx(
            PENALTY * slope, abs=tolerance
        )
    effects = to_pandas(model.effects.table.selectExpr("*", "values[0] AS effect"))
    for name in model.features.categorical:
        coef = effects[effects.column_name == name].sort_values("category").effect
        np.testing.assert_allclose(
            scored.groupby(name).error.sum(), PENALTY * coef, atol=tolerance
        )


def test_single_high_cardinality_column_uses_direct_solver(spark):
    df = sales(spark, 5000)
    with patch.object(
        LinearRegression, "fit", side_effect=AssertionError("fitted iteratively")
    ):
        model = RidgeModel.fit(df, "y", ["year", "kind", "place", "roof"], PENALTY)
    assert_optimal(model, df, 1e-6)


@pytest.mark.parametrize("column", ["year", "place"])
def test_fits_single_numeric_or_categorical_feature(spark, column):
    df = sales(spark, 20)
    assert_optimal(RidgeModel.fit(df, "y", [column], PENALTY), df, 1e-6)


def test_multiple_high_cardinality_columns_use_iterative_solver(spark, monkeypatch):
    monkeypatch.setattr("foldcast.operators.ridge.MAX_DIRECT_COEFFICIENTS", 3)
    df = sales(spark, 20)
    assert_optimal(
        RidgeModel.fit(df, "y", ["year", "kind", "place"], PENALTY), df, 1e-4
    )
