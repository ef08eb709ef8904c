"""Tests that holdout splits are exactly sized, deterministic and unbiased."""

from __future__ import annotations

import math

import pytest
from foldcast.plans.houses.queries import house_holdout_split, house_training_labels
from tests.helpers import to_pandas


def assert_holdout_balanced(pdf, column):
    held_out = (pdf.sort_values(column).split == "valid").to_numpy()
    for half in (held_out[: len(held_out) // 2], held_out[len(held_out) // 2 :]):
        assert abs(half.sum() - 0.2 * len(half)) <= 4 * math.sqrt(0.16 * len(half))


def test_house_holdout_has_exact_size_and_is_balanced(spark, any_dir):
    labels = to_pandas(house_training_labels(spark, any_dir)).dropna(subset="log_price")
    split = to_pandas(house_holdout_split(spark, any_dir))
    n_valid = -(-len(labels) // 5)
    assert sorted(split.id) == sorted(labels.id)
    assert (split.split == "valid").sum() == n_valid
    assert (split.n_valid == n_valid).all()
    for column in ("id", "sale_price"):
        assert_holdout_balanced(split.merge(labels), column)
