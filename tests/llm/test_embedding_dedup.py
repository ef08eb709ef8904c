"""Embedding near-duplicate tests against all-pairs cosine similarity in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from foldcast.core.tables import create_local_table
from foldcast.llm.embedding_dedup import QuantizedVectors, find_embedding_duplicates
from tests.helpers import assert_rows
from tests.llm.corpus import find_connected_components

SCHEMA = "vec_id long, embedding array<double>, kind int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_quantized_prefilter_has_no_false_negatives_and_few_false_positives(width):
    rng = np.random.default_rng(width)
    # Heavy tails give each vector a few large components, raising the others' quantization error.
    vectors = l2_normalize(
        rng.standard_t(2, width) * 3 + rng.standard_t(2, (300, width))
    )
    similarities = vectors @ vectors.T
    threshold = np.sort(similarities, axis=None)[60_000]
    quantized = QuantizedVectors.of(vectors)
    is_candidate = np.zeros(similarities.shape, bool)
    for left, right in quantized.possible_pairs(quantized, threshold):
        is_candidate[left, right] = True
    assert quantized.codes.dtype == np.int8
    assert is_candidate[similarities >= threshold].all()
    margins = 2.2 * np.add.outer(quantized.errors, quantized.errors) + 1e-5
    assert not is_candidate[similarities < threshold - margins].any()


def test_edges_and_components_match_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr("foldcast.llm.embedding_dedup.BLOCK_VECTORS", 50)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 16))[rng.integers(12, size=500)] + rng.normal(
        0, 0.33, (500, 16)
    )
    vectors[::3] = vectors[0]
    groups = rng.choice(3, 500, p=[0.7, 0.25, 0.05])
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93
    ) & np.equal.outer(groups, groups)
    component_ids = find_connected_components(range(500), zip(*np.nonzero(adjacency)))

    df = create_local_table(
        spark, zip(range(500), vectors.tolist(), groups.tolist()), SCHEMA
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(500)
    ]
    assert 30 < sum(is_representative for *_, is_representative in expected) < 300
    assert_rows(find_embedding_duplicates(df, 0.93, group_col="kind"), expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    expected = [(i, 0, i, True) for i, *_ in rows]
    for row, expected_values in [
        ((1, [1.0, 0.0], 1), (4, 1, True)),
        ((2, [4e-200, 1e-200], 1), (4, 1, False)),
        ((3, [4e200, 1e200], 1), (4, 1, False)),
        *[((4, [4.0, 3.0], 1), (4, 1, False))] * 2,
        ((5, [1.0, 0.0, 0.0], 1), (0, 5, True)),
        ((6, [1.0, 0.0], 2), (0, 6, True)),
        ((7, [1.0, 0.0], None), (0, 7, True)),
        ((8, [1.0, 0.0], None), (0, 8, True)),
        ((None, [1.0, 0.0], 1), (0, None, True)),
    ]:
        rows.append(row)
        expected.append((row[0], *expected_values))
    df = create_local_table(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS id", "1 AS label", "2 AS kept"
    )
    # Vectors 1 and 4 have a cosine similarity of exactly 0.8.
    assert_rows(find_embedding_duplicates(df, 0.8, group_col="kind"), expected)
    assert find_embedding_duplicates(df.limit(0), 0.8).isEmpty()
