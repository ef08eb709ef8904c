"""Exact near-duplicate search over embeddings, prefiltered by int8 dot products.

Vectors are compared tile by tile. Dot products are computed on int8 codes, and each vector's
quantization error bounds their deviation from the true cosine similarity. Only pairs that may reach
the threshold are recomputed in double precision, so there are no false negatives or positives.

The cost is quadratic in the group size. Grouping, for example by the clusters of a coarse index,
keeps it manageable; tiling only distributes a large group across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.core.tables import materialize
from foldcast.llm.support.arrays import list_array_to_matrix
from foldcast.llm.support.components import (
    connected_components,
    label_components_locally,
    with_component,
)
from foldcast.llm.support.tasks import Columns, column
from foldcast.llm.support.tiles import BOTH, map_tiles, get_side_indices

# Target vectors per block. A block holds fewer if it would exceed the total element limit.
BLOCK_VECTORS = 4096
BLOCK_ELEMENTS = 2 << 20

# Chunk sizes: vectors multiplied with a block at once, and elements recomputed exactly at once.
_CHUNK_VECTORS = 256
_EXACT_CHUNK_ELEMENTS = 1 << 19

_MAX_QUANTIZED_VALUE = 127

# Covers the rounding error of the scaled products and of the bound itself, which is below 3e-7.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class QuantizedVectors:
    """Unit vectors approximated as ``scale * codes``, with the norm of each quantization error."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> QuantizedVectors:
        """Quantize to int8 with a per-vector scale."""
        scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / _MAX_QUANTIZED_VALUE
        codes = np.rint(unit_vectors / scales).astype(np.int8)
        return cls(
            codes, scales[:, 0], np.linalg.norm(unit_vectors - scales * codes, axis=1)
        )

    def possible_pairs(
        self, other: QuantizedVectors, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in chunks, all pairs whose true cosine similarity may reach ``threshold``.

        With ``x = x' + e`` and ``y = y' + f``, the Cauchy-Schwarz inequality gives
        ``x.y <= x'.y' + |e| + (1 + |e|) |f|``.
        """
        # BLAS has no int8 matmul, but floats add integers exactly up to 2 ** 24 or 2 ** 53.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
            else np.float64
        )
        other_codes = other.codes.astype(dtype).T
        other_scales = other.scales.astype(dtype)
        cutoffs = threshold - _TOLERANCE - self.errors

        for start in range(0, len(self.codes), _CHUNK_VECTORS):
            chunk = slice(start, start + _CHUNK_VECTORS)
            products = self.codes[chunk].astype(dtype) @ other_codes
            products *= other_scales
            coarse_cutoffs = (
                cutoffs[chunk] - (1 + self.errors[chunk]) * other.errors.max()
            )
            left, right = np.nonzero(
                products >= (coarse_cutoffs / self.scales[chunk])[:, None]
            )

            products = products[left, right]
            left = left + start
            upper_bounds = (
                products * self.scales[left]
                + (1 + self.errors[left]) * other.errors[right]
            )
            is_candidate = upper_bounds >= cutoffs[left]
            yield left[is_candidate], right[is_candidate]


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
) -> DataFrame:
    """Find connected components of same-group vectors with cosine similarity >= ``threshold``.

    Returns one row per input row: the id, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the lowest reachable id) and ``kept`` (whether that is the row's own id).

    A row has no links if its group is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different dimensions are not compared. A row with a null
    id has no links or component and is kept. Duplicate rows link to each other like any identical
    vectors, and different vectors with the same id share their links. Other columns are ignored,
    and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    vectors = df.select(
        column(id_col).cast("long").alias("row_id"),
        column(vector_col).alias("vector"),
        (column(group_col).cast("string") if group_col else F.lit("")).alias("label"),
    ).withColumn(
        "usable",
        F.expr(
            "(row_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
            " AND forall(vector, x -> abs(x) < double('infinity'))) IS TRUE"
        ),
    )
    valid_rows = vectors.where("usable")

    # Deduplicate first so that identical vectors are compared only once.
    distinct = valid_rows.groupBy("label", "vector").agg(
        F.min("row_id").alias("id"), F.count("*").alias("copies")
    )
    distinct = materialize(
        distinct.withColumn("width", F.size("vector")), "distinct-vectors"
    )

    block_fraction = F.greatest(
        F.lit(1 / BLOCK_VECTORS), F.col("width") / BLOCK_ELEMENTS
    )
    process_tile = partial(_find_tile_components, threshold=threshold)
    edges = map_tiles(
        distinct,
        ["label", "width"],
        block_fraction,
        process_tile,
        "id long, root long, links long",
    )
    edges = materialize(edges, "vector-links")

    components = connected_components(edges.select("id", "root"))
    link_counts = distinct.join(
        edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    assignments = with_component(link_counts, components, skewed=False).selectExpr(
        "label", "vector", "copies - 1 + coalesce(links, 0) AS n_links", "component"
    )
    # This is a shuffle join, so Spark can split partitions skewed by a heavily duplicated vector.
    valid_results = valid_rows.join(assignments, ["label", "vector"]).select(
        "row_id", "n_links", "component"
    )
    invalid_results = vectors.where("NOT usable").selectExpr("row_id", "0L", "row_id")
    return valid_results.union(invalid_results).select(
        F.col("row_id").alias(id_col),
        "n_links",
        F.col("component").alias("component_id"),
        F.expr("row_id <=> component AS kept"),
    )


def _find_tile_components(tile: pa.RecordBatch, threshold: float) -> Columns | None:
    """Return each linked vector's id, tile-local root and link count, without emitting pairs."""
    left, right = get_side_indices(tile)
    if not len(left) or not len(right):
        return None
    is_self_join = tile["side"][0].as_py() == BOTH
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()

    # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
    vectors = list_array_to_matrix(tile["vector"]).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    left_quantized, right_quantized = (
        QuantizedVectors.of(vectors[side] / norms[side, None]) for side in (left, right)
    )

    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for src, dst in left_quantized.possible_pairs(right_quantized, threshold):
        src, dst = left[src], right[dst]
        if is_self_join:
            src, dst = src[src < dst], dst[src < dst]
        is_match = (
            _compute_dot_products(vectors, src, dst) / (norms[src] * norms[dst])
            >= threshold
        )
        src, dst = src[is_match], dst[is_match]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        roots = label_components_locally(len(ids), roots[src], roots[dst])[roots]
    return ids[n_links > 0], ids[roots[n_links > 0]], n_links[n_links > 0]


def _compute_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left))
    chunk_size = max(_EXACT_CHUNK_ELEMENTS // vectors.shape[1], 1)
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", vectors[left[chunk]], vectors[right[chunk]]
        )
    return products
