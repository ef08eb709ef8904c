"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.core.tables import materialize
from foldcast.llm.support.tasks import Batches, Columns, map_batches
from foldcast.operators.lookup import MaterializedLookup

# Up to this many edges fit in 8 MB, and one task solves them faster than one distributed iteration.
MAX_EDGES_PER_TASK = 500_000


def label_components_locally(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its component, in memory."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def connected_components(edges: DataFrame) -> MaterializedLookup:
    """Map each ``id`` to its ``component``, the smallest reachable id. Root ids are omitted.

    Args:
        edges: Two non-null id columns. Edge direction and duplicates are ignored.

    Each iteration makes a node's smallest neighbour its parent, applies one pointer-jumping step,
    and moves the other edges to the parents (Liu and Tarjan, 2019), so long chains converge in few
    iterations. Adjacency lists are never collected, so nodes may have arbitrarily high degree.
    """
    edges = materialize(_orient_edges(edges.toDF("one", "other")).distinct(), "links")
    while edges.count() > MAX_EDGES_PER_TASK:
        edges = materialize(_run_iteration(edges), "links")
        if edges.where("moved").isEmpty():
            return MaterializedLookup.of(
                edges.selectExpr("high AS id", "low AS component"), ["id"]
            )
    components_df = map_batches(
        edges.select("high", "low").coalesce(1),
        _resolve_partition_components,
        "id long, component long",
    )
    return MaterializedLookup.of(components_df, ["id"])


def with_component(
    df: DataFrame, components: MaterializedLookup, skewed: bool
) -> DataFrame:
    """Add the ``component`` of each row's ``id``. An id with no edges is its own component."""
    joined_df = components.join(df, skewed=skewed)
    return joined_df.withColumn("component", F.coalesce("component", "id"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = {"high": F.greatest("one", "other"), "low": F.least("one", "other")}
    return edges.where("one != other").withColumns(endpoints).drop("one", "other")


def _run_iteration(edges: DataFrame) -> DataFrame:
    parents = MaterializedLookup.of(
        edges.groupBy("high").agg(F.min("low").alias("parent")), ["high"]
    )
    low_parents = MaterializedLookup(
        parents.table.toDF("low", "low_parent"), ["low"], parents.size
    )
    updated_edges = low_parents.join(parents.join(edges)).selectExpr(
        "if(low = parent, high, parent) AS one",
        "coalesce(low_parent, low) AS other",
        "low != parent OR low_parent IS NOT NULL AS moved",
    )
    return (
        _orient_edges(updated_edges)
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _resolve_partition_components(batches: Batches) -> Iterator[Columns]:
    if batches := list(batches):
        endpoints = np.concatenate(
            [ids.to_numpy() for ids in pa.concat_batches(batches).columns]
        )
        ids, node_idx = np.unique(endpoints, return_inverse=True)
        component_ids = ids[label_components_locally(len(ids), *np.split(node_idx, 2))]
        yield ids[component_ids != ids], component_ids[component_ids != ids]
