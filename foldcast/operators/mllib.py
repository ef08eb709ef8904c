"""Public MLlib constructors whose PySpark wrappers are slow or missing."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_collections import JavaArray
from pyspark import SparkContext
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from foldcast.core.storage import join_path, create_scratch_folder, write_bytes


class TreeNodes(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node, with parents before children.

    A row is routed to node ``left``, or to ``left + 1`` if its ``feature`` exceeds ``threshold``.
    A leaf's ``left`` is its own index, and it predicts the ``mean`` label of its ``n_rows`` rows.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    mean: np.ndarray
    n_rows: np.ndarray


class _LazyEnsemble(GBTRegressionModel):
    """A GBT model that wraps trees lazily, avoiding PySpark's dozens of eager JVM calls each."""

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return [DecisionTreeRegressionModel(tree) for tree in self._java_obj.trees()]


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column from ascending ``indices`` and their ``values``.

    A JSON round trip is the only way to construct one without a UDF.
    """
    header_fields = F.lit(0).alias("type"), F.lit(size).alias("size")
    vector_struct = F.struct(
        *header_fields, indices.alias("indices"), values.alias("values")
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]


def build_count_vectorizer(terms: Sequence[str]) -> CountVectorizerModel:
    """Build a count vectorizer with ``terms`` as its vocabulary. Terms must not contain newlines.

    ``CountVectorizerModel.from_vocabulary`` makes one JVM call per term and takes seconds.
    """
    jvm = SparkContext._jvm
    vocabulary = jvm.java.util.regex.Pattern.compile("\n").split("\n".join(terms))
    return CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
    )


def truncate_ensemble(model: GBTRegressionModel, n_trees: int) -> GBTRegressionModel:
    """Return an ensemble of the first ``n_trees`` trees, without retraining."""
    return _ensemble_from_java_trees(
        model.uid, *(array[:n_trees] for array in _get_trees_and_weights(model))
    )


def concat_ensembles(
    model: GBTRegressionModel, other: GBTRegressionModel, first_weight: float
) -> GBTRegressionModel:
    """Concatenate two ensembles, assigning ``first_weight`` to the first tree of ``other``."""
    jvm = SparkContext._jvm
    n_old = model.getNumTrees
    n_new = other.getNumTrees
    java_types = (
        jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel,
        jvm.double,
    )
    trees, weights = (
        SparkContext._gateway.new_array(jtype, n_old + n_new) for jtype in java_types
    )
    for source, offset in ((model, 0), (other, n_old)):
        for array, combined in zip(_get_trees_and_weights(source), (trees, weights)):
            jvm.java.lang.System.arraycopy(array, 0, combined, offset, len(array))
    weights[n_old] = float(first_weight)
    return _ensemble_from_java_trees(model.uid, trees, weights)


def build_ensemble(
    spark: SparkSession,
    trees: Sequence[TreeNodes],
    weights: Sequence[float],
    n_features: int,
) -> GBTRegressionModel:
    """Build a GBT model from ``trees`` that can predict and be saved, without feature importances.

    The trees are written in MLlib's persistence format and loaded back, because its constructors
    would require JVM calls for every node.
    """
    model_dir = create_scratch_folder(spark, "trees")

    def build_metadata(class_name: str, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uuid.uuid4().hex,
        }
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(
            {"timestamp": 0, "sparkVersion": "4.1.0", **header, **params, **extra}
        )

    metadata = build_metadata(
        "GBTRegressionModel", numFeatures=n_features, numTrees=len(trees)
    )
    write_bytes(
        spark, join_path(model_dir, "metadata", "part-00000"), metadata.encode()
    )
    tree_ids = np.arange(len(trees), dtype=np.int32)
    tables = {
        "treesMetadata": {
            "treeID": tree_ids,
            "metadata": [build_metadata("DecisionTreeRegressionModel")] * len(trees),
            "weights": np.array(weights, float),
        },
        "data": {
            "treeID": tree_ids.repeat([len(tree.left) for tree in trees]),
            "nodeData": pa.concat_arrays([_serialize_nodes(tree) for tree in trees]),
        },
    }
    for name, columns in tables.items():
        sink = pa.BufferOutputStream()
        pq.write_table(pa.table(columns), sink)
        write_bytes(
            spark,
            join_path(model_dir, name, "part-00000.parquet"),
            sink.getvalue().to_pybytes(),
        )
    return _LazyEnsemble(
        GBTRegressionModel.read().session(spark)._jread.load(model_dir)
    )


def _serialize_nodes(tree: TreeNodes) -> pa.StructArray:
    def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
        return pa.record_batch(fields).to_struct_array()

    def to_list_array(*columns: np.ndarray) -> pa.ListArray:
        return pa.array(np.column_stack(columns).tolist())

    node_ids = np.arange(len(tree.left), dtype=np.int32)
    zeros = np.zeros(len(tree.left))
    label_sums = tree.n_rows * tree.mean
    return to_struct_array(
        id=node_ids,
        prediction=tree.mean,
        impurity=zeros,
        impurityStats=to_list_array(tree.n_rows, label_sums, label_sums * tree.mean),
        rawCount=tree.n_rows.astype(np.int64),
        gain=zeros,
        leftChild=np.where(tree.left == node_ids, -1, tree.left).astype(np.int32),
        rightChild=np.where(tree.left == node_ids, -1, tree.left + 1).astype(np.int32),
        split=to_struct_array(
            featureIndex=tree.feature.astype(np.int32),
            leftCategoriesOrThreshold=to_list_array(tree.threshold),
            numCategories=np.full_like(node_ids, -1),
        ),
    )


def _get_trees_and_weights(model: GBTRegressionModel) -> tuple[JavaArray, JavaArray]:
    return model._java_obj.trees(), model._java_obj.treeWeights()


def _ensemble_from_java_trees(
    uid: str, trees: JavaArray, weights: JavaArray
) -> GBTRegressionModel:
    constructor = SparkContext._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    return _LazyEnsemble(constructor(uid, trees, weights))
