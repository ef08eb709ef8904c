"""Deterministic stratified sampling of training data by id hash, with a per-class limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcast.core.execution import pin
from foldcast.llm.support.tasks import column, select_id_and_text
from foldcast.operators.lookup import MaterializedLookup

MAX_CLASSES = 2_000

# About 1,000 log-scale bins over the id hash, each 4% wider than the previous one. This lets a
# class of any size be downsampled to within about 4% of its limit.
_BIN = "floor(16 * log2(1D + shiftrightunsigned(xxhash64(id), 1)))"


def sample_per_class(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_per_class: int,
) -> DataFrame:
    """Return ``id``, ``text`` and ``label`` for at most ``max_per_class`` documents per label.

    Ids are sampled from ``labels`` only, so the corpus is scanned once and not shuffled. Rows with
    a null id or label are dropped. Rows are deduplicated by id, keeping the highest label and the
    lexicographically greatest text.
    """
    binned_labels = (
        labels.select(
            column(id_col).cast("long").alias("id"), column(label_col).alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .withColumn("bin", F.expr(_BIN))
    )
    # Take whole bins up to each class's limit, so rows only need to be counted, not ranked.
    cumulative_count = F.sum("count").over(Window.partitionBy("label").orderBy("bin"))
    bin_counts = (
        binned_labels.groupBy("label", "bin")
        .count()
        .withColumn("taken", cumulative_count)
    )
    cutoffs = (
        bin_counts.where(f"taken <= {max_per_class}")
        .groupBy("label")
        .agg(F.max("bin").alias("last"))
    )
    cutoffs = F.broadcast(pin(cutoffs, MAX_CLASSES, "classes"))
    sampled_labels = binned_labels.join(cutoffs, "label").where("bin <= last")

    texts = select_id_and_text(docs, id_col, text_col)
    sample = MaterializedLookup.of(sampled_labels.select("id", "label"), ["id"]).join(
        texts, skewed=False
    )
    return sample.dropna().groupBy("id", "label").agg(F.max("text").alias("text"))


def sample_binary_classes(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_per_class: int,
) -> DataFrame:
    """Apply :func:`sample_per_class` to labels 0 and 1, dropping all other labels."""
    int_labels = labels.select(
        column(id_col), column(label_col).try_cast("int").alias(label_col)
    )
    binary_labels = int_labels.where(column(label_col).isin(0, 1))
    return sample_per_class(
        docs, binary_labels, id_col, text_col, label_col, max_per_class
    )
