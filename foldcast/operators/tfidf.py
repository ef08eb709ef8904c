"""Vocabulary fitting and sublinear, L2-normalised TF-IDF.

Fitting is a single aggregation by term. Vocabulary size is capped, so it can be sent to every
task: counting, weighting and normalising all happen within each row, and n-grams are never shuffled
per document. Configs with a ``batch_analyzer`` run on Arrow batches, all others in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

from foldcast.core.execution import collect_bounded, run_concurrently
from foldcast.core.storage import write_result
from foldcast.core.tables import create_local_table, materialize, write_table
from foldcast.functions import term_batches
from foldcast.functions.expressions import array_literal, let
from foldcast.operators.mllib import build_count_vectorizer

DOCUMENT = "document"

_VOCABULARY_SCHEMA = (
    "term string, term_index int, total bigint, doc_count bigint, idf double"
)
_FEATURES_SCHEMA = "feature_index int, block string, term string, total bigint, doc_count bigint, idf double"


class BatchAnalyzer(NamedTuple):
    """Two-step tokenizer: Spark computes ``column``, then tasks ``split`` it in Arrow batches."""

    column: Callable[[str], Column]
    split: term_batches.Splitter


@dataclass(frozen=True)
class VocabularyConfig:
    """Tokenization and term selection settings for one feature block.

    Attributes:
        block: The name of the feature block.
        analyzer: Tokenizes a document into an array of terms, including duplicates.
        max_terms: Maximum vocabulary size. The most frequent terms are kept, with ties broken
            in ascending code point order.
        min_docs: Minimum number of documents a term must occur in.
        max_docs_pct: Maximum percentage of documents a term may occur in.
        batch_analyzer: An optional, faster analyzer that produces exactly the same terms as
            ``analyzer``. Requires Python on the executors.
    """

    block: str
    analyzer: Callable[[str], Column]
    max_terms: int
    min_docs: int
    max_docs_pct: int
    batch_analyzer: BatchAnalyzer | None = None

    @property
    def in_batches(self) -> BatchAnalyzer:
        """The batch analyzer, falling back to a wrapper around ``analyzer``."""
        return self.batch_analyzer or BatchAnalyzer(
            self.analyzer, term_batches.listed_terms
        )


class VocabularyTerm(NamedTuple):
    """A vocabulary term with its total count, document frequency and IDF."""

    term: str
    total: int
    doc_count: int
    idf: float


def count_terms(documents: DataFrame, terms: Column) -> DataFrame:
    """Return each ``term`` with its ``total`` occurrences and its ``doc_count``."""
    return aggregate_term_counts(explode_term_occurrences(documents, terms))


def explode_term_occurrences(
    documents: DataFrame, terms: Column, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``term`` occurrence, plus a ``per_document`` row per term and document."""
    # Inline the array pair: as a column, Spark would infer a filter on it that tokenizes again.
    explode_expr = (
        "posexplode(array(terms, array_distinct(terms))) AS (per_document, terms)"
    )
    return (
        documents.select(*keep_cols, terms.alias("terms"))
        .selectExpr(*keep_cols, explode_expr)
        .selectExpr(*keep_cols, "per_document", "explode(terms) AS term")
    )


def aggregate_term_counts(occurrences: DataFrame) -> DataFrame:
    """Aggregate :func:`explode_term_occurrences` rows into ``total`` and ``doc_count`` per term."""
    return occurrences.groupBy("term").agg(
        F.expr("count_if(per_document = 0) AS total"),
        F.expr("count_if(per_document = 1) AS doc_count"),
    )


def count_terms_by_batch(
    documents: DataFrame, config: VocabularyConfig, in_subset: Column
) -> DataFrame:
    """Return ``total`` and ``doc_count`` per batch of documents, ``term`` and ``in_part``."""
    column, split = config.in_batches

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for flag in batch["in_part"].unique().to_pylist():
                mask = batch["in_part"].to_numpy(zero_copy_only=False) == flag
                for (values,) in term_batches.slices(batch["values"].filter(mask)):
                    counts = term_batches.term_counts(*split(values))
                    yield pa.record_batch(
                        {**counts, "in_part": np.full(len(counts["term"]), flag)}
                    )

    flagged = documents.select(column(DOCUMENT), in_subset.eqNullSafe(True)).toDF(
        "values", "in_part"
    )
    return flagged.mapInArrow(
        count_partition, "term string, total bigint, doc_count bigint, in_part boolean"
    )


def _conditional_count_exprs(condition: str) -> list[Column]:
    return [
        F.expr(f"sum(if({condition}, {name}, 0)) AS {name}")
        for name in ("total", "doc_count")
    ]


def inverse_document_frequency(n_documents: int) -> Column:
    """Return the smoothed IDF of ``doc_count``, which is 1 for a term in every document."""
    return F.log((1 + n_documents) / (1 + F.col("doc_count"))) + 1


def select_top_terms(
    counts: DataFrame, n_documents: int, config: VocabularyConfig
) -> DataFrame:
    """Return the most frequent terms within the document frequency bounds."""
    max_docs = n_documents * config.max_docs_pct // 100
    eligible = counts.where(F.col("doc_count").between(config.min_docs, max_docs))
    return eligible.orderBy(F.desc("total"), "term").limit(config.max_terms)


@dataclass(frozen=True)
class Vocabulary:
    """The fitted vocabulary of one feature block. Terms are indexed in code point order."""

    rules: VocabularyConfig
    terms: Sequence[VocabularyTerm]

    @classmethod
    def fit(cls, documents: DataFrame, config: VocabularyConfig) -> Vocabulary:
        """Fit on the ``document`` column. Empty and duplicate documents are counted too."""
        if config.batch_analyzer is None:
            counts = count_terms(documents, config.analyzer(DOCUMENT))
        else:
            by_term = count_terms_by_batch(documents, config, F.lit(True)).groupBy(
                "term"
            )
            counts = by_term.agg(*_conditional_count_exprs("true"))
        return cls.from_counts(counts, documents.count(), config)

    @classmethod
    def fit_part_and_whole(
        cls, documents: DataFrame, config: VocabularyConfig, in_subset: Column
    ) -> list[Vocabulary]:
        """Fit on the ``in_subset`` documents and on the full corpus, counting terms only once."""
        flagged = documents.withColumn("in_part", in_subset)
        scopes = {"part": "in_part", "whole": "true"}
        agg_exprs = (
            F.struct(*_conditional_count_exprs(condition)).alias(scope)
            for scope, condition in scopes.items()
        )
        counts = (
            count_terms_by_batch(documents, config, in_subset)
            .groupBy("term")
            .agg(*agg_exprs)
        )
        counts = materialize(
            counts.where(f"whole.doc_count >= {config.min_docs}"), "term-counts"
        )
        sizes = flagged.selectExpr(
            *(f"count_if({condition})" for condition in scopes.values())
        ).first()
        fit_tasks = [
            partial(cls.from_counts, counts.select("term", f"{scope}.*"), size, config)
            for scope, size in zip(scopes, sizes)
        ]
        return run_concurrently(documents.sparkSession, fit_tasks)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, n_documents: int, config: VocabularyConfig
    ) -> Vocabulary:
        """Build a vocabulary from precomputed term counts, without scanning the documents."""
        top_terms = select_top_terms(counts, n_documents, config).withColumn(
            "idf", inverse_document_frequency(n_documents)
        )
        rows = collect_bounded(
            top_terms.select(*VocabularyTerm._fields), config.max_terms, "terms"
        )
        return cls(config, sorted(VocabularyTerm(*row) for row in rows))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``term``, ``term_index``, ``total``, ``doc_count`` and ``idf``."""
        records = (
            (term, index, *stats) for index, (term, *stats) in enumerate(self.terms)
        )
        return create_local_table(spark, records, _VOCABULARY_SCHEMA)

    def weigh(self, documents: DataFrame, output_col: str) -> DataFrame:
        """Add a struct of the vocabulary terms' ``indices``, ``counts`` and TF-IDF ``weights``."""
        if not self.terms:
            schema = "struct<indices: array<int>, counts: array<double>, weights: array<double>>"
            return documents.withColumn(
                output_col, F.expr("(array(), array(), array())").cast(schema)
            )
        count_vectorizer = build_count_vectorizer([term.term for term in self.terms])
        count_vectorizer.setInputCol("_terms").setOutputCol("_counts")
        counted = count_vectorizer.transform(
            documents.withColumn("_terms", self.rules.analyzer(DOCUMENT))
        )
        tfidf_struct = let(F.unwrap_udt("_counts"), self._weights)
        return counted.withColumn(output_col, tfidf_struct).drop("_terms", "_counts")

    def term_weights(self, documents: DataFrame, key_col: str) -> DataFrame:
        """Return ``term``, ``tf`` and ``weight`` for each vocabulary term in each document."""
        entries = self.weigh(documents, "v").selectExpr(
            key_col,
            "inline(arrays_zip(v.indices, v.counts, v.weights)) AS (term_index, tf, weight)",
        )
        term = array_literal((term.term for term in self.terms), "string")[
            F.col("term_index")
        ]
        return entries.select(
            key_col, term.alias("term"), F.col("tf").cast("int"), "weight"
        )

    def _weights(self, counts: Column) -> Column:
        idf = array_literal((term.idf for term in self.terms), "double")
        indices = counts["indices"]
        values = counts["values"]
        raw_weights = F.zip_with(
            indices, values, lambda index, tf: (1 + F.log(tf)) * idf[index]
        )
        weights = let(raw_weights, _l2_normalize)
        return F.struct(
            indices.alias("indices"), values.alias("counts"), weights.alias("weights")
        )


def _l2_normalize(values: Column) -> Column:
    sum_of_squares = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)
    return let(
        F.sqrt(sum_of_squares), lambda norm: F.transform(values, lambda x: x / norm)
    )


def _with_tfidf_entries(
    documents: DataFrame,
    output_col: str,
    vocabularies: Sequence[Vocabulary],
    build_result: Callable[[dict[str, np.ndarray], int], pa.Array],
    result_type: DataType,
) -> DataFrame:
    """Add ``output_col`` by applying ``build_result`` to the weights from all ``vocabularies``."""
    blocks = [
        (
            vocabulary.rules.in_batches.split,
            pa.array([term.term for term in vocabulary.terms], pa.large_string()),
            np.array([term.idf for term in vocabulary.terms]),
        )
        for vocabulary in vocabularies
    ]

    @F.arrow_udf(result_type)
    def tfidf(*columns: pa.Array) -> pa.Array:
        chunks = term_batches.slices(*columns)
        return pa.concat_arrays(
            [
                build_result(term_batches.tfidf_entries(blocks, chunk), len(chunk[0]))
                for chunk in chunks
            ]
        )

    # Spark cannot plan a UDF whose argument contains nested lambdas, so a generator separates them.
    inputs = {
        f"_in_{i}": v.rules.in_batches.column(DOCUMENT)
        for i, v in enumerate(vocabularies)
    }
    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    analysed = documents.select("*", F.inline(F.array(input_struct)))
    # Mark the UDF nondeterministic so Spark does not re-evaluate it in every pushed-down filter.
    return analysed.withColumn(output_col, tfidf.asNondeterministic()(*inputs)).drop(
        *inputs
    )


def _with_tfidf_arrays(
    documents: DataFrame,
    output_col: str,
    vocabularies: Sequence[Vocabulary],
    fields: str,
) -> DataFrame:
    schema = StructType.fromDDL(fields)
    as_lists = partial(term_batches.as_lists, fields=to_arrow_schema(schema))
    return _with_tfidf_entries(documents, output_col, vocabularies, as_lists, schema)


@dataclass(frozen=True)
class Vectorizer:
    """Concatenates TF-IDF feature blocks. Each block has L2 norm 1, or 0 if no term matches."""

    vocabularies: Sequence[Vocabulary]

    @classmethod
    def fit(
        cls, documents: DataFrame, configs: Iterable[VocabularyConfig]
    ) -> Vectorizer:
        """Fit one vocabulary per feature block."""
        fit_tasks = [partial(Vocabulary.fit, documents, config) for config in configs]
        return cls(run_concurrently(documents.sparkSession, fit_tasks))

    @classmethod
    def fit_part_and_whole(
        cls,
        documents: DataFrame,
        configs: Iterable[VocabularyConfig],
        in_subset: Column,
    ) -> list[Vectorizer]:
        """Fit on the ``in_subset`` documents and the full corpus, counting terms once per block."""
        fit_tasks = [
            partial(Vocabulary.fit_part_and_whole, documents, config, in_subset)
            for config in configs
        ]
        return [
            cls(list(vocabularies))
            for vocabularies in zip(
                *run_concurrently(documents.sparkSession, fit_tasks)
            )
        ]

    @property
    def features(self) -> list[tuple[str, VocabularyTerm]]:
        """The block name and term of every feature, ordered by feature index."""
        return [(v.rules.block, term) for v in self.vocabularies for term in v.terms]

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add each document's sparse vector, as the arrays ``indices`` and ``weights``."""
        if any(vocabulary.rules.batch_analyzer for vocabulary in self.vocabularies):
            fields = "indices array<int>, weights array<double>"
            vectors = _with_tfidf_arrays(
                documents, "_vector", self.vocabularies, fields
            )
            return vectors.select("*", "_vector.*").drop("_vector")
        block_cols, index_exprs, offset = [], [], 0
        for position, vocabulary in enumerate(self.vocabularies):
            block_col = f"_block_{position}"
            documents = vocabulary.weigh(documents, block_col)
            block_cols.append(block_col)
            index_exprs.append(f"transform({block_col}.indices, i -> i + {offset})")
            offset += len(vocabulary.terms)
        weight_exprs = (f"{block_col}.weights" for block_col in block_cols)
        return documents.selectExpr(
            "*",
            f"concat({', '.join(index_exprs)}) AS indices",
            f"concat({', '.join(weight_exprs)}) AS weights",
        ).drop(*block_cols)

    def dot(
        self, documents: DataFrame, coefficients: Sequence[float], output_col: str
    ) -> DataFrame:
        """Add ``output_col``, the dot product of each document's vector and ``coefficients``."""
        dot_products = partial(
            term_batches.dot_products, vector=np.array(coefficients, float)
        )
        return _with_tfidf_entries(
            documents, output_col, self.vocabularies, dot_products, DoubleType()
        )

    def write_vectors(
        self, documents: DataFrame, keep_cols: Sequence[str], path: str
    ) -> DataFrame:
        """Write ``keep_cols`` and an MLlib ``features`` vector per document, and return the table.

        The vector is written in MLlib's underlying struct format, so no UDF is needed to build it.
        """
        n_features = len(self.features)
        vector_expr = f"struct(0Y AS type, {n_features} AS size, indices, weights AS values) AS features"
        vectors = self.transform(documents).selectExpr(*keep_cols, vector_expr)
        # Weights rarely repeat, so dictionary encoding only adds overhead.
        write_result(vectors, path, **{"parquet.enable.dictionary": False})
        features_field = StructField(
            "features", VectorUDT(), metadata={"ml_attr": {"num_attrs": n_features}}
        )
        schema = StructType([*vectors.schema.fields[:-1], features_field])
        return documents.sparkSession.read.schema(schema).parquet(path)

    def entries(self, vectors: DataFrame, key_col: str) -> DataFrame:
        """Explode stored vectors into rows of ``feature_index``, ``block`` and ``weight``."""
        block, end = F.lit(None), len(self.features)
        for vocabulary in reversed(self.vocabularies):
            block = F.when(
                F.col("feature_index") < end, vocabulary.rules.block
            ).otherwise(block)
            end -= len(vocabulary.terms)
        vector = F.unwrap_udt("features")
        pairs = F.inline(F.arrays_zip(vector["indices"], vector["values"]))
        return vectors.select(key_col, pairs.alias("feature_index", "weight")).select(
            key_col, "feature_index", block.alias("block"), "weight"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all vocabularies with their IDF values, overwriting any previous save."""
        records = (
            (index, block, *term) for index, (block, term) in enumerate(self.features)
        )
        write_table(
            create_local_table(spark, records, _FEATURES_SCHEMA).coalesce(1), path
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, configs: Sequence[VocabularyConfig]
    ) -> Vectorizer:
        """Load a saved vectorizer that was fitted with ``configs``."""
        stored = (
            spark.read.schema(_FEATURES_SCHEMA)
            .parquet(path)
            .select("block", *VocabularyTerm._fields)
        )
        terms_by_block = {config.block: [] for config in configs}
        for block, *term in collect_bounded(
            stored, sum(c.max_terms for c in configs), "terms"
        ):
            terms_by_block[block].append(VocabularyTerm(*term))
        return cls(
            [
                Vocabulary(config, sorted(terms_by_block[config.block]))
                for config in configs
            ]
        )
