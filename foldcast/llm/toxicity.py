"""A toxicity classifier trained to be invariant to the identity groups a text mentions.

Abusive text often names its targets, so a naive classifier learns that identity terms are toxic and
flags neutral mentions. To reduce this bias, each labelled sentence containing an identity term is
paired with variants that substitute other terms from the same category, and any score difference
within a pair is penalised (counterfactual logit pairing; Garg et al., 2019).

The model is a logistic regression on a text's distinct words, word prefixes and bigrams. It only
uses features that are significantly more frequent in toxic texts, so long non-toxic texts
accumulate little signal and an insult is not diluted by the surrounding text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.core.execution import get_training_partition_count
from foldcast.core.tables import materialize
from foldcast.llm.counterfactuals import IDENTITY_GROUPS, IdentitySwapper
from foldcast.llm.support.arrays import RaggedArray, RollingHash, mix64, mark_run_starts
from foldcast.llm.support.sampling import sample_binary_classes
from foldcast.llm.support.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    map_slices,
    map_values,
    slices,
    sanitize_text_column,
)
from foldcast.llm.support.words import TokenizedTexts
from foldcast.operators.mllib import sparse_vector

# Word prefix lengths in bytes. Prefixes are a language-agnostic approximation of stemming.
STEM_BYTES = (4, 5, 6, 7)

# Feature selection thresholds: the minimum ratio of toxic to non-toxic document frequency, and the
# minimum G-test statistic (p = 0.001).
MIN_LIFT = 3
MIN_EVIDENCE = 10.8

# Leading hash bits used by the prefilter that rejects most hashes before the binary search.
_FILTER_BITS = 20

# Value of the indicator feature for counterfactual rows. Large so regularisation barely affects it.
_PAIR_INDICATOR_VALUE = 100.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity classifier.

    Attributes:
        sample_per_class: Maximum number of training documents per label.
        max_features: Maximum number of features to select.
        penalty: L2 regularisation strength, in units of one document's loss.
        pairing: Weight of the counterfactual penalty per sentence pair. Set to 0 to disable.
        identity_groups: Lists of interchangeable identity terms, each starting with a neutral term.
    """

    sample_per_class: int = 10_000
    max_features: int = 16_384
    penalty: float = 1.0
    pairing: float = 1.0
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS


@dataclass(frozen=True)
class _TextFeatures:
    """A batch's feature hashes: word and prefixes per vocabulary entry, and bigrams per text."""

    words: TokenizedTexts
    of_word: RaggedArray
    pairs: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> _TextFeatures:
        words = TokenizedTexts.normalized(texts)
        vocab_bytes = RaggedArray.from_bytes(words.vocabulary)
        codes = words.codes
        starts = vocab_bytes.bounds[:-1, None]
        ends = vocab_bytes.bounds[1:, None]
        hasher = RollingHash(vocab_bytes.values)
        word_hashes = hasher.of(starts, ends)
        prefix_hashes = ~hasher.of(starts, np.minimum(starts + STEM_BYTES, ends))
        is_valid = np.hstack([ends > starts, starts + STEM_BYTES <= ends])
        hashes = np.hstack([word_hashes, prefix_hashes])
        word_features = RaggedArray(
            hashes.ravel(), np.arange(len(hashes) + 1) * hashes.shape[1]
        )

        unigrams = word_hashes[codes.values, 0]
        bigrams = RaggedArray(
            mix64(mix64(np.roll(unigrams, 1)) + unigrams), codes.bounds
        )
        return cls(
            words,
            word_features.where(is_valid.ravel()),
            bigrams.where(~mark_run_starts(codes.owners())),
        )

    def document_counts(self, is_toxic: np.ndarray) -> Columns:
        """Return each feature with its toxic and non-toxic document frequencies."""
        row_indices, hashes = self._occurrences(self.of_word, self.pairs)
        features, feature_indices = np.unique(hashes, return_inverse=True)
        doc_features, _ = _count_values_per_row(
            row_indices, feature_indices, len(self.pairs), len(features)
        )
        toxic_counts = np.bincount(
            doc_features.values[is_toxic[doc_features.owners()]],
            minlength=len(features),
        )
        return (
            features.view(np.int64),
            toxic_counts,
            np.bincount(doc_features.values) - toxic_counts,
        )

    def vectors(
        self, features: np.ndarray, scales: np.ndarray
    ) -> tuple[RaggedArray, RaggedArray]:
        """Return each text's sparse vector over the sorted ``features``, as indices and values.

        Each value is the feature's scale times its sublinear term frequency, ``log2(1 + count)``.
        """
        word_features = _lookup_feature_indices(self.of_word, features)
        bigrams = _lookup_feature_indices(self.pairs, features)
        occurrences = self._occurrences(word_features, bigrams)
        indices, counts = _count_values_per_row(
            *occurrences, len(self.pairs), len(features)
        )
        return indices, RaggedArray(
            np.log2(1 + counts) * scales[indices.values], indices.bounds
        )

    def _occurrences(
        self, word_features: RaggedArray, bigrams: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel row index and feature arrays for all bigrams and distinct words per text."""
        codes = self.words.codes
        codes = codes.where(word_features.lengths[codes.values] > 0).distinct(
            len(word_features)
        )
        token_features = word_features.take(codes.values)
        row_indices = np.concatenate(
            [np.repeat(codes.owners(), token_features.lengths), bigrams.owners()]
        )
        return row_indices, np.concatenate([token_features.values, bigrams.values])


def _lookup_feature_indices(hashes: RaggedArray, features: np.ndarray) -> RaggedArray:
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[features >> (64 - _FILTER_BITS)] = True
    hashes = hashes.where(prefilter[hashes.values >> (64 - _FILTER_BITS)])
    indices = np.minimum(np.searchsorted(features, hashes.values), len(features) - 1)
    return RaggedArray(indices, hashes.bounds).where(features[indices] == hashes.values)


def _count_values_per_row(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int, cardinality: int
) -> tuple[RaggedArray, np.ndarray]:
    """Group (row index, value) pairs into sorted distinct values per row, with their counts."""
    keys, counts = np.unique(row_indices * cardinality + values, return_counts=True)
    row_indices, values = np.divmod(keys, max(cardinality, 1))
    return (
        RaggedArray(values, np.searchsorted(row_indices, np.arange(n_rows + 1))),
        counts,
    )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted logistic regression: sorted feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityClassifier:
        """Fit on the full texts of a bounded sample, with label 1 for toxic and 0 for non-toxic.

        Other label values, null labels and labels with no matching document are ignored.
        """
        sample = sample_binary_classes(
            docs, labels, id_col, text_col, label_col, config.sample_per_class
        )
        sample = materialize(sample, "toxicity-sample")
        n_toxic, n_nontoxic = sample.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()

        features, scales = _select_features(
            sample, n_toxic, n_nontoxic, config.max_features
        )
        if not len(features):
            return cls(features, scales, math.log((n_toxic + 1) / (n_nontoxic + 1)))

        train_df = _vectorize_sample(sample, features, scales)
        if config.pairing:
            train_df = train_df.union(
                _build_logit_pairing_rows(sample, features, scales, config)
            )
        coefficients, intercept = _fit_logistic(
            train_df, len(features) + 1, config.penalty
        )
        weights = coefficients[:-1] * scales
        return cls(features[weights != 0], weights[weights != 0], intercept)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        _, contributions = _TextFeatures.of(texts).vectors(self.features, self.weights)
        weighted_sums = np.bincount(
            contributions.owners(), contributions.values, len(texts)
        )
        return np.exp(-np.logaddexp(0, -self.intercept - weighted_sums))

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return a column with the toxicity probability of each full text. Requires no shuffle.

        Null and empty texts get the intercept-only score. Identical texts get identical scores,
        regardless of other columns. If training selected no features, every score is the smoothed
        fraction of toxic documents, which is 0.5 if there were no labels.
        """
        return map_values(
            spark,
            lambda texts: pa.array(self.probabilities(texts)),
            "double",
            sanitize_text_column(text_col),
        )


def _select_features(
    sample: DataFrame, n_toxic: int, n_nontoxic: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by G-test statistic, each with its log lift.

    The regression scales each feature by its log lift (Wang and Manning, 2012), so features that
    rarely occur in non-toxic texts are regularised the least.
    """

    def count_documents(batch: pa.RecordBatch) -> Columns:
        return _TextFeatures.of(batch["text"]).document_counts(
            batch["label"].to_numpy() == 1
        )

    def log_likelihood(successes: Column, trials: int) -> Column:
        counts = (successes, trials - successes)
        return sum(
            F.when(n > 0, n * F.log(n / max(trials, 1))).otherwise(0) for n in counts
        )

    toxic_count = F.sum("toxic")
    nontoxic_count = F.sum("other")
    n_total = n_toxic + n_nontoxic
    per_class_ll = log_likelihood(toxic_count, n_toxic) + log_likelihood(
        nontoxic_count, n_nontoxic
    )
    g_statistic = 2 * (
        per_class_ll - log_likelihood(toxic_count + nontoxic_count, n_total)
    )
    lift = toxic_count / max(n_toxic, 1) / ((nontoxic_count + 1) / (n_nontoxic + 1))
    top_features = (
        map_slices(sample, count_documents, "feature long, toxic long, other long")
        .groupBy("feature")
        .agg(g_statistic.alias("evidence"), lift.alias("lift"))
        .where(f"lift >= {MIN_LIFT} AND evidence >= {MIN_EVIDENCE}")
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    features = top_features["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return features[order], np.log(top_features["lift"].to_numpy()[order])


def _vectorize_sample(
    sample: DataFrame, features: np.ndarray, scales: np.ndarray
) -> DataFrame:
    def vectorize(batch: pa.RecordBatch) -> Columns:
        indices, values = _TextFeatures.of(batch["text"]).vectors(features, scales)
        return (
            indices.to_lists(),
            values.to_lists(),
            batch["label"],
            np.ones(batch.num_rows),
        )

    schema = "indices array<int>, values array<double>, label int, weight double"
    return map_slices(sample, vectorize, schema)


def _build_logit_pairing_rows(
    sample: DataFrame, features: np.ndarray, scales: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Express the counterfactual penalty as extra training rows for the logistic regression.

    Let ``z`` be the logit difference between a sentence and its variant. Emitting their difference
    vector with both signs and both labels gives the loss ``4 log(2 cosh(z / 2))``, a smooth form of
    ``|z|``. An extra indicator feature marks these rows and learns to cancel the intercept on them.
    """
    swapper = IdentitySwapper(config.identity_groups)
    compute_differences = partial(
        _iter_feature_differences, swapper=swapper, features=features, scales=scales
    )
    differences = map_batches(
        sample, compute_differences, "indices array<int>, values array<double>"
    )
    return differences.selectExpr(
        "*", "stack(4, 1, 0, 1, 1, -1, 0, -1, 1) AS (sign, label)"
    ).selectExpr(
        f"array_append(indices, {len(features)}) AS indices",
        f"array_append(transform(values, value -> value * sign), {_PAIR_INDICATOR_VALUE}D) AS values",
        "label",
        f"{config.pairing / 4}D AS weight",
    )


def _iter_feature_differences(
    batches: Batches, swapper: IdentitySwapper, features: np.ndarray, scales: np.ndarray
) -> Iterator[Columns]:
    for sentences in _iter_sentence_pairs(batches, swapper):
        indices, values = _TextFeatures.of(pa.array(sentences)).vectors(
            features, scales
        )
        pair_indices, is_variant = np.divmod(indices.owners(), 2)
        keys, key_indices = np.unique(
            pair_indices * len(features) + indices.values, return_inverse=True
        )
        deltas = np.bincount(
            key_indices, np.where(is_variant, -values.values, values.values)
        )
        pair_indices, feature_indices = np.divmod(keys[deltas != 0], len(features))
        bounds = np.append(
            np.flatnonzero(mark_run_starts(pair_indices)), len(pair_indices)
        )
        yield RaggedArray(feature_indices, bounds).to_lists(), RaggedArray(
            deltas[deltas != 0], bounds
        ).to_lists()


def _iter_sentence_pairs(
    batches: Batches, swapper: IdentitySwapper
) -> Iterator[list[str]]:
    """Yield size-bounded lists in which each sentence is followed by a counterfactual variant."""
    identity_terms = pa.array(swapper.substitutes, pa.string())
    sentences = []
    buffered_size = 0
    for batch in slices(batches):
        words = TokenizedTexts.normalized(batch["text"])
        is_identity_term = pc.is_in(words.vocabulary, identity_terms).to_numpy(
            zero_copy_only=False
        )
        matching_texts = batch["text"].filter(
            words.codes.totals(is_identity_term[words.codes.values]) > 0
        )
        for text in matching_texts.to_pylist():
            for pair in swapper.pairs(text):
                sentences += pair
                if (buffered_size := buffered_size + 2 * len(pair[0])) >= SLICE_BYTES:
                    yield sentences
                    sentences, buffered_size = [], 0
    if sentences:
        yield sentences


def _fit_logistic(
    train_df: DataFrame, n_features: int, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit with MLlib, aggregating duplicate rows first since most texts have few or no features."""
    weighted_df = train_df.groupBy("indices", "values", "label").agg(
        F.sum("weight").alias("weight")
    )
    weighted_df = materialize(weighted_df, "toxicity-rows")
    n_rows, total_weight = weighted_df.selectExpr("count(*)", "sum(weight)").first()

    feature_vector = sparse_vector(n_features, F.col("indices"), F.col("values"))
    features_df = weighted_df.coalesce(get_training_partition_count(n_rows)).withColumn(
        "features", feature_vector
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / total_weight,
        standardization=False,
        maxIter=100,
        tol=1e-5,
    ).fit(features_df)
    return model.coefficients.toArray(), model.intercept
