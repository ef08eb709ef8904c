"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over vocabulary-independent text statistics. High-quality text
clusters tightly while low-quality text is spread widely around it, so separating the classes needs
a quadratic decision boundary rather than a linear one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from foldcast.llm.support.arrays import RaggedArray, lengths_to_bounds, mark_run_starts
from foldcast.llm.support.sampling import sample_binary_classes
from foldcast.llm.support.tasks import (
    Columns,
    map_slices,
    map_values,
    sanitize_text_column,
)
from foldcast.llm.support.words import TokenizedTexts

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "distinct_words",
    "repeated_pairs",
    "doubled_words",
    "short_words",
    "wordless_words",
    "capital_words",
    "symbol_words",
    "sentence_ends",
)

# Smoothing pseudocount added to the word count, so very short texts do not give extreme ratios.
_PRIOR_WORDS = 8

# Standard prose punctuation. Any other non-alphanumeric character counts as a symbol.
_PUNCTUATION = ".,;:'\"()-‘’“”„«»–—"


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of :data:`STATISTICS` for each text.

    Sizes are log-transformed and ratios are arcsine-square-root-transformed to stabilise their
    variance.
    """
    words = TokenizedTexts.split(texts)
    codes = words.codes
    vocab_size = len(words.vocabulary)
    n_words = codes.lengths

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return codes.totals(vocab_values[codes.values])

    def to_arcsine_ratio(counts: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(counts / (n_words + _PRIOR_WORDS)))

    vocab_chars = _split_characters(words.vocabulary)
    chars = vocab_chars.values
    word_lengths = vocab_chars.lengths
    n_letters = vocab_chars.totals(np.strings.isalpha(chars))
    n_uppercase = vocab_chars.totals(np.strings.isupper(chars))
    n_periods = vocab_chars.totals(chars == ".")
    n_symbols = vocab_chars.totals(
        ~np.strings.isalnum(chars) & ~np.isin(chars, list(_PUNCTUATION))
    )
    # Exempt words with digits: numbers, addresses and codes also occur in high-quality text.
    has_no_digits = vocab_chars.totals(np.strings.isdigit(chars)) == 0

    prev_codes = np.roll(codes.values, 1).astype(np.int64)
    prev_codes[mark_run_starts(codes.owners())] = vocab_size
    bigrams = RaggedArray(prev_codes * vocab_size + codes.values, codes.bounds)
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1

    return np.column_stack(
        [
            np.log1p(n_words),
            np.log(
                (sum_per_text(word_lengths) + 5 * _PRIOR_WORDS)
                / (n_words + _PRIOR_WORDS)
            ),
            np.log1p(n_words / n_lines),
            to_arcsine_ratio(codes.distinct(vocab_size).lengths),
            to_arcsine_ratio(n_words - bigrams.distinct((vocab_size + 1) ** 2).lengths),
            to_arcsine_ratio(codes.totals(prev_codes == codes.values)),
            to_arcsine_ratio(sum_per_text((n_letters > 0) & (n_letters <= 3))),
            to_arcsine_ratio(sum_per_text((n_letters == 0) & has_no_digits)),
            to_arcsine_ratio(
                sum_per_text((n_letters > 1) & (n_uppercase == n_letters))
            ),
            to_arcsine_ratio(sum_per_text((n_symbols > 0) & has_no_digits)),
            to_arcsine_ratio(sum_per_text(n_periods > 0)),
        ]
    )


def _split_characters(words: pa.Array) -> RaggedArray:
    utf32_bytes = (
        RaggedArray.from_bytes(words).values.tobytes().decode().encode("utf-32-le")
    )
    return RaggedArray(
        np.frombuffer(utf32_bytes, "<U1"),
        lengths_to_bounds(pc.utf8_length(words).to_numpy()),
    )


@dataclass(frozen=True)
class Gaussian:
    """A class density weighted by its prior. The covariance is factorised once, at fit time."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        """Precompute the inverse Cholesky factor, so Mahalanobis distance is one matrix product."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted log density, up to a constant shared by all classes."""
        whitened = np.einsum("ij,kj->ik", features - self.mean, self.inverse_factor)
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityClassifier:
    """A binary classifier with one Gaussian per label. Uses the prior if a label was never seen."""

    classes: tuple[Gaussian, Gaussian] | None
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        sample_per_class: int = 20_000,
        pooling: float = 0.02,
        shrinkage: float = 0.05,
    ) -> QualityClassifier:
        """Fit on at most ``sample_per_class`` documents per label (1 = high quality, 0 = low).

        Tasks aggregate their documents into sums of feature products, and only those are
        collected. Other label values, null labels and labels without a document are ignored.

        Args:
            pooling: Weight for blending each class's covariance with the pooled covariance.
            shrinkage: Weight for then shrinking it towards the diagonal of the overall covariance.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError(
                "pooling lies between 0 and 1, and shrinkage above 0 and up to 1"
            )
        sample_df = sample_binary_classes(
            docs, labels, id_col, text_col, label_col, sample_per_class
        )

        width = len(STATISTICS) + 1
        moments = np.zeros(2 * width * width)
        partial_sums_df = map_slices(
            sample_df, _compute_moments, "cell int, total double"
        )
        for cell, total in partial_sums_df.groupBy("cell").sum("total").collect():
            moments[cell] = total
        return cls.from_moments(moments.reshape(2, width, width), pooling, shrinkage)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityClassifier:
        """Fit from each class's Gram matrix of features, with a leading constant feature of 1."""
        counts = moments[:, 0, 0]
        prior = (counts[1] + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(None, prior)

        def compute_mean_and_covariance(
            sums: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            mean = sums[0, 1:] / sums[0, 0]
            return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

        means, covariances = zip(*map(compute_mean_and_covariance, moments))
        pooled = np.average(covariances, axis=0, weights=counts)
        diagonal = np.diag(
            np.diag(compute_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-4
        )
        low_quality, high_quality = (
            Gaussian.of(
                mean,
                (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled)
                + shrinkage * diagonal,
                class_prior,
            )
            for mean, cov, class_prior in zip(means, covariances, (1 - prior, prior))
        )
        return cls((low_quality, high_quality), prior)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        features = text_statistics(texts)
        has_words = features[:, STATISTICS.index("words")] > 0
        if self.classes is None:
            return has_words * self.prior
        log_p_low, log_p_high = (
            gaussian.log_density(features) for gaussian in self.classes
        )
        return has_words * np.exp(-np.logaddexp(0, log_p_low - log_p_high))

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return a column with the probability that each row's full text is high quality.

        No shuffle is needed. Null, empty and blank texts score 0. Identical texts get the same
        score regardless of other columns. If either label was missing in training, non-blank
        texts score the smoothed fraction of high-quality documents (0.5 with no labels at all).
        """
        return map_values(
            spark,
            lambda texts: pa.array(self.probabilities(texts)),
            "double",
            sanitize_text_column(text_col),
        )


def _compute_moments(batch: pa.RecordBatch) -> Columns:
    features = np.column_stack(
        [np.ones(batch.num_rows), text_statistics(batch["text"])]
    )
    features_by_label = (
        features[batch["label"].to_numpy() == label] for label in (0, 1)
    )
    sums = np.concatenate([(x.T @ x).ravel() for x in features_by_label])
    return np.arange(len(sums)), sums
