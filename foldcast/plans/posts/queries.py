"""Named queries over the post tables in ``data_dir``.

Queries that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.core.execution import run_concurrently, pin, repartition_small_input
from foldcast.core.storage import join_path, generate_shared_path
from foldcast.core.tables import ID, union_with_origin
from foldcast.functions import text
from foldcast.operators.frequent_terms import find_frequent_terms
from foldcast.operators.lookup import lookup
from foldcast.operators.predictions import attach_labels
from foldcast.operators.tfidf import (
    DOCUMENT,
    VocabularyConfig,
    Vectorizer,
    Vocabulary,
    count_terms,
)
from foldcast.plans.posts.features import (
    CHAR_RULES,
    TARGET,
    WORD_RULES,
    WORDS_AND_CHARACTERS,
    WORDS_ONLY,
)
from foldcast.sources.inputs import read_table

MAX_MODELS = 100_000

_BY_MODEL = ("model",)


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts_train")


def _score(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts_score")


def _read_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_backtests")


def _build_documents(posts: DataFrame) -> DataFrame:
    return WORDS_AND_CHARACTERS.documents(repartition_small_input(posts))


# Text preprocessing


def post_clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training post, cleaned for the words-only baseline.

    Short links and symbols are removed without adding marker tokens. The keyword is unchanged.
    """
    posts = repartition_small_input(_train(spark, data_dir))
    return posts.select(
        ID, text.build_plain_document("keyword", "text").alias(DOCUMENT)
    )


def post_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training post's text, normalized to lowercase words.

    Links, mentions, hashtags, ``!`` and ``?`` produce marker tokens, because their presence is a
    useful signal even when their content is not.
    """
    return repartition_small_input(_train(spark, data_dir)).select(
        ID, text.normalize_text_with_markers("text").alias("clean_text")
    )


def post_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's input document for each training and scoring post."""
    return repartition_small_input(
        union_with_origin(_train(spark, data_dir), _score(spark, data_dir))
    ).select(
        "origin",
        ID,
        text.keyword_tokens("keyword").alias("keyword_tokens"),
        text.marked_document("keyword", "text").alias(DOCUMENT),
        TARGET,
    )


# Vocabularies and TF-IDF weights


def post_char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all character n-grams of length 3 to 5 in the training posts, with their frequencies.

    Character n-grams let misspelled and inflected forms of a word share features.
    """
    return count_terms(
        _build_documents(_train(spark, data_dir)), CHAR_RULES.analyzer(DOCUMENT)
    )


def post_word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word unigram and bigram vocabulary, with each term's index and IDF."""
    return Vocabulary.fit(
        _build_documents(_train(spark, data_dir)), WORD_RULES
    ).to_table(spark)


def post_char_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character n-gram vocabulary, with each term's index and IDF."""
    return Vocabulary.fit(
        _build_documents(_train(spark, data_dir)), CHAR_RULES
    ).to_table(spark)


def approx_word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the word vocabulary with a sketch, for corpora with too many distinct terms.

    Only terms that account for less than a millionth of all occurrences can be missed.
    """
    frequent_terms = find_frequent_terms(
        _build_documents(_train(spark, data_dir)), WORD_RULES
    )
    return frequent_terms.selectExpr("term", "total AS approx_total")


def _compute_tfidf(
    spark: SparkSession, data_dir: str, rules: VocabularyConfig
) -> DataFrame:
    documents = _build_documents(_train(spark, data_dir))
    return Vocabulary.fit(documents, rules).term_weights(documents, ID)


def post_word_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word TF-IDF weights, one row per training post and vocabulary term."""
    return _compute_tfidf(spark, data_dir, WORD_RULES)


def post_char_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return character n-gram TF-IDF weights, one row per training post and vocabulary term."""
    return _compute_tfidf(spark, data_dir, CHAR_RULES)


# Training


# Stored probabilities from external classifiers
