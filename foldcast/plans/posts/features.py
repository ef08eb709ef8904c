"""Text preprocessing and TF-IDF feature configuration for posts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.core.tables import ID, require_columns
from foldcast.functions.ngrams import (
    CHAR_LENGTHS,
    char_ngrams,
    long_words,
    padded_words,
    word_ngrams,
)
from foldcast.functions.term_batches import character_runs, words_and_pairs
from foldcast.functions.text import marked_document, build_plain_document
from foldcast.operators.tfidf import DOCUMENT, BatchAnalyzer, VocabularyConfig
from foldcast.sources.schemas import POSTS

TARGET = POSTS.label

WORD_RULES = VocabularyConfig(
    "word", word_ngrams, max_terms=10_000, min_docs=2, max_docs_pct=70
)
CHAR_RULES = VocabularyConfig(
    "char", char_ngrams, max_terms=8_000, min_docs=2, max_docs_pct=95
)

# Batched extraction of the same terms for the classifiers, which vectorize each post several times.
BATCHED_WORD_RULES = replace(
    WORD_RULES, batch_analyzer=BatchAnalyzer(long_words, words_and_pairs)
)
BATCHED_CHAR_RULES = replace(
    CHAR_RULES,
    batch_analyzer=BatchAnalyzer(
        padded_words, partial(character_runs, lengths=CHAR_LENGTHS)
    ),
)


@dataclass(frozen=True)
class FeatureVariant:
    """A document builder that combines keyword and text, and the feature blocks to extract."""

    document: Callable[[str, str], Column]
    blocks: tuple[VocabularyConfig, ...]

    def documents(self, posts: DataFrame) -> DataFrame:
        """Return the ``id`` and ``document`` columns, plus ``target`` if the posts are labelled."""
        require_columns(posts, (ID, "keyword", "text"), "the posts")
        label_columns = [TARGET] if TARGET in posts.columns else []
        return posts.select(
            ID, *label_columns, self.document("keyword", "text").alias(DOCUMENT)
        )


def _lower_plain_document(keyword: str, text: str) -> Column:
    return F.lower(F.coalesce(build_plain_document(keyword, text), F.lit("")))


WORDS_AND_CHARACTERS = FeatureVariant(
    marked_document, (BATCHED_WORD_RULES, BATCHED_CHAR_RULES)
)
WORDS_ONLY = FeatureVariant(_lower_plain_document, (BATCHED_WORD_RULES,))
