"""Streaming jobs that count terms in short posts and classify the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.core.execution import repartition_small_input
from foldcast.core.storage import join_path
from foldcast.core.tables import ID
from foldcast.operators.classification_metrics import label_at
from foldcast.operators.text_classifier import TextClassifier
from foldcast.operators.tfidf import (
    DOCUMENT,
    Vocabulary,
    count_terms,
    inverse_document_frequency,
)
from foldcast.plans.posts.classification import fit_classifier
from foldcast.plans.posts.features import TARGET, WORD_RULES, WORDS_AND_CHARACTERS
from foldcast.sources.schemas import POSTS, to_ddl
from foldcast.sources.stored_tables import DELIVERY, AppendTable, MergeTable
from foldcast.streaming.job import StreamJob

# Sentinel term added to every post, so the total post count is stored with the term counts.
_ALL_POSTS_KEY = ""


class TermCountStream(StreamJob):
    """Maintains running frequencies of all word unigrams and bigrams.

    The number of distinct terms is unbounded, so counts are stored in a table rather than in
    Spark's state store. Each batch contributes only its own partial sums.
    """

    input_schema = to_ddl(POSTS.scoring_columns)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "term string, total bigint, doc_count bigint"
        self._terms = MergeTable.summing(
            spark, join_path(folder, "terms"), schema, ["term"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        documents_df = WORDS_AND_CHARACTERS.documents(repartition_small_input(batch_df))
        terms = F.array_append(WORD_RULES.analyzer(DOCUMENT), _ALL_POSTS_KEY)
        self._terms.merge(count_terms(documents_df, terms), batch_id)

    def result(self) -> DataFrame:
        """Return the counts and IDF of every term that meets the minimum document frequency."""
        counts_df, n_posts = self._counts()
        frequent_terms_df = counts_df.where(F.col("doc_count") >= WORD_RULES.min_docs)
        return frequent_terms_df.withColumn("idf", inverse_document_frequency(n_posts))

    def vocabulary(self) -> Vocabulary:
        """Build the word vocabulary from the stored counts, without rereading any posts."""
        return Vocabulary.from_counts(*self._counts(), WORD_RULES)

    def _counts(self) -> tuple[DataFrame, int]:
        counts_df = self._terms.read()
        sentinel = counts_df.where(F.col("term") == _ALL_POSTS_KEY).first()
        return counts_df.where(F.col("term") != _ALL_POSTS_KEY), (
            sentinel.doc_count if sentinel else 0
        )


class PostScoringStream(StreamJob):
    """Scores incoming posts and appends their probabilities and labels to a table.

    The classifier is fitted on ``train`` on the first run only. Later runs load the saved model, so
    identical posts get identical predictions regardless of when they arrive.
    """

    input_schema = to_ddl(POSTS.scoring_columns)

    def __init__(
        self, spark: SparkSession, folder: str, train: DataFrame, threshold: float = 0.5
    ) -> None:
        super().__init__(spark, folder)
        model_path = join_path(folder, "classifier")
        self._classifier = TextClassifier.load(
            spark, model_path, WORDS_AND_CHARACTERS.blocks
        )
        if self._classifier is None:
            self._classifier = fit_classifier(train)
            self._classifier.save(spark, model_path)
        self._threshold = threshold
        schema = f"{ID} bigint, probability double, {TARGET} int"
        self._labels = AppendTable(spark, join_path(folder, "labels"), schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self._classifier.predict(
            WORDS_AND_CHARACTERS.documents(repartition_small_input(batch_df))
        )
        label = label_at("probability", self._threshold).alias(TARGET)
        self._labels.append(scored_df.select(ID, "probability", label), batch_id)

    def result(self) -> DataFrame:
        return self._labels.read().drop(DELIVERY)
