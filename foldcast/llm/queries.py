"""Queries that run the corpus operators on full tables, given a SparkSession and input directory.

The directory holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id,
url, html), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.core.storage import create_scratch_folder
from foldcast.core.tables import create_local_table, materialize
from foldcast.llm.decontamination import Benchmark
from foldcast.llm.embedding_dedup import find_embedding_duplicates
from foldcast.llm.language_id import LanguageIdentifier
from foldcast.llm.minhash_dedup import SimilarityConfig, near_duplicates
from foldcast.llm.mixture_packing import pack_mixture
from foldcast.llm.quality import QualityClassifier
from foldcast.llm.support.tasks import repartition_small_texts
from foldcast.llm.support.tokens import DocumentEncoder
from foldcast.llm.token_shards import read_token_shards, write_token_shards
from foldcast.llm.toxicity import ToxicityClassifier
from foldcast.llm.url_filter import ALLOW, BLOCK, UrlFilter
from foldcast.llm.warc import assemble_captures, read_warc, write_warc
from foldcast.operators.lookup import MaterializedLookup
from foldcast.sources.inputs import read_table

# Crawl policy rules as (host, path, action).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

MIN_COSINE = 0.93
CLOSE_COPIES = SimilarityConfig(shingle_words=3, threshold=0.85)

# Inclusive score thresholds for classifying a document as toxic or high quality.
TOXIC_FROM = 0.7
GOOD_FROM = 0.5

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each page's URL against the crawl policy. URLs matching no rule are allowed."""
    rules_df = create_local_table(
        spark, URL_RULES, "host string, path string, action string"
    )
    url_filter = UrlFilter.build(rules_df, create_scratch_folder(spark, "url-rules"))
    verdicts_df = url_filter.judge(read_table(spark, sf_dir, "pages"))
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def embedding_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each label's near-duplicate embeddings by cosine similarity and keep one per group."""
    embeddings_df = read_table(spark, sf_dir, "embeddings")
    return find_embedding_duplicates(embeddings_df, MIN_COSINE, group_col="label")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which passages match."""
    benchmark = Benchmark.index(read_table(spark, sf_dir, "benchmark"))
    return benchmark.find_in(_read_texts(spark, sf_dir)).drop("text")


def text_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents (85% word-trigram similarity) and keep one per group."""
    return near_duplicates(_read_texts(spark, sf_dir), CLOSE_COPIES)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One third is held out of training for evaluation."""
    identifier = LanguageIdentifier.fit(
        read_table(spark, sf_dir, "documents").where(~_is_held_out())
    )
    predictions_df = identifier.predict(_read_texts(spark, sf_dir))
    return predictions_df.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "bits_per_byte"
    )


def packed_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into windows that each match the corpus's source mixture."""
    return pack_documents(read_table(spark, sf_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. One third is held out of training for evaluation."""
    return _score_documents(
        spark, sf_dir, fit_toxicity(spark, sf_dir).score(spark), TOXIC_FROM
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for quality. One third is held out of training for evaluation."""
    return _score_documents(
        spark, sf_dir, fit_quality(spark, sf_dir).score(spark), GOOD_FROM
    )


def token_shard_segments(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed token shards, then read back one row per segment."""
    shard_dir = output_dir or create_scratch_folder(spark, "token-shards")
    encoder = DocumentEncoder.load(spark, END_OF_DOCUMENT)
    write_token_shards(_read_texts(spark, sf_dir), encoder, shard_dir, SEQUENCE_TOKENS)
    return (
        read_token_shards(spark, shard_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata.

    Revisit records take their size and digest from the response they refer to.
    """
    warc_dir = output_dir or create_scratch_folder(spark, "warc")
    archives = write_warc(read_table(spark, sf_dir, "pages"), warc_dir)
    captures_df = assemble_captures(
        read_warc(archives, keep_payloads=False)
    ).selectExpr(
        "bigint(metadata[0].headers['page-id']) AS page_id",
        "capture_id",
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        "response.refers_to AS original",
    )
    captures_df = materialize(captures_df, "captures")

    revisits_df = captures_df.where("original IS NOT NULL").select(
        "page_id", "record_type", "original"
    )
    originals_df = captures_df.selectExpr(
        "capture_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    ).join(revisits_df.select("original").distinct(), "original")
    return (
        MaterializedLookup.of(originals_df, ["original"])
        .join(revisits_df)
        .unionByName(captures_df.where("original IS NULL"), allowMissingColumns=True)
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def fit_quality(spark: SparkSession, sf_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the labelled documents in the training split."""
    return QualityClassifier.fit(
        _read_texts(spark, sf_dir), _read_training_labels(spark, sf_dir)
    )


def fit_toxicity(spark: SparkSession, sf_dir: str) -> ToxicityClassifier:
    """Fit the toxicity classifier on the labelled documents in the training split."""
    return ToxicityClassifier.fit(
        _read_texts(spark, sf_dir), _read_training_labels(spark, sf_dir)
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents by source mixture and return the chunks with their token ids and checksums."""
    encoder = DocumentEncoder.load(docs.sparkSession, END_OF_DOCUMENT)
    return pack_mixture(docs, encoder, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _is_held_out() -> Column:
    """Flag the holdout split: the third of the documents excluded from all training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").where(~_is_held_out())


def _score_documents(
    spark: SparkSession, sf_dir: str, score: Column, cut: float
) -> DataFrame:
    scored_df = repartition_small_texts(_read_texts(spark, sf_dir)).select(
        "doc_id", _is_held_out(), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= cut).cast("int"))
