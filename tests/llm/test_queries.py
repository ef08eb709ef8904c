"""Tests for the corpus queries and pipeline on the sample tables."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from foldcast.llm import duckdb_sql, queries
from foldcast.sources.inputs import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    read_records,
    to_tuples,
    to_pandas,
)
from tests.llm.corpus import token_ids


@pytest.fixture(scope="module")
def planted_dir(small_dir, tmp_path_factory):
    """Copy the smallest sample tables, injecting nulls, duplicates and near-duplicates."""
    data_dir = tmp_path_factory.mktemp("planted")
    rng = np.random.default_rng(0)
    tables = {
        name: read_records(small_dir, name)
        for name in ("pages", "embeddings", "documents")
    }
    for source, page in zip(tables["pages"][:5] * 2, tables["pages"][10:]):
        page["html"] = source["html"]
    for source, row in zip(tables["embeddings"][:10] * 10, tables["embeddings"][100:]):
        perturbed = source["embedding"] + rng.normal(0, 0.04, len(source["embedding"]))
        row.update(label=source["label"], embedding=perturbed.tolist())
    for name, records in tables.items():
        for record, column in zip(records[30:], list(records[0])[1:] * 2):
            record[column] = None
        pq.write_table(pa.Table.from_pylist(records), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "url_verdicts",
        "embedding_duplicate_groups",
        "text_duplicate_groups",
        "archived_pages",
    ],
)
def test_query_matches_sql(spark, planted_dir, name):
    result = getattr(queries, name)(spark, planted_dir)
    assert_matches_sql(result, getattr(duckdb_sql, name.upper()), planted_dir)


def find_contaminated_documents(data_dir):
    """Return the IDs of documents that contain a benchmark item, ignoring case and punctuation."""

    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(item["text"]) for item in read_records(data_dir, "benchmark")]
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_records(data_dir, "documents")
    }
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


def test_benchmark_contamination_matches_substring_search(spark, sample_dir):
    flagged = queries.benchmark_contamination(spark, sample_dir).where("contaminated")
    assert (
        {row.doc_id for row in flagged.collect()}
        == find_contaminated_documents(sample_dir)
        != set()
    )


@pytest.mark.parametrize(
    "query", [queries.packed_mixture, queries.token_shard_segments]
)
def test_checksums_match_tokenizer_ids(spark, small_dir, query):
    ids = {
        doc["doc_id"]: token_ids(doc["text"])
        for doc in read_records(small_dir, "documents")
    }
    pieces = to_tuples(
        query(spark, small_dir).select("doc_id", "start", "length", "ids_crc32")
    )
    assert sum(length for _, _, length, _ in pieces) == sum(map(len, ids.values()))
    for doc_id, start, length, checksum in pieces:
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "accuracy"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", 0.99),
        (queries.quality_scores, "labels", "quality", "predicted", 0.99),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.92),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, table, truth, guess, accuracy):
    result = to_pandas(query(spark, sample_dir))
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in result.doc_id
    ]
    assert len(result) == len(read_records(sample_dir, "documents"))
    assert result.score.between(0, 1).all()
    held_out = result[result.held_out].merge(
        to_pandas(read_table(spark, sample_dir, table))
    )
    assert (held_out[truth] == held_out[guess]).mean() >= accuracy


def test_pipeline_applies_each_stage_and_resumes(spark, small_dir, tmp_path):
    pieces = to_tuples(corpus_pipeline.run(spark, small_dir, str(tmp_path)))
    source = read_table(spark, small_dir, "documents")
    *filtered, packed = (
        spark.read.parquet(str(path)) for path in sorted(tmp_path.glob("*/*"))
    )
    ids_by_stage = [
        {row.doc_id for row in docs.collect()} for docs in (source, *filtered)
    ]
    assert all(docs.columns == source.columns for docs in filtered)
    assert all(after < before for before, after in zip(ids_by_stage, ids_by_stage[1:]))

    labels = read_records(small_dir, "labels")
    assert all((row["doc_id"] in ids_by_stage[1]) == row["quality"] for row in labels)
    assert {row["doc_id"] for row in labels if not row["toxic"]} & ids_by_stage[
        1
    ] <= ids_by_stage[2]
    assert filtered[2].select("text").distinct().count() == len(ids_by_stage[3])
    assert (
        ids_by_stage[4]
        == ids_by_stage[3] - find_contaminated_documents(small_dir)
        == {row.doc_id for row in packed.collect()}
    )

    (tmp_path / "5_packing" / "attempt-1" / "_SUCCESS").unlink()
    with pytest.raises(FileExistsError, match="earlier run"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert_rows(
        corpus_pipeline.run(spark, small_dir, str(tmp_path), resume=True), pieces
    )
    assert list(tmp_path.glob("*/attempt-2")) == [tmp_path / "5_packing" / "attempt-2"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, small_dir, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, small_dir)
    if name == "packing":
        assert result.where("start = 0").count() == odd_docs.count()
    else:
        assert result.columns == odd_docs.columns
        assert set(to_tuples(result)) <= set(to_tuples(odd_docs))
    assert stage(spark, no_docs, small_dir).isEmpty()
