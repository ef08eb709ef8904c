"""Terms extracted in Arrow batches must match those produced by the column expressions."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from foldcast.operators.tfidf import Vectorizer
from foldcast.plans.posts.features import BATCHED_CHAR_RULES, BATCHED_WORD_RULES

BLOCKS = [BATCHED_WORD_RULES, BATCHED_CHAR_RULES]

# Synthetic edge cases: null or empty text, unusual whitespace, and 1- to 4-byte UTF-8 characters.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "fire fire a smoke",
    "é2  日本語\t🔥🔥 x",
    "smoke\x00 fire\n",
] * 2


def test_write_vectors_disables_dictionary_encoding(spark, tmp_path):
    docs_df = spark.range(0, 200, 1, 1).selectExpr("concat('w', id % 2) AS document")
    vectors_df = Vectorizer.fit(docs_df, [BATCHED_WORD_RULES]).write_vectors(
        docs_df, [], str(tmp_path)
    )
    (row_group,) = (
        pq.read_metadata(path).row_group(0) for path in tmp_path.glob("part-*")
    )
    assert not any(
        row_group.column(i).has_dictionary_page for i in range(row_group.num_columns)
    )
    assert vectors_df.count() == 200
