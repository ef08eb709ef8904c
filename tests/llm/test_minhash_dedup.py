"""Text near-duplicate tests against all-pairs Jaccard similarity."""

from __future__ import annotations

import itertools
import random
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from foldcast.llm.minhash_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from foldcast.llm.shingles import (
    Shingles,
    compute_num_bands,
    estimate_jaccard_similarity,
    sketch_distances,
)
from foldcast.llm.support.tiles import map_tiles
from tests.helpers import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


def shingle_set(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("width", [1, 3, 12])
def test_shingle_sets_are_exact(width):
    texts = [text or "" for _, text, *_ in make_edge_case_documents()] + [
        "a b a b A\vB",
        "a b",
        "É é",
    ]
    shingles = Shingles(pa.array(texts), width)
    expected = [shingle_set(t, width) for t in texts]
    sets, n_distinct = shingles.sets()
    assert (
        shingles.set_sizes().tolist()
        == sets.lengths.tolist()
        == list(map(len, expected))
    )
    assert n_distinct == len(set().union(*expected))


def test_sketch_estimates_and_lsh_collision_rates_match_theory():
    n_pairs = 400
    config = SimilarityConfig(shingle_words=1, threshold=0.8)
    word_ranges = [range(90), range(10, 100)]
    texts = [
        " ".join(f"{pair}:{i}" for i in word_ids)
        for pair in range(n_pairs)
        for word_ids in word_ranges
    ]
    shingles = Shingles(pa.array(texts), 1)

    sketches = shingles.odd_sketches()
    distances = sketch_distances(sketches[::2], sketches[1::2])
    estimates = estimate_jaccard_similarity(distances.diagonal())
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.std() < 0.022
    assert ((distances <= config.max_distance) == np.eye(n_pairs)).all()

    band_keys = shingles.band_keys(
        compute_num_bands(config.threshold, config.miss_rate)
    )
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        0.8**5, abs=0.015
    )
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()


def test_shared_boilerplate_does_not_cause_bucket_skew(spark, monkeypatch):
    monkeypatch.setattr("foldcast.llm.minhash_dedup.BLOCK_TEXTS", 16)
    texts = [
        f"{generate_text(1, 100)} {generate_text(seed, 2 if seed % 2 else 30)}"
        for seed in range(100, 700)
    ]
    docs_df = documents(spark, enumerate(texts), "doc_id long, text string")
    with patch(
        "foldcast.llm.minhash_dedup.map_tiles", wraps=map_tiles
    ) as map_tiles_spy:
        result_df = near_duplicates(docs_df, SimilarityConfig(3, 0.85))
    assert_rows(
        result_df["doc_id", "component_id"],
        [(i, 1 if i % 2 else i) for i in range(600)],
    )
    smaller_components_df = map_tiles_spy.call_args.args[0].where(
        "component != largest"
    )
    assert smaller_components_df.groupBy("bucket").count().where("count > 16").isEmpty()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs, no_docs):
    assert_rows(
        drop_near_duplicates(odd_docs), odd_docs.where("NOT doc_id <=> 6").distinct()
    )
    assert drop_near_duplicates(no_docs).isEmpty()
