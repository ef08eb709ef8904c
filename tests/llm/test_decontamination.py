"""Decontamination tests against brute-force greedy string tiling. Benchmark items are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcast.core.tables import create_local_table
from foldcast.llm.decontamination import Benchmark
from foldcast.llm.string_tiling import find_greedy_tiles
from tests.helpers import assert_rows, get_physical_plan, to_tuples
from tests.llm.corpus import documents, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def get_match_length(a, b):
        length = 0
        while a + length < len(item) and text[b + length : b + length + 1] == [
            item[a + length]
        ]:
            length += 1
        return length

    while True:
        matches = [
            (a, b, get_match_length(a, b))
            for a in range(len(item))
            for b in range(len(text))
        ]
        a, b, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        tiles.append((a, b, length))
        item[a : a + length], text[b : b + length] = ["ours"] * length, [
            "theirs"
        ] * length


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(1, 4))
def test_tiles_match_reference_implementation(item, text, min_match):
    actual = find_greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == reference_greedy_tiling(item, text, min_match)


@pytest.fixture(
    params=[(10**6, 1), (200, 100), (100, 2)],
    ids=["one part", "several parts", "several passes"],
)
def any_division(request, monkeypatch):
    """Patch size limits so a small benchmark covers single-part, multi-part and multi-pass runs."""
    part_bytes, parts_per_pass = request.param
    monkeypatch.setattr("foldcast.llm.decontamination.PART_BYTES", part_bytes)
    monkeypatch.setattr("foldcast.llm.decontamination.PARTS_PER_PASS", parts_per_pass)


@pytest.mark.usefixtures("any_division")
def test_detects_obfuscated_items_and_ignores_short_fragments(spark):
    item_a, item_b = ([f"{letter}{i}" for i in range(20)] for letter in "éq")
    passages = [" ".join(item_a[i : i + 5]) for i in (15, 0, 10, 5)]
    cases = [
        (f"so {' '.join(item_a)} too", (True, 1, 1, 1.0, [(0, 1, 20)])),
        ("“" + ",\n".join(item_a).upper() + "”", (True, 1, 1, 1.0, [(0, 0, 20)])),
        (
            " and ".join(passages),
            (True, 1, 1, 1.0, [(0, 6, 5), (5, 18, 5), (10, 12, 5), (15, 0, 5)]),
        ),
        (" ".join(item_a[:10]), (True, 1, 1, 0.5, [(0, 0, 10)])),
        (" ".join(item_b + item_a), (True, 2, 1, 1.0, [(0, 20, 20)])),
        (" ".join(item_a[:12] + item_b), (True, 2, 2, 1.0, [(0, 12, 20)])),
        (
            f"{generate_text(1, 50_000)} {' '.join(item_b)}",
            (True, 1, 2, 1.0, [(0, 50_000, 20)]),
        ),
        (" ".join(item_a[:9] * 5), None),
        (" ".join(random.Random(0).sample(item_a, 20)), None),
        ("la la la la la", None),
    ]
    items = [
        (1, " ".join(item_a)),
        (2, " ".join(item_b)),
        (3, " ".join(item_a)),
        (4, "la " * 40),
    ]
    items += [(5, None), (6, ""), (7, "and"), (None, generate_text(9, 30))]
    docs_df = documents(
        spark, enumerate(text for text, _ in cases), "doc_id long, text string"
    )
    result_df = Benchmark.index(create_local_table(spark, items, ITEMS_SCHEMA)).find_in(
        docs_df
    )

    assert "hashpartitioning" not in get_physical_plan(result_df)
    result_df = result_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "tiles"
    )
    for doc_id, *actual, tiles in to_tuples(result_df):
        expected = cases[doc_id][1] or (False, 0, None, None, [])
        assert (*actual, [tuple(tile.values()) for tile in tiles]) == expected


@pytest.mark.usefixtures("any_division")
def test_handles_edge_case_rows_and_empty_tables(spark, odd_docs, no_docs):
    benchmark = Benchmark.index(
        create_local_table(spark, [(None, generate_text(5, 40))], ITEMS_SCHEMA)
    )
    assert_rows(benchmark.drop_from(odd_docs), odd_docs.where("doc_id NOT IN (5, 6)"))
    contaminated_df = benchmark.find_in(
        odd_docs.selectExpr("*", "'mine' AS coverage")
    ).where("contaminated")
    assert_rows(
        contaminated_df.select("doc_id", "coverage"),
        [(i, 1.0) for i in (5, 5, 6, None)],
    )
    assert benchmark.find_in(no_docs).isEmpty()
    assert_rows(
        Benchmark.index(create_local_table(spark, [], ITEMS_SCHEMA)).drop_from(
            odd_docs
        ),
        odd_docs,
    )
