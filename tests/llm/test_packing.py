"""Round-trip tests for both packers and comparisons with sequential reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcast.llm.best_fit import best_fit_decreasing
from foldcast.llm.mixture_packing import (
    RoundRobinSchedule,
    assemble_windows,
    pack_mixture,
)
from foldcast.llm.token_shards import TokenShard, read_token_shards, write_token_shards
from tests.helpers import to_tuples, to_pandas
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    token_ids,
)


def assert_lossless(pieces, rows, sequence_cols):
    """Assert that pieces are contiguous and hold each token once; return the sequence lengths."""
    expected = [(doc_id, token_ids(text)) for doc_id, text, *_ in rows]
    actual = Counter(
        (doc_id, n_tokens, start + i, token)
        for doc_id, n_tokens, start, ids in to_tuples(
            pieces["doc_id", "doc_tokens", "start", "ids"]
        )
        for i, token in enumerate(np.frombuffer(ids, "<u4").tolist())
    )
    assert actual == Counter(
        (i, len(ids), *pair) for i, ids in expected for pair in enumerate(ids)
    )
    pdf = to_pandas(pieces).sort_values([*sequence_cols, "offset"])
    assert (pdf.ids.map(len) == 4 * pdf.length).all()
    assert (pdf.groupby(sequence_cols).length.cumsum() - pdf.length == pdf.offset).all()
    return pdf.groupby(sequence_cols).length.sum()


def simulate_round_robin(schedule):
    """Simulate deficit round robin, yielding cumulative tokens sent per queue after each round."""
    remaining = list(schedule.totals)
    deficits = [Fraction(0)] * len(schedule.totals)
    while capacity := min(schedule.window, sum(remaining)):
        for queue, share in enumerate(schedule.shares):
            deficits[queue] += capacity * Fraction(share, 2**30)
            min_tokens = max(capacity - sum(remaining[queue + 1 :]), 0)
            tokens = min(max(math.floor(deficits[queue]), min_tokens), remaining[queue])
            deficits[queue] -= tokens
            remaining[queue] -= tokens
            capacity -= tokens
        yield [total - unsent for total, unsent in zip(schedule.totals, remaining)]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(1, 20)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_closed_form_schedule_matches_sequential_round_robin(queues, window):
    totals, weights = zip(*sorted(queues, key=lambda queue: queue[0] / queue[1]))
    schedule = RoundRobinSchedule.of(totals, list(map(Fraction, weights)), window)
    queue_ids = np.arange(len(queues))
    for rounds, expected in enumerate(simulate_round_robin(schedule), start=1):
        sent, prefix_sums = schedule.sent(queue_ids, np.full(len(queues), rounds))
        assert sent.tolist() == expected
        assert prefix_sums.tolist() == [sum(expected[:queue]) for queue in queue_ids]


def test_schedule_is_exact_for_100_trillion_tokens():
    totals = [10**14, 3 * 10**13 + 7, 10**12 + 1]
    queues = np.arange(3)
    schedule = RoundRobinSchedule.of(totals, list(map(Fraction, totals)), 2048)
    last_windows = schedule.window_of(queues, np.array(totals) - 1)
    assert last_windows.max() == (sum(totals) - 1) // 2048
    assert schedule.sent(queues, last_windows + 1)[0].tolist() == totals


@pytest.fixture(scope="module")
def mixed_rows():
    sources = ["web"] * 6 + ["books"] * 3 + ["code"]
    rows = [
        (i, generate_text(i, 5 + i % 90), None, sources[i % 10]) for i in range(300)
    ]
    return rows + [(1000 + i, "a few words", None, f"rare {i}") for i in range(5)]


def count_tokens_by_source(pieces):
    return to_pandas(pieces).pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )


def test_mixture_follows_weights_until_source_is_exhausted(spark, encoder, mixed_rows):
    rows = mixed_rows[:300]
    weights = {"web": 1, "books": 1, "code": 1, "absent": 1}
    pieces = pack_mixture(documents(spark, rows), encoder, 256, weights)
    assert set(assert_lossless(pieces, rows, ["sequence_id"])[:-1]) == {256}
    counts = count_tokens_by_source(pieces)
    three_way = counts.query("code > 0")[:-1]
    two_way = counts.query("code == 0 and books > 0")[:-1]
    assert set(three_way.to_numpy().ravel()) == {85, 86}
    assert np.ptp(three_way.cumsum().to_numpy(), axis=1).max() <= 2
    assert set(two_way.books) == {128}
    with pytest.raises(ValueError, match="a token or more"):
        pack_mixture(documents(spark, rows), encoder, 256, {"web": 1000, "code": 1})


def test_packs_and_assembles_edge_case_documents(encoder, odd_docs, no_docs):
    pieces = pack_mixture(odd_docs, encoder)
    lengths = assert_lossless(pieces, make_edge_case_documents(), ["sequence_id"])
    windows = to_pandas(assemble_windows(pieces, pad_id=7)).sort_values("sequence_id")
    ordered_ids = b"".join(to_pandas(pieces).sort_values(["sequence_id", "offset"]).ids)
    assert b"".join(windows.ids) == ordered_ids + b"\7\0\0\0" * (
        2048 - lengths.iloc[-1]
    )
    assert list(windows.piece_lengths.map(sum)) == list(lengths)
    assert pack_mixture(no_docs, encoder).isEmpty()


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, sizes = case
    free_space = []
    for size in sorted(sizes, reverse=True):
        best_fit = min((space for space in free_space if space >= size), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((best_fit or capacity) - size)
    bins, _ = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    assert sorted(capacity - np.bincount(bins, sizes)) == sorted(free_space)


def test_shards_preserve_tokens_lengths_and_positions(
    spark, encoder, mixed_rows, tmp_path
):
    rows = [*make_edge_case_documents(), *((i + 100, *rest) for i, *rest in mixed_rows)]
    write_token_shards(
        documents(spark, rows), encoder, str(tmp_path), 128, 20_000, pad_id=9
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, rows), encoder, str(tmp_path))
    segments = read_token_shards(spark, str(tmp_path))
    assert assert_lossless(segments, rows, ["shard", "row"]).mean() > 0.97 * 128
    assert segments.where(
        "start % 128 != 0 OR length < least(128, doc_tokens - start)"
    ).isEmpty()

    shards = to_pandas(segments).sort_values(["row", "offset"]).groupby("shard")
    assert len(list((tmp_path / "shards").iterdir())) == 4 * len(shards) > 4
    for name, group in shards:
        shard = TokenShard.load((tmp_path / "shards").as_uri(), name)
        mask = np.arange(128) < shard.lengths[:, None]
        assert shard.cu_seqlens.tolist() == [0, *group.length.cumsum()]
        assert shard.position_ids()[mask].tolist() == [
            i for n in group.length for i in range(n)
        ]
        assert not shard.position_ids()[~mask].any()
        mmap_ids = np.load(tmp_path / "shards" / f"{name}.ids.npy", mmap_mode="r")
        assert mmap_ids.dtype == np.uint16
        assert (mmap_ids[~mask] == 9).all()


def test_empty_input_writes_no_shards(spark, encoder, no_docs, tmp_path):
    assert write_token_shards(no_docs, encoder, str(tmp_path)).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
    assert not list((tmp_path / "shards").iterdir())
