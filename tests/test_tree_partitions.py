"""Tree training uses few, large partitions because each shuffles histograms at every tree level."""

from __future__ import annotations

from foldcast.core.execution import MAX_TREE_PARTITION_ROWS, get_tree_partition_count


def test_partition_count_grows_sublinearly_and_respects_row_limit():
    row_counts = [0, 60_000, 3_000_000, 17_000_000]
    assert [get_tree_partition_count(n_rows) for n_rows in row_counts] == [1, 3, 12, 36]
    assert 10**10 / get_tree_partition_count(10**10) <= MAX_TREE_PARTITION_ROWS
