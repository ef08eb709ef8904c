"""Greedy string tiling of two token sequences with Running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from foldcast.llm.support.arrays import RollingHash, lengths_to_bounds


class Tile(NamedTuple):
    """A contiguous token span shared by an item and a text."""

    item_start: int
    text_start: int
    length: int


class _MarkedSequence:
    """A token sequence with a mask of the tokens already covered by tiles."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hash = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of each window of ``length`` unmarked tokens."""
        marked_cumsum = lengths_to_bounds(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._hash.of(starts, starts + length)


def find_greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest common span of unmarked tokens, down to length ``min_match``.

    Tiles never overlap in either sequence and may occur in any order. Ties are broken by the
    earliest position in the item, then in the text. Each match length is found by binary search
    over window hashes, which keeps repetitive text cheap to process.
    """
    item_seq = _MarkedSequence(item)
    text_seq = _MarkedSequence(text)
    tiles: list[Tile] = []
    max_length = min(len(item), len(text))
    while length := _find_longest_match_length(
        item_seq, text_seq, min_match, max_length
    ):
        tiles += _mark_matches(item_seq, text_seq, length)
        max_length = min(length - 1, np.count_nonzero(~item_seq.marked))
    return tiles


def _find_longest_match_length(
    item_seq: _MarkedSequence, text_seq: _MarkedSequence, low: int, high: int
) -> int:
    """Binary search for the longest length with a matching hash. An exact copy takes one probe."""
    best_length, length = 0, high
    while low <= high:
        if np.isin(
            item_seq.free_windows(length)[1], text_seq.free_windows(length)[1]
        ).any():
            best_length, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return int(best_length)


def _mark_matches(
    item_seq: _MarkedSequence, text_seq: _MarkedSequence, length: int
) -> list[Tile]:
    item_starts, item_hashes = item_seq.free_windows(length)
    text_starts, text_hashes = text_seq.free_windows(length)
    has_match = np.isin(item_hashes, text_hashes)
    tiles = []
    for item_start, window_hash in zip(item_starts[has_match], item_hashes[has_match]):
        item_span = slice(item_start, item_start + length)
        if item_seq.marked[item_span].any():
            continue
        for text_start in text_starts[text_hashes == window_hash]:
            text_span = slice(text_start, text_start + length)
            is_unmarked = not text_seq.marked[text_span].any()
            if is_unmarked and np.array_equal(
                item_seq.tokens[item_span], text_seq.tokens[text_span]
            ):
                item_seq.marked[item_span] = text_seq.marked[text_span] = True
                tiles.append(Tile(int(item_start), int(text_start), length))
                break
    return tiles
