"""Best-fit-decreasing bin packing with a segment tree over capacities (Ding et al., 2024)."""

from __future__ import annotations

import numpy as np


class OpenBins:
    """Open bins indexed by free space. The segment tree scales with capacity, not bin count."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, free_space: int) -> None:
        """Register an open bin with the given free space."""
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(bin_id, free_space)``; None if no bin fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free_space = free_space if self._bins[free_space] else 0
        while node and self._most_room[node] != max_free_space:
            self._most_room[node] = max_free_space
            node, max_free_space = node // 2, max(
                max_free_space, self._most_room[node ^ 1]
            )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and offset of each item. Sizes must be between 1 and ``capacity``.

    Items are placed in descending size order, with ties broken by input order. Each goes into the
    fullest bin it fits in; a new bin is opened only if none has enough space.
    """
    bin_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    open_bins, n_bins = OpenBins(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        if free_space > size:
            open_bins.add(bin_id, free_space - size)
    return bin_ids, offsets
