"""Best-fit-decreasing bin packing (Ding et al., "Fewer truncations improve language modeling", ICML 2024)."""

from collections import defaultdict

import numpy as np


class _FreeSpaceTree:
    """A segment tree that indexes open bins by free space. Each node stores the maximum free space in its subtree.

    There is one leaf per free-space value rather than per bin, so lookups are O(log capacity) for any number of bins.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._first_leaf)
        self._bins = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._set(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `size` and return its ID and free space, or None if no bin fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most[2 * node] < size)
        free_space = node - self._first_leaf
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set(free_space, 0)
        return bin_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID and offset in that bin. Sizes must be in [1, `capacity`]; ties keep input order."""
    bin_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    open_bins, num_bins = _FreeSpaceTree(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item_index, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(size) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[item_index], offsets[item_index] = bin_id, capacity - free_space
        if free_space > size:
            open_bins.add(bin_id, free_space - size)
    return bin_ids, offsets
