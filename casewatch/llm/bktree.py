"""BK-trees over 64-bit fingerprints, built and searched level by level (Burkhard and Keller, CACM 1973).

A tree is stored as an array of fingerprints, root first, and an array of parent indices. Each edge is keyed by
the Hamming distance between parent and child, and a node has at most one child per distance.
"""

from collections.abc import Iterator

import numpy as np

_NUM_DISTANCES = 65
_PROBE_BATCH_SIZE = 256


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int32)


def build_tree(fingerprints: np.ndarray) -> np.ndarray:
    """Return the parent index of each fingerprint, as if they were inserted in order. The root is its own parent."""
    parents = np.zeros(len(fingerprints), np.int32)
    pending = np.arange(1, len(fingerprints))
    while len(pending):
        edge_keys = parents[pending] * _NUM_DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[parents[pending]]
        )
        _, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse_indices]
        should_descend = pending != children
        pending = pending[should_descend]
        parents[pending] = children[should_descend]
    return parents


def search_tree(
    fingerprints: np.ndarray, parents: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe indices, fingerprint indices) for all pairs within Hamming distance `radius`.

    By the triangle inequality, a probe at distance d from a node needs only the edges from d - radius to d + radius.
    """
    stride = _NUM_DISTANCES + 2 * radius
    children = np.zeros(len(fingerprints) * stride, np.int32)
    non_root_nodes = np.arange(1, len(fingerprints))
    children[
        parents[1:] * stride
        + radius
        + hamming_distance(fingerprints[1:], fingerprints[parents[1:]])
    ] = non_root_nodes
    child_windows = np.lib.stride_tricks.sliding_window_view(children, 2 * radius + 1)
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_indices = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
        nodes = np.zeros(len(probe_indices), np.int32)
        while len(nodes):
            distances = hamming_distance(probes[probe_indices], fingerprints[nodes])
            is_match = distances <= radius
            yield probe_indices[is_match], nodes[is_match]
            candidates = child_windows[nodes * stride + distances].ravel()
            valid_indices = np.flatnonzero(candidates > 0)
            probe_indices = probe_indices[valid_indices // (2 * radius + 1)]
            nodes = candidates[valid_indices]
