"""A balanced, array-backed kd-tree that yields batches of points in order of distance."""

from collections.abc import Callable, Iterator

import numpy as np

_LEAF_SIZE = 128
_FIRST_BATCH, _LARGEST_BATCH = 32, 1024
# Ranking up to this many points individually is cheaper than sorting all points.
_FEW_POINTS_THRESHOLD = 6
# Once a search has visited more than this fraction of the leaves, computing distances for all leaves in one pass
# is cheaper than gathering them individually.
_LEAF_FRACTION_THRESHOLD = 1 / 8

# Maps point ids and their squared distances to two masks: points to yield immediately, and points to yield in order.
CandidateFilter = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class KdTree:
    """A kd-tree in which node n has children 2n and 2n + 1, and each node stores the bounding box of its points."""

    def __init__(self, points: np.ndarray):
        self._count = len(points)
        self._leaves = 1 << ((self._count - 1) // _LEAF_SIZE).bit_length()
        # Pad the leaves to equal size with copies of the first points. These get their own ids and are never yielded.
        point_ids = np.arange(-(-self._count // self._leaves) * self._leaves)[None, :]
        self._low, self._high = np.zeros(
            (2, 2 * self._leaves, points.shape[1]), points.dtype
        )
        while True:
            nodes = slice(len(point_ids), 2 * len(point_ids))
            coords = points[point_ids % self._count]
            self._low[nodes], self._high[nodes] = coords.min(axis=1), coords.max(axis=1)
            if len(point_ids) == self._leaves:
                break
            split_dims = (self._high[nodes] - self._low[nodes]).argmax(axis=1)
            order = coords[np.arange(len(point_ids)), :, split_dims].argsort(
                axis=1, kind="stable"
            )
            point_ids = np.take_along_axis(point_ids, order, axis=1).reshape(
                2 * len(point_ids), -1
            )
        # NaN coordinates make the padding fail every distance comparison, so it is never yielded.
        coords[point_ids >= self._count] = np.nan
        self._numbers = point_ids
        self._members = np.ascontiguousarray(coords.transpose(2, 0, 1))

    def nearest_first(
        self, target: np.ndarray, candidate_filter: CandidateFilter | None = None
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield batches of point ids in ascending order of distance, each with its minimum squared distance.

        `candidate_filter` is applied to each shell of points before sorting. Points in its first mask are yielded
        first, in any order. Points in its second keep the batches and minimum distances they would have unfiltered.
        """
        batch_size = _FIRST_BATCH
        for point_ids, distances in self._shells(target):
            batch_offsets = [0]
            while batch_offsets[-1] < len(point_ids):
                batch_offsets.append(batch_offsets[-1] + batch_size)
                batch_size = min(2 * batch_size, _LARGEST_BATCH)
            ordered_mask = np.ones(len(point_ids), bool)
            if candidate_filter:
                immediate_mask, ordered_mask = candidate_filter(point_ids, distances)
                if immediate_mask.any():
                    yield point_ids[immediate_mask], distances.min()
            for positions, min_distance in _iter_distance_batches(
                distances, ordered_mask, batch_offsets
            ):
                yield point_ids[positions], min_distance

    def _shells(self, target: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield unsorted point ids and their squared distances, in shells of increasing distance from the target.

        Uses best-first search (Hjaltason and Samet, TODS 1999), expanding progressively more nodes per step.
        """
        deltas = np.minimum(np.maximum(target, self._low), self._high) - target
        lower_bounds = np.einsum("nd,nd->n", deltas, deltas).tolist()
        # Distances are stored by leaf in visit order. Padding and points already yielded are NaN.
        visited = []
        distances = np.empty(self._numbers.shape)
        all_distances = None
        frontier, nodes_per_step = [1], 4
        while frontier:
            leaves = [
                node - self._leaves
                for node in frontier[:nodes_per_step]
                if node >= self._leaves
            ]
            left = [
                2 * node for node in frontier[:nodes_per_step] if node < self._leaves
            ]
            frontier = sorted(
                frontier[nodes_per_step:] + left + [node + 1 for node in left],
                key=lower_bounds.__getitem__,
            )
            if leaves:
                visited, nodes_per_step = visited + leaves, 4 * nodes_per_step
                if (
                    all_distances is None
                    and len(visited) > _LEAF_FRACTION_THRESHOLD * self._leaves
                ):
                    all_distances = _squared_distances(self._members, target)
                distances[len(visited) - len(leaves) : len(visited)] = (
                    _squared_distances(self._members.take(leaves, axis=1), target)
                    if all_distances is None
                    else all_distances.take(leaves, axis=0)
                )
            pending = distances[: len(visited)].ravel()
            if (
                visited
                and (
                    is_ready := pending
                    <= (lower_bounds[frontier[0]] if frontier else np.inf)
                ).any()
            ):
                yield self._numbers.take(visited, axis=0).ravel()[is_ready], pending[
                    is_ready
                ]
                pending[is_ready] = np.nan


def _squared_distances(coords: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return squared distances of shape (leaf, point) from coordinates of shape (dimension, leaf, point)."""
    deltas = coords - target[:, None, None]
    return np.einsum("dlp,dlp->lp", deltas, deltas)


def _iter_distance_batches(
    distances: np.ndarray, mask: np.ndarray, batch_offsets: list[int]
) -> Iterator[tuple[np.ndarray, float]]:
    """Split the sorted distances at `batch_offsets` and yield each batch's selected positions and minimum distance.

    The minimum is over the whole batch. Batches in which `mask` selects nothing are skipped.
    """
    selected, order = np.flatnonzero(mask), None
    if len(selected) <= _FEW_POINTS_THRESHOLD and all(
        np.count_nonzero(distances == dist) == 1 for dist in distances[selected]
    ):
        selected = selected[distances[selected].argsort()]
        ranks = [np.count_nonzero(distances < dist) for dist in distances[selected]]
    else:
        order = distances.argsort()
        ranks = np.flatnonzero(mask[order])
        selected = order[ranks]
    selected_offsets = np.searchsorted(ranks, batch_offsets).tolist()
    for offset, start, end in zip(
        batch_offsets, selected_offsets, selected_offsets[1:]
    ):
        if start < end:
            yield selected[start:end], (
                np.partition(distances, offset)[offset]
                if order is None
                else distances[order[offset]]
            )
