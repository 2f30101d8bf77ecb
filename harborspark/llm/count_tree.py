"""An R-tree over count vectors for finding candidates in a set similarity search.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The sum
of the element-wise minima of two vectors is an upper bound on the overlap of their sets. Replacing
one vector with the upper corner of a bounding box gives a bound for every set inside the box.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from harborspark.llm.arrays import run_offsets

FAN_OUT = 16
GROUPS_PER_TOKEN = 2


def is_similar(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, percent: int
) -> np.ndarray:
    """Check whether Jaccard similarity is at least ``percent``, using integer arithmetic."""
    return 100 * overlap >= percent * (size_sum - overlap)


class CountTree:
    """Index of hashed token sets. ``sizes`` may include tokens omitted as unique to one set."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        num_buckets = GROUPS_PER_TOKEN * sum(map(len, sets)) // len(sets) + 1
        counts = [
            np.bincount((tokens % num_buckets).view(np.int64), minlength=num_buckets)
            for tokens in sets
        ]
        points = np.array(counts)
        self._points = points.astype(np.min_scalar_type(points.max()))
        self._sizes = sizes
        self._order = _bulk_load_order(self._points, np.arange(len(sets)))
        upper_corners = self._points[self._order]
        min_sizes = sizes[self._order]
        self._levels = [(upper_corners, min_sizes)]
        while len(upper_corners) > FAN_OUT:
            starts = np.arange(0, len(upper_corners), FAN_OUT)
            upper_corners = np.maximum.reduceat(upper_corners, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            self._levels.append((upper_corners, min_sizes))

    def search(
        self, query: int, percent: int, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return indices in ``candidate_mask`` that pass the overlap bound for set ``query``."""
        point = self._points[query]
        size = self._sizes[query]
        leaves = np.flatnonzero(candidate_mask[self._order])
        for height, (upper_corners, min_sizes) in reversed(
            list(enumerate(self._levels))
        ):
            ancestors = leaves // FAN_OUT**height
            offsets = run_offsets(ancestors)
            boxes = ancestors[offsets[:-1]]
            max_overlap = np.minimum(upper_corners[boxes], point).sum(
                axis=1, dtype=np.int64
            )
            may_match = is_similar(max_overlap, size + min_sizes[boxes], percent)
            leaves = leaves[may_match.repeat(np.diff(offsets))]
        return self._order[leaves]


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    components: np.ndarray,
    is_left: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield verified pairs of similar sets that form a spanning forest over ``components``.

    Sets marked ``is_left`` are compared with the rest, or with each other if all are marked.
    Already connected pairs are skipped, so a group of near duplicates takes linear time.
    """
    tree = CountTree(sets, sizes)
    components = components.copy()
    is_right = is_left.copy() if is_left.all() else ~is_left
    for left in np.flatnonzero(is_left):
        is_right[left] = False
        candidate_mask = is_right & (components != components[left])
        for right in (
            tree.search(left, percent, candidate_mask) if candidate_mask.any() else ()
        ):
            if components[right] == components[left]:
                continue
            overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            if is_similar(overlap, sizes[left] + sizes[right], percent):
                components[components == components[right]] = components[left]
                yield left, right


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points top-down by bisecting the highest-variance dimension at a node boundary."""
    if len(indices) <= FAN_OUT:
        return indices
    split_dim = np.argmax(points[indices].var(axis=0, dtype=np.float32))
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    subtree_size = FAN_OUT
    while subtree_size * FAN_OUT < len(indices):
        subtree_size *= FAN_OUT
    split_index = subtree_size * max(round(len(indices) / subtree_size / 2), 1)
    return np.concatenate(
        [_bulk_load_order(points, part) for part in np.split(indices, [split_index])]
    )
