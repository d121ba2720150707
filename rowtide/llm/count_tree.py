"""An R-tree over count vectors, used for set similarity search within a single task.

A set's count vector holds the number of its elements in each hash bucket. Within a bucket, two sets
share at most the smaller count, so the sum of the minima is an upper bound on their overlap. The bound
also holds for the upper corners of two bounding boxes, so all pairs between them can be pruned at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FAN_OUT = 4

# Approximate number of coordinates per batch when computing overlap bounds.
COORDINATES_PER_STEP = 1 << 21

PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def count_vector(hashes: np.ndarray, width: int) -> np.ndarray:
    """Count the hashes in each of `width` buckets, saturating at 255. `width` must be a power of two."""
    buckets = (hashes & np.uint64(width - 1)).astype(np.intp)
    return np.minimum(np.bincount(buckets, minlength=width), 255).astype(np.uint8)


def meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Return whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


@dataclass(frozen=True)
class _BoundingBoxes:
    """The bounding boxes at one tree level. `uncounted` is the number of elements lost to count saturation."""

    first_tile: np.ndarray
    last_tile: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    uncounted: np.ndarray
    corners: np.ndarray

    def parents(self) -> _BoundingBoxes:
        starts = np.arange(0, len(self.corners), FAN_OUT)
        corners = self.corners[::FAN_OUT].copy()
        for child in range(1, FAN_OUT):
            siblings = self.corners[child::FAN_OUT]
            corners[: len(siblings)] = np.maximum(corners[: len(siblings)], siblings)
        return _BoundingBoxes(
            np.minimum.reduceat(self.first_tile, starts),
            np.maximum.reduceat(self.last_tile, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.uncounted, starts),
            corners,
        )

    def close(
        self, a: np.ndarray, b: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter box pairs (`a <= b`) to those that may contain similar sets from the same tile."""
        passes_size_filter = meets_jaccard_threshold(
            np.minimum(self.largest[a], self.largest[b]),
            self.smallest[a] + self.smallest[b],
            threshold,
        )
        is_candidate = passes_size_filter & (self.last_tile[a] >= self.first_tile[b])
        a, b = a[is_candidate], b[is_candidate]
        max_overlap = np.minimum(self.corners[a], self.corners[b]).sum(
            axis=1, dtype=np.uint32
        )
        max_overlap = max_overlap + np.minimum(self.uncounted[a], self.uncounted[b])
        is_candidate = meets_jaccard_threshold(
            max_overlap, self.smallest[a] + self.smallest[b], threshold
        )
        return a[is_candidate], b[is_candidate]


class CountTree:
    """A packed R-tree over points sorted by tile and size. Only points in the same tile are paired."""

    def __init__(self, tiles: np.ndarray, sizes: np.ndarray, vectors: np.ndarray):
        uncounted = sizes - vectors.sum(axis=1, dtype=np.int64)
        self._levels = [_BoundingBoxes(tiles, tiles, sizes, sizes, uncounted, vectors)]
        while len(self._levels[-1].corners) > 1:
            self._levels.append(self._levels[-1].parents())

    def close_pairs(
        self, threshold: Fraction, pair_filter: PairFilter
    ) -> Iterator[tuple[int, int]]:
        """Yield the candidate pairs from `close_blocks` one at a time."""
        for a, b in self.close_blocks(threshold, pair_filter):
            yield from zip(a.tolist(), b.tolist())

    def close_blocks(
        self, threshold: Fraction, pair_filter: PairFilter
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Self-join the tree depth first, yielding batches of pairs that pass `pair_filter` and the overlap bound."""
        batch_size = max(1, COORDINATES_PER_STEP // self._levels[0].corners.shape[1])
        left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        stack = [(len(self._levels) - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
        while stack:
            height, a, b = stack.pop()
            if height == 0:
                mask = (a < b) & pair_filter(a, b)
                yield self._levels[0].close(a[mask], b[mask], threshold)
                continue
            a, b = self._levels[height].close(a, b, threshold)
            a, b = (a[:, None] * FAN_OUT + left_child).ravel(), (
                b[:, None] * FAN_OUT + right_child
            ).ravel()
            is_valid = (a <= b) & (b < len(self._levels[height - 1].corners))
            a, b = a[is_valid], b[is_valid]
            stack += [
                (height - 1, a[i : i + batch_size], b[i : i + batch_size])
                for i in range(0, len(a), batch_size)
            ]


def find_connected_components(
    tree: CountTree,
    labels: np.ndarray,
    sides: np.ndarray,
    threshold: Fraction,
    sets: Sequence[np.ndarray] | None,
) -> np.ndarray:
    """Map each label 0, 1, ... to the smallest label in its component, using union-find over candidate pairs.

    Points with the same label are known to be connected, and points on the same nonzero side are
    compared elsewhere. If `sets` is given, candidates are verified against their exact overlap.
    Already connected pairs are skipped, so near-duplicates cost about one check each.
    """
    parents = np.arange(labels.max() + 1)

    def compress_paths() -> np.ndarray:
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents[:] = grandparents
        return parents

    def find_root(label: int) -> int:
        while (parent := parents[label]) != label:
            parents[label], label = parents[parent], parent
        return label

    def needs_comparison(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        roots = compress_paths()[labels]
        return (roots[a] != roots[b]) & _is_eligible_pair(sides[a], sides[b])

    for a, b in tree.close_pairs(threshold, needs_comparison):
        root_a = find_root(labels[a])
        root_b = find_root(labels[b])
        if root_a != root_b and (
            sets is None or _verify_similarity(sets[a], sets[b], threshold)
        ):
            parents[max(root_a, root_b)] = min(root_a, root_b)
    return compress_paths()


def sum_neighbour_weights(
    tree: CountTree,
    weights: np.ndarray,
    sides: np.ndarray,
    threshold: Fraction,
    sets: Sequence[np.ndarray],
) -> np.ndarray:
    """Sum the `weights` of each point's similar neighbours. See `find_connected_components` for `sides`."""
    sizes = np.array([len(members) for members in sets])
    offsets = np.append(0, np.cumsum(sizes))
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    in_query = np.zeros(len(distinct), bool)
    totals = np.zeros(len(sets), np.int64)

    def count_overlaps(point: int, candidates: np.ndarray) -> np.ndarray:
        """Compute exact overlaps in one pass over the candidates' range, as they lie close together in the tree."""
        query = codes[offsets[point] : offsets[point + 1]]
        starts = offsets[candidates[0] : candidates[-1] + 2]
        in_query[query] = True
        overlaps = np.add.reduceat(
            in_query[codes[starts[0] : starts[-1]]],
            starts[:-1] - starts[0],
            dtype=np.int64,
        )
        in_query[query] = False
        return overlaps[candidates - candidates[0]]

    for a, b in tree.close_blocks(
        threshold, lambda a, b: _is_eligible_pair(sides[a], sides[b])
    ):
        order = np.lexsort((b, a))
        points, group_starts = np.unique(a[order], return_index=True)
        for point, candidates in zip(points, np.split(b[order], group_starts[1:])):
            neighbours = candidates[
                meets_jaccard_threshold(
                    count_overlaps(point, candidates),
                    sizes[point] + sizes[candidates],
                    threshold,
                )
            ]
            totals[point] += weights[neighbours].sum()
            totals[neighbours] += weights[point]
    return totals


def _is_eligible_pair(left_sides: np.ndarray, right_sides: np.ndarray) -> np.ndarray:
    return (left_sides != right_sides) | (left_sides == 0)


def _verify_similarity(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return meets_jaccard_threshold(overlap, len(left) + len(right), threshold)
