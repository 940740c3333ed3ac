"""NumPy k-d tree routines that each nearest-neighbour search task runs on its cell of points.

This module is pickled by value and sent to executors, so it must not import other library modules.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

_LEAF_POINTS = 128
_QUERY_BATCH_SIZE = 20_000
# Radii are scaled by this factor so that rounding errors cannot exclude a point on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-9


class SplitTree(NamedTuple):
    """A complete k-d tree in heap order: node ``i`` has children ``2i`` and ``2i + 1``."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray


def fit_tree(points: np.ndarray, depth: int) -> SplitTree:
    """Fit a k-d tree using median splits, preferring axes with high spread and a balanced split."""
    axes = np.zeros(2**depth, dtype=int)
    thresholds = np.full(2**depth, np.inf)
    points_by_node = {1: points}
    for node in range(1, 2**depth):
        node_points = points_by_node.pop(node)
        if len(node_points):
            medians = np.median(node_points, axis=0)
            # Fall back to the mean if the median equals the maximum, as no point would lie above it.
            axis_thresholds = np.where(
                medians < node_points.max(axis=0), medians, node_points.mean(axis=0)
            )
            fraction_above = (node_points > axis_thresholds).mean(axis=0)
            axes[node] = np.argmax(
                node_points.std(axis=0) * fraction_above * (1 - fraction_above)
            )
            thresholds[node] = axis_thresholds[axes[node]]
        is_above = node_points[:, axes[node]] > thresholds[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            node_points[~is_above],
            node_points[is_above],
        )
    return SplitTree(depth, axes, thresholds)


def leaves_within(
    tree: SplitTree, points: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(point indices, leaf indices)`` for every leaf that may overlap a point's radius."""
    indices = np.arange(len(points))
    nodes = np.ones(len(points), dtype=int)
    for _ in range(tree.depth):
        offsets = points[indices, tree.axes[nodes]] - tree.cuts[nodes]
        search_left = offsets <= radii[indices]
        search_right = offsets > -radii[indices]
        indices = np.concatenate([indices[search_left], indices[search_right]])
        nodes = np.concatenate([2 * nodes[search_left], 2 * nodes[search_right] + 1])
    order = np.argsort(nodes, kind="stable")
    return indices[order], nodes[order] - 2**tree.depth


def _rows_by_leaf(
    tree: SplitTree, points: np.ndarray, radii: np.ndarray
) -> list[np.ndarray]:
    indices, leaves = leaves_within(tree, points, radii)
    return np.split(indices, np.searchsorted(leaves, np.arange(1, 2**tree.depth)))


def _partition_into_leaves(points: np.ndarray) -> tuple[SplitTree, list[np.ndarray]]:
    tree = fit_tree(points, (len(points) // _LEAF_POINTS // 2).bit_length())
    return tree, _rows_by_leaf(tree, points, np.zeros(len(points)))


def _chunk_leaf(leaf: np.ndarray) -> list[np.ndarray]:
    """Split a leaf into chunks of bounded size, since tied coordinates can cause oversized leaves."""
    return np.array_split(leaf, len(leaf) // (4 * _LEAF_POINTS) + 1)


def _pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    coords_by_axis = zip(queries.T, points.T, strict=True)
    return np.sqrt(
        sum(np.subtract.outer(query, point) ** 2 for query, point in coords_by_axis)
    )


def covering_radii(points: np.ndarray, count: int) -> np.ndarray:
    """Return a radius for each point guaranteed to contain ``count`` points, including itself."""
    radii = np.full(len(points), np.inf)
    if len(points) >= count:
        _, leaves = _partition_into_leaves(points)
        for chunk in chain.from_iterable(map(_chunk_leaf, leaves)):
            candidates = points[chunk] if len(chunk) >= count else points
            radii[chunk] = np.partition(
                _pairwise_distances(points[chunk], candidates), count - 1
            )[:, count - 1]
    return radii * _TOLERANCE_FACTOR


def nearest_within(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find up to ``count`` nearest points within each query's radius.

    Yields batches of ``(query indices, point indices, distances)``. Ties go to the lower point index.
    """
    tree, leaves = _partition_into_leaves(points)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        matches = []
        queries_by_leaf = _rows_by_leaf(tree, queries[batch], radii[batch])
        for leaf, batch_indices in zip(leaves, queries_by_leaf, strict=True):
            leaf_query_indices = batch_indices + start
            for chunk in _chunk_leaf(leaf):
                distances = _pairwise_distances(
                    queries[leaf_query_indices], points[chunk]
                )
                in_radius = np.nonzero(distances <= radii[leaf_query_indices, None])
                matches.append(
                    (
                        leaf_query_indices[in_radius[0]],
                        chunk[in_radius[1]],
                        distances[in_radius],
                    )
                )
        query_indices, point_indices, match_distances = map(
            np.concatenate, zip(*matches, strict=True)
        )
        order = np.lexsort((point_indices, match_distances, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_k = order[ranks < count]
        yield query_indices[top_k], point_indices[top_k], match_distances[top_k]
