"""Brute-force reference implementations of the algorithms."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np


def find_nearest_neighbours(
    ids: Sequence[int], points: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield ``(id, rank, neighbour, distance)`` rows from an exhaustive k-nearest-neighbour search."""
    for point_id, point in zip(ids, points, strict=True):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != point_id
        ][:k]
        for rank, neighbour_index in enumerate(nearest, start=1):
            yield point_id, rank, ids[neighbour_index], float(
                distances[neighbour_index]
            )


def compute_hop_distances(
    source: int, groups: Sequence[Sequence[int]]
) -> dict[int, int]:
    """Return the BFS hop count to each reachable node, treating nodes in a group as adjacent."""
    adjacency = defaultdict(set)
    for members in groups:
        for member in members:
            adjacency[member].update(members)
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            neighbour for node in frontier for neighbour in adjacency[node]
        } - distances.keys()
        hops += 1
    return distances
