"""Exact k-nearest-neighbour search for low-dimensional points, without a cross join.

1. Duplicates of each vector are capped, so repeated points cannot skew a task.
2. A k-d tree fitted on a bounded sample partitions the space into cells with equal point counts.
3. Each point gets a search radius, computed in its own cell, guaranteed to hold enough neighbours.
4. Every cell within that radius is searched, and the nearest candidates are kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import col, expr, row_number

from rinkstats.operators import split_tree
from rinkstats.operators.joins import lookup_join, never_broadcast
from rinkstats.session import materialize

cloudpickle.register_pickle_by_value(split_tree)

MIN_CELL_POINTS = 500
MAX_CELL_POINTS = 100_000
# Together these limit the sample to about a million points.
_MAX_DEPTH = 15
_SAMPLED_PER_CELL = 32

_CELL_POINT_SCHEMA = "cell int, id long, vector array<double>"
_CELL_QUERY_SCHEMA = f"{_CELL_POINT_SCHEMA}, radius double, resident boolean"


def nearest_neighbours(
    points: DataFrame, k: int, min_cell_points: int = MIN_CELL_POINTS
) -> DataFrame:
    """Return the ``k`` nearest other points for each ``(id, vector)`` by Euclidean ``distance``.

    ``place`` ranks each point's neighbours from 1, by distance and then by ``neighbour`` id.
    """
    points = materialize(points.select("id", "vector"))
    # A search also returns the point itself. Duplicates beyond k + 1 can never be neighbours.
    search_k = k + 1
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    search_points = materialize(
        points.withColumn("copy", duplicate_rank).filter(col("copy") <= search_k)
    )

    candidates = _find_candidate_neighbours(
        search_points.drop("copy"), _fit_cells(search_points, min_cell_points), search_k
    )
    distance_window = Window.partitionBy("id").orderBy("distance", "neighbour")
    neighbours_by_vector = (
        candidates.withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= search_k)
        .groupBy("id")
        .agg(expr("sort_array(collect_list(struct(distance, neighbour))) AS nearest"))
        .join(never_broadcast(search_points.filter("copy = 1")), "id")
        .select("vector", "nearest")
    )
    neighbours_sql = f"slice(filter(nearest, other -> other.neighbour != id), 1, {k})"
    return (
        lookup_join(points, never_broadcast(neighbours_by_vector), ["vector"])
        .selectExpr("id", f"posexplode({neighbours_sql}) AS (place, other)")
        .selectExpr("id", "place + 1 AS place", "other.neighbour", "other.distance")
    )


def _fit_cells(points: DataFrame, min_cell_points: int) -> split_tree.SplitTree:
    point_count = points.count()
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    cell_count = max(
        1,
        min(parallelism, point_count // min_cell_points),
        point_count // MAX_CELL_POINTS,
    )
    depth = min((cell_count - 1).bit_length(), _MAX_DEPTH)
    if depth == 0:
        return split_tree.fit_tree(np.empty((0, 1)), depth)
    fraction = min(1.0, _SAMPLED_PER_CELL * 2**depth / point_count)
    sample = [
        row.vector for row in points.select("vector").sample(fraction, seed=0).collect()
    ]
    return split_tree.fit_tree(np.array(sample), depth)


def _find_candidate_neighbours(
    points: DataFrame, tree: split_tree.SplitTree, k: int
) -> DataFrame:
    """Return ``(id, neighbour, distance)`` candidates that include each point's ``k`` nearest."""

    def extract_vectors(data: pa.Table | pa.RecordBatch) -> np.ndarray:
        return pc.list_flatten(data["vector"]).to_numpy().reshape(len(data), -1)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indices, cell_ids = split_tree.leaves_within(
                tree, extract_vectors(batch), np.zeros(len(batch))
            )
            yield batch.take(indices).add_column(
                0, "cell", pa.array(cell_ids, pa.int32())
            )

    def build_cell_queries(cell: pa.Table) -> pa.Table:
        vectors = extract_vectors(cell)
        radii = split_tree.covering_radii(vectors, k)
        indices, cell_ids = split_tree.leaves_within(tree, vectors, radii)
        return (
            cell.take(indices)
            .set_column(0, "cell", pa.array(cell_ids, pa.int32()))
            .append_column("radius", pa.array(radii[indices]))
            .append_column("resident", pa.array(cell_ids == cell["cell"][0].as_py()))
        )

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        ids, radii, is_local = (
            cell[name].to_numpy() for name in ("id", "radius", "resident")
        )
        vectors = extract_vectors(cell)
        local_ids = ids[is_local]
        matches = split_tree.nearest_within(vectors, radii, vectors[is_local], k)
        return pa.concat_tables(
            pa.table(
                {
                    "id": ids[query_indices],
                    "neighbour": local_ids[point_indices],
                    "distance": distances,
                }
            )
            for query_indices, point_indices, distances in matches
        )

    def group_by_cell(df: DataFrame) -> GroupedData:
        # Use one task per cell: the search is too CPU-intensive to let Spark size tasks by bytes.
        return df.repartitionById(2**tree.depth, "cell").groupBy("cell")

    queries = group_by_cell(
        points.mapInArrow(assign_cells, _CELL_POINT_SCHEMA)
    ).applyInArrow(build_cell_queries, _CELL_QUERY_SCHEMA)
    return group_by_cell(queries).applyInArrow(
        search_cell, "id long, neighbour long, distance double"
    )
