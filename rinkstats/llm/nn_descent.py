"""Near-duplicate embedding detection using NN-descent (Dong, Charikar and Li, 2011).

Identical vectors are first deduplicated into one *node*. A *link* is an edge whose cosine
similarity meets the threshold. Every node keeps a list of its nearest neighbours so far, seeded
from the leaves of random-projection trees. Each round compares every node's neighbours with one
another and adds random candidates from new trees. A *saturated* list, one that contains only links,
doubles in capacity. The search stops once it finds almost no new links between unsaturated nodes
and a brute-force audit meets the target recall. Both criteria are evaluated per degree bucket, so
dense clusters cannot mask poor results on isolated pairs.

A dense cluster of near-duplicates is never materialized as pairs. Links that overflow the maximum
list capacity are reduced to a spanning forest, which preserves connectivity. A node with such a
list is then compared with every node outside its component that an angular bound cannot prune, and
components are merged on the links found. Finally, it is compared with its whole component, tile by
tile, to count its links exactly.
"""

import warnings
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from rinkstats.llm.arrays import lists, find_run_offsets
from rinkstats.llm.batches import (
    Batches,
    columns,
    broadcast_with_code,
    slices,
    rebatch_by_key,
    with_arrow_columns,
)
from rinkstats.llm.tiles import TILE_KEY, assign_tiles, assign_bipartite_tiles
from rinkstats.llm.workspace import workspace
from rinkstats.operators.graph import connected_components
from rinkstats.operators.joins import lookup_join, never_broadcast
from rinkstats.session import stage

_EDGE_SCHEMA = "node bigint, neighbour bigint, cosine double, spanning boolean"
_TREE_DEPTH = 62
# A degree bucket has converged once at most this fraction of its links is new.
_CONVERGENCE_THRESHOLD = 0.001
# Margin in radians added to angular bounds, well above the rounding error of arccos.
_ANGLE_TOLERANCE = 1e-5
# Maximum blocks per side of a centre-by-node tile. Larger tiles reduce replication of both sides.
_SCREEN_BLOCKS = 8
_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    " AND exists(embedding, x -> x != 0)"
)


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Vectors with cosine similarity of at least ``threshold`` are linked.

    The other fields tune the search. Neighbour lists grow from ``neighbours`` to
    ``max_neighbours``. The recall audit compares ``audit_size`` unsaturated nodes, and as many
    saturated ones, with all other nodes. Exact comparisons process ``block_size`` nodes at a time.
    """

    threshold: float = 0.95
    neighbours: int = 8
    max_neighbours: int = 32
    trees: int = 6
    leaf_size: int = 128
    target_recall: float = 0.99
    audit_size: int = 2000
    max_rounds: int = 10
    block_size: int = 2048


class _AuditSample(NamedTuple):
    """An audited node's true ``degree`` and its number of links with a saturated endpoint."""

    degree: int
    crowded: int


def find_near_duplicate_vectors(
    vectors: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Cosine similarity is computed in double precision, and no pair below the threshold is linked.
    ``component_id`` is the minimum id in the row's connected component, and the row with that id is
    kept. ``audited_recall`` is the fraction of the audited nodes' links counted in the result, for
    the stratum where it is lowest. A warning is issued if it is below the target, or if the search
    reaches ``max_rounds`` without converging.

    A vector that is null, empty, zero, or has a null or non-finite element has no links, and
    vectors of different dimensions are never linked. Every row counts as a vector, so duplicate
    rows link to each other. A row with a null id is kept only if every id in its component is null.
    Other columns are ignored.
    """
    digest_expr = (
        "struct(xxhash64(embedding) AS a, xxhash64(size(embedding), embedding) AS b)"
    )
    rows = vectors.selectExpr(
        "vec_id", "embedding", f"if({_IS_VALID_EMBEDDING}, {digest_expr}, NULL) digest"
    )
    with workspace(vectors.sparkSession) as persist_result:
        nodes = stage(
            rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                first("embedding").alias("vector"),
                F.min("vec_id").alias("least"),
                count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        links, audit_samples = _descend(nodes.select("node", "vector"), descent)
        spanning_edges = links.filter("spanning").selectExpr(
            "array(node, neighbour) AS members"
        )
        placed = stage(
            _with_active_flag(nodes, links)
            .join(connected_components(spanning_edges).drop("size"), "node", "left")
            .withColumn("component", coalesce("component", "node"))
        )
        merged_nodes = _merge_linked_components(placed, descent)
        link_counts = stage(_count_links(merged_nodes, links, descent))
        recall = _estimate_recall(
            audit_samples, _collect_audited_degrees(audit_samples, link_counts)
        )
        if recall < descent.target_recall:
            warnings.warn(
                f"NN-descent ended at an audited recall of {recall:.3f}", stacklevel=2
            )
        component_ids = merged_nodes.groupBy("component").agg(
            F.min("least").alias("component_id")
        )
        node_results = lookup_join(
            merged_nodes.select("node", "component"), component_ids, ["component"]
        )
        node_results = node_results.join(link_counts.drop("degree"), "node", "left")
        results_by_digest = nodes.drop("vector").join(node_results, "node", "left")
        return persist_result(
            lookup_join(rows, results_by_digest, ["digest"]).selectExpr(
                "vec_id",
                "nvl(copies - 1, 0) + nvl(n_links, 0) AS n_links",
                "coalesce(component_id, least, vec_id) AS component_id",
                "vec_id <=> coalesce(component_id, least, vec_id) AS kept",
                f"double({recall}) AS audited_recall",
            )
        )


def _descend(
    nodes: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, dict[int, _AuditSample]]:
    """Run NN-descent and return the neighbour-list and ``spanning`` links, plus the audit samples.

    Links with a saturated endpoint are all found later, so only the others affect convergence.
    """
    initial_state = nodes.withColumn("floor", lit(-1.0))
    candidates = _tree_offers(initial_state, 0, descent).withColumn("new", lit(True))
    graph = stage(_select_nearest_edges(candidates, descent))
    converged = True
    for round_number in range(1, descent.max_rounds + 1):
        min_cosines = graph.filter("place = capacity").selectExpr(
            "node", "cosine AS floor"
        )
        state = nodes.join(min_cosines, "node", "left").fillna(-1.0, ["floor"])
        candidates = _generate_neighbour_candidates(graph, state, round_number, descent)
        candidates = candidates.union(
            _tree_offers(state, round_number, descent)
        ).withColumn("new", lit(True))
        known_edges = graph.withColumn("new", lit(False)).select(candidates.columns)
        graph = stage(_select_nearest_edges(candidates.union(known_edges), descent))
        degrees = _unsaturated_degrees(graph)
        if converged := _has_converged(degrees):
            audit_samples = _compute_audit_samples(
                _with_active_flag(nodes, graph), descent
            )
            saturated_counts = Counter(
                {node: sample.crowded for node, sample in audit_samples.items()}
            )
            if (
                _estimate_recall(
                    audit_samples,
                    saturated_counts + _collect_audited_degrees(audit_samples, degrees),
                )
                >= descent.target_recall
            ):
                return graph.filter("link"), audit_samples
    if not converged:
        warnings.warn(
            "NN-descent reached max_rounds while it still found links", stacklevel=3
        )
    return graph.filter("link"), _compute_audit_samples(
        _with_active_flag(nodes, graph), descent
    )


def _with_active_flag(nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Flag nodes as ``active`` if their neighbour list is saturated at maximum capacity."""
    active_nodes = graph.filter("active AND place = 1").select("node", "active")
    return nodes.join(active_nodes, "node", "left").fillna(False, ["active"])


def _unsaturated_degrees(graph: DataFrame) -> DataFrame:
    """Count each node's links that have no saturated endpoint, and how many of them are ``new``."""
    active_nodes = graph.filter("active AND place = 1").selectExpr("node AS neighbour")
    links = lookup_join(
        graph.filter("link AND NOT active"), active_nodes, ["neighbour"], "left_anti"
    )
    return links.groupBy("node").agg(
        count("*").alias("degree"), count_if("new").alias("new")
    )


def _has_converged(degrees: DataFrame) -> bool:
    """Return whether every degree bucket (1, 2-3, 4-7, etc.) has almost no new links."""
    new_fractions = degrees.groupBy(floor(log2("degree"))).agg(
        F.sum("new") / F.sum("degree")
    )
    return all(
        fraction <= _CONVERGENCE_THRESHOLD for _, fraction in new_fractions.collect()
    )


def _select_nearest_edges(candidates: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Keep each node's top ``capacity`` edges by rank (``place``), plus spanning forest edges."""
    node_window = Window.partitionBy("node")
    growth_factor = greatest(
        (count_if("link").over(node_window) + 1) / descent.neighbours, lit(1)
    )
    target_capacity = descent.neighbours * F.pow(2, ceil(log2(growth_factor)))
    return (
        candidates.repartition("node")
        .groupBy("node", "neighbour")
        .agg(
            F.max("cosine").alias("cosine"),
            bool_or("spanning").alias("spanning"),
            bool_and("new").alias("new"),
        )
        .withColumn("link", col("cosine") >= descent.threshold)
        .withColumn(
            "place", row_number().over(node_window.orderBy(desc("cosine"), "neighbour"))
        )
        .withColumn(
            "capacity", least(target_capacity.cast("int"), lit(descent.max_neighbours))
        )
        .withColumn(
            "active", count_if("link").over(node_window) >= descent.max_neighbours
        )
        .filter("place <= capacity OR spanning")
    )


def _generate_neighbour_candidates(
    graph: DataFrame, state: DataFrame, seed: int, descent: NNDescentConfig
) -> DataFrame:
    """Generate candidate edges by comparing each node's forward and reverse neighbours pairwise.

    A hub's incoming edges are resampled each round, which bounds both the size of a neighbourhood
    and the number of neighbourhoods a node belongs to.
    """
    sample_window = Window.partitionBy("neighbour").orderBy(
        xxhash64("node", "neighbour", lit(seed))
    )
    ranked_edges = graph.filter("place <= capacity").withColumn(
        "draw", row_number().over(sample_window)
    )
    endpoints = ranked_edges.filter(col("draw") <= 2 * descent.neighbours).selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, pivot)"
    )
    pivots = endpoints.groupBy("node").agg(collect_set("pivot").alias("pivots"))
    members = state.join(never_broadcast(pivots), "node").selectExpr(
        "explode(array_append(pivots, node)) AS pivot", *state.columns
    )

    def compare_neighbours(batches: Batches) -> Batches:
        for batch, group_offsets in rebatch_by_key(slices(batches, "vector"), "pivot"):
            yield _compute_candidate_edges(batch, group_offsets, descent)

    partitioned = members.repartition("pivot").sortWithinPartitions("pivot", "node")
    return partitioned.mapInArrow(compare_neighbours, _EDGE_SCHEMA)


def _tree_offers(state: DataFrame, seed: int, descent: NNDescentConfig) -> DataFrame:
    """Generate candidate edges by comparing the nodes in each random-projection tree leaf.

    A node's path encodes which side of each hyperplane it falls on. Sorting by path and splitting
    into equal-sized leaves adapts the tree depth to the data, however it is clustered.
    """

    def compute_paths(vectors: pa.ListArray) -> list[pa.ListArray]:
        paths = np.empty((len(vectors), descent.trees), np.int64)
        for indices, unit_vectors in _group_by_dimension(vectors):
            shape = (unit_vectors.shape[1], descent.trees * _TREE_DEPTH)
            sign_bits = (
                unit_vectors @ np.random.default_rng(seed).normal(size=shape) > 0
            )
            paths[indices] = sign_bits.reshape(len(indices), -1, _TREE_DEPTH) @ (
                1 << np.arange(_TREE_DEPTH)
            )
        return [lists(paths.ravel(), descent.trees * np.arange(len(vectors) + 1))]

    def compare_within_leaves(batches: Batches) -> Batches:
        for batch in batches:
            tree_offsets = find_run_offsets(*columns(batch, "length", "tree"))
            leaf_starts = [
                np.arange(start, end, descent.leaf_size)
                for start, end in pairwise(tree_offsets)
            ]
            yield _compute_candidate_edges(
                batch, np.concatenate([*leaf_starts, tree_offsets[-1:]]), descent
            )

    sort_cols = ["length", "tree", "path", "node"]
    node_paths = with_arrow_columns(
        state, ["vector"], compute_paths, "paths array<bigint>"
    ).selectExpr(
        "size(vector) AS length", "posexplode(paths) AS (tree, path)", *state.columns
    )
    partitioned = node_paths.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return partitioned.mapInArrow(compare_within_leaves, _EDGE_SCHEMA)


def _compute_candidate_edges(
    batch: pa.RecordBatch, group_offsets: np.ndarray, descent: NNDescentConfig
) -> pa.RecordBatch:
    """Return each group's neighbour-list candidates and a spanning forest of all its links."""
    (node_ids, min_cosines), group_edges = columns(batch, "node", "floor"), []
    for start, end in pairwise(group_offsets):
        unit_vectors = _normalize_vectors(batch["vector"][start:end])
        cosines = unit_vectors @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        top_cosines = np.sort(cosines)[:, ::-1][:, : descent.max_neighbours]
        cutoffs = np.clip(
            descent.threshold,
            top_cosines[:, -1],
            top_cosines[:, : descent.neighbours][:, -1],
        )
        is_spanning = _spanning_forest(cosines >= descent.threshold)
        is_candidate = cosines >= np.maximum(cutoffs, min_cosines[start:end])[:, None]
        src, dst = edge_idx = np.nonzero(is_candidate | is_spanning)
        group_edges.append(
            (
                node_ids[start + src],
                node_ids[start + dst],
                cosines[edge_idx],
                is_spanning[edge_idx],
            )
        )
    edges = [np.concatenate(column) for column in zip(*group_edges)]
    return pa.record_batch(edges, names=["node", "neighbour", "cosine", "spanning"])


def _spanning_forest(adjacency: np.ndarray) -> np.ndarray:
    """Return a mask of the edges from each node to its parent in a breadth-first search."""
    forest = np.zeros_like(adjacency)
    unvisited = adjacency.any(axis=1)
    while len(frontier := np.flatnonzero(unvisited)[:1]):
        while len(frontier):
            unvisited[frontier] = False
            next_frontier = np.flatnonzero(
                unvisited & adjacency[:, frontier].any(axis=1)
            )
            forest[
                next_frontier,
                frontier[adjacency[next_frontier][:, frontier].argmax(axis=1)],
            ] = True
            frontier = next_frontier
    return forest


def _compute_audit_samples(
    nodes: DataFrame, descent: NNDescentConfig
) -> dict[int, _AuditSample]:
    """Compute exact degrees for sampled ``active`` and inactive nodes, omitting unlinked ones."""
    saturated, unsaturated = (
        nodes.filter(condition).orderBy(xxhash64("vector")).limit(descent.audit_size)
        for condition in ("active", "NOT active")
    )
    sample = saturated.union(unsaturated).toArrow()
    (ids, active_flags), vectors = (
        columns(sample, "node", "active"),
        sample["vector"].combine_chunks(),
    )
    samples_by_dim = {
        matrix.shape[1]: (ids[idx], active_flags[idx], matrix)
        for idx, matrix in _group_by_dimension(vectors)
    }
    broadcast_samples = broadcast_with_code(nodes.sparkSession, samples_by_dim)

    def count_sample_links(batches: Batches) -> Batches:
        for batch in slices(batches, "vector"):
            node_ids, is_active = columns(batch, "node", "active")
            for indices, unit_vectors in _group_by_dimension(batch["vector"]):
                if unit_vectors.shape[1] in broadcast_samples.value:
                    sample_ids, sample_active, sample_vectors = broadcast_samples.value[
                        unit_vectors.shape[1]
                    ]
                    is_link = sample_vectors @ unit_vectors.T >= descent.threshold
                    is_link &= sample_ids[:, None] != node_ids[indices]
                    degrees = is_link.sum(axis=1)
                    saturated_counts = np.where(
                        sample_active,
                        degrees,
                        is_link[:, is_active[indices]].sum(axis=1),
                    )
                    counts = {
                        "node": sample_ids,
                        "degree": degrees,
                        "crowded": saturated_counts,
                    }
                    yield pa.record_batch(counts).filter(degrees > 0)

    partial_counts = nodes.mapInArrow(
        count_sample_links, "node bigint, degree bigint, crowded bigint"
    )
    totals = partial_counts.groupBy("node").sum("degree", "crowded")
    return {
        node: _AuditSample(degree, crowded)
        for node, degree, crowded in totals.collect()
    }


def _collect_audited_degrees(
    audit_samples: dict[int, _AuditSample], degrees: DataFrame
) -> Counter[int]:
    is_audited = array_contains(lit(np.fromiter(audit_samples, np.int64)), col("node"))
    return Counter(dict(degrees.filter(is_audited).select("node", "degree").collect()))


def _estimate_recall(
    audit_samples: dict[int, _AuditSample], degrees: Counter[int]
) -> float:
    """Return the lowest fraction of true links counted by ``degrees`` in any audit stratum.

    Nodes are stratified by the power of two of their true degree, and by whether they have a link
    with a saturated endpoint.
    """
    found, expected = Counter(), Counter()
    for node, sample in audit_samples.items():
        stratum = sample.degree.bit_length(), sample.crowded > 0
        found[stratum] += degrees[node]
        expected[stratum] += sample.degree
    return min(
        (found[stratum] / expected[stratum] for stratum in expected), default=1.0
    )


def _merge_linked_components(placed: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return the nodes with components merged so no ``active`` node has a cross-component link."""
    active_nodes = placed.filter("active")
    if active_nodes.isEmpty():
        return placed
    blocks = stage(_split_into_blocks(active_nodes, descent))
    candidates = stage(
        _find_block_candidates(blocks.filter("node = group"), placed, descent)
    )
    if candidates.isEmpty():
        return placed
    merged = connected_components(
        _find_cross_component_links(blocks, candidates, descent)
    )
    component_mapping = merged.selectExpr("node AS component", "component AS merged")
    remapped = lookup_join(placed, component_mapping, ["component"])
    return stage(
        remapped.withColumn("component", coalesce("merged", "component")).drop("merged")
    )


def _split_into_blocks(crowded: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Split each component's nodes into blocks, using each block's first node as its ``group`` id.

    That node's row holds the block's ``centre`` and ``reach``, which is cos(angular radius +
    threshold angle). By the triangle inequality, a vector with a lower cosine similarity to the
    centre cannot link to any node in the block.
    """

    def compute_bounds(batches: Batches) -> Batches:
        for batch, block_offsets in rebatch_by_key(
            slices(batches, "vector"), "component", "block"
        ):
            centres = [None] * len(batch)
            cosine_bounds = np.zeros(len(batch))
            for start, end in pairwise(block_offsets):
                unit_vectors = _normalize_vectors(batch["vector"][start:end])
                vector_sum = unit_vectors.sum(axis=0)
                norm = np.linalg.norm(vector_sum)
                centres[start] = vector_sum / norm if norm > 1 else unit_vectors[0]
                radius = np.arccos(
                    np.clip((unit_vectors @ centres[start]).min(), -1, 1)
                )
                angle = radius + np.arccos(descent.threshold) + _ANGLE_TOLERANCE
                cosine_bounds[start] = np.cos(angle) if angle < np.pi else -np.inf
            group_ids = np.repeat(
                batch["node"].to_numpy()[block_offsets[:-1]], np.diff(block_offsets)
            )
            yield (
                batch.select(node_cols)
                .append_column("group", pa.array(group_ids))
                .append_column("centre", pa.array(centres, pa.list_(pa.float64())))
                .append_column("reach", pa.array(cosine_bounds))
            )

    node_cols = ["node", "component", "vector"]
    component_sizes = crowded.groupBy("component").count()
    members = lookup_join(crowded, component_sizes, ["component"], "inner").selectExpr(
        *node_cols, f"pmod(xxhash64(node), ceil(count / {descent.block_size})) AS block"
    )
    partitioned = members.repartition("component", "block")
    schema = f"{members.select(node_cols).schema.toDDL()}, group bigint, centre array<double>"
    return partitioned.sortWithinPartitions("component", "block", "node").mapInArrow(
        compute_bounds, f"{schema}, reach double"
    )


def _find_block_candidates(
    centres: DataFrame, placed: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Pair each node with every block (``group``) in another component that it could link to."""

    def filter_by_bound(batches: Batches) -> Batches:
        for blocks, nodes in _split_active_passive(batches):
            block_ids, block_components, cosine_bounds = columns(
                blocks, "node", "component", "reach"
            )
            unit_centres = _normalize_vectors(blocks["centre"])
            chunk_size = max(descent.block_size**2 // len(blocks), 1)
            for start in range(0, len(nodes), chunk_size):
                chunk = nodes.slice(start, chunk_size).select(node_cols)
                within_bound = (
                    _normalize_vectors(chunk["vector"]) @ unit_centres.T
                    >= cosine_bounds
                )
                pairs = np.argwhere(
                    within_bound
                    & (chunk["component"].to_numpy()[:, None] != block_components)
                )
                for offset in range(0, len(pairs), descent.block_size):
                    node_idx, block_idx = pairs[offset : offset + descent.block_size].T
                    yield chunk.take(node_idx).append_column(
                        "group", pa.array(block_ids[block_idx])
                    )

    node_cols = ["node", "component", "vector"]
    members = placed.selectExpr(
        "size(vector) AS group", "false AS active", *node_cols
    ).unionByName(
        centres.selectExpr(
            "size(centre) AS group", "true AS active", "* EXCEPT (group, vector)"
        ),
        allowMissingColumns=True,
    )
    tile_size = min(
        max(centres.count(), descent.block_size), _SCREEN_BLOCKS * descent.block_size
    )
    tiles = (
        assign_bipartite_tiles(members, tile_size)
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
    )
    return tiles.mapInArrow(
        filter_by_bound, f"{placed.select(node_cols).schema.toDDL()}, group bigint"
    )


def _find_cross_component_links(
    blocks: DataFrame, candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return component pairs (``members``) with a link from a block to one of its candidates."""

    def compare_tiles(batches: Batches) -> Batches:
        for block_rows, candidate_rows in _split_active_passive(batches):
            is_link = (
                _normalize_vectors(block_rows["vector"])
                @ _normalize_vectors(candidate_rows["vector"]).T
                >= descent.threshold
            )
            dst_components = np.unique(
                candidate_rows["component"].to_numpy()[is_link.any(axis=0)]
            )
            src_components = np.full_like(
                dst_components, block_rows["component"][0].as_py()
            )
            yield pa.record_batch({"home": src_components, "reached": dst_components})

    members = blocks.selectExpr(*candidates.columns, "true AS active").union(
        candidates.withColumn("active", lit(False))
    )
    tiles = (
        assign_bipartite_tiles(members, descent.block_size)
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
    )
    component_edges = tiles.mapInArrow(compare_tiles, "home bigint, reached bigint")
    return component_edges.selectExpr("array(home, reached) AS members")


def _split_active_passive(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the active and passive rows of each tile as separate batches."""
    for batch, tile_offsets in rebatch_by_key(slices(batches, "vector"), *TILE_KEY):
        (is_active,) = columns(batch, "active")
        for start, end in pairwise(tile_offsets):
            tile = batch[start:end]
            yield tile.filter(is_active[start:end]), tile.filter(~is_active[start:end])


def _count_links(
    nodes: DataFrame, links: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Count each node's links to other nodes (``degree``) and to their input rows (``n_links``).

    Links with an ``active`` endpoint are counted exactly; the rest come from the neighbour lists.
    """

    def count_tile_links(batches: Batches) -> Batches:
        for batch, tile_offsets in rebatch_by_key(slices(batches, "vector"), *TILE_KEY):
            node_ids, copies, block_ids, low, high = columns(
                batch, "node", "copies", "block", "low", "high"
            )
            link_counts, degrees = np.zeros((2, len(batch)), np.int64)
            for start, end in pairwise(tile_offsets):
                unit_vectors = _normalize_vectors(batch["vector"][start:end])
                is_diagonal = low[start] == high[start]
                low_idx = np.flatnonzero(block_ids[start:end] == low[start])
                high_idx = np.flatnonzero(block_ids[start:end] == high[start])
                is_link = (
                    unit_vectors[low_idx] @ unit_vectors[high_idx].T
                    >= descent.threshold
                )
                is_link = np.triu(is_link, 1) if is_diagonal else is_link
                link_counts[start + low_idx] += is_link @ copies[start + high_idx]
                link_counts[start + high_idx] += copies[start + low_idx] @ is_link
                degrees[start + low_idx] += is_link.sum(axis=1)
                degrees[start + high_idx] += is_link.sum(axis=0)
            yield pa.record_batch(
                {"node": node_ids, "copies": link_counts, "degree": degrees}
            )

    members = nodes.selectExpr(
        "component group", "node", "vector", "copies", "active", "1 weight"
    )
    tiles = (
        assign_tiles(members, descent.block_size)
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
    )
    inactive_nodes = nodes.filter("NOT active")
    inactive_links = links.join(inactive_nodes, "node", "left_semi").join(
        inactive_nodes.selectExpr("node AS neighbour", "copies"), "neighbour"
    )
    return (
        tiles.mapInArrow(count_tile_links, "node bigint, copies bigint, degree bigint")
        .union(inactive_links.selectExpr("node", "copies", "1 AS degree"))
        .groupBy("node")
        .agg(F.sum("copies").alias("n_links"), F.sum("degree").alias("degree"))
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize equal-length vectors into a matrix, scaling first to avoid over/underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, _normalize_vectors(vectors.take(indices))
