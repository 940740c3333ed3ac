"""Graph algorithms on DataFrames."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from rinkstats.operators.joins import broadcast_if_small, lookup_join, never_broadcast
from rinkstats.operators.network import PartitionedGraph, choose_partition_count
from rinkstats.operators.stack import union_by_name
from rinkstats.session import materialize, stage


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from ``(source, target, weight)`` edges.

    Scores sum to 1. A node distributes its score in proportion to its outgoing edge weights;
    a dangling node distributes it uniformly across all nodes.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup_join(
        edges, never_broadcast(out_weights), ["source"]
    ).selectExpr("target AS node", "source AS neighbour", "weight / outgoing AS share")
    with PartitionedGraph(transitions) as graph:
        num_nodes = max(graph.size, 1)
        scores = graph.start(lit(1 / num_nodes))
        incoming_score = damping * expr("coalesce(sum(share * theirs), 0)")
        for _ in range(iterations):
            propagated = graph.settle(graph.step(scores, incoming_score))
            # Uniformly redistribute the mass lost to damping and dangling nodes.
            residual_mass = 1 - (propagated.agg(F.sum("value")).first()[0] or 0)
            scores = propagated.withColumn(
                "value", col("value") + residual_mass / num_nodes
            )
    return scores.withColumnRenamed("value", "score")


def hop_distances(groups: DataFrame, origin: int | None = None) -> DataFrame:
    """Compute each ``node``'s shortest ``distance`` from ``origin`` (default: the minimum node).

    Two nodes are one hop apart if both are ``members`` of the same row of ``groups``. The distance
    is null for unreachable nodes. Uses breadth-first search and broadcasts the frontier when its
    row count is small, so only the members of adjacent groups are shuffled.
    """
    indexed_groups = materialize(
        groups.distinct().withColumn("group", monotonically_increasing_id())
    )
    min_node, num_memberships = indexed_groups.selectExpr(
        "min(array_min(members))", "sum(size(members))"
    ).first()
    nodes = indexed_groups.selectExpr("explode(members) AS node").distinct()
    cached_groups = indexed_groups.repartition(
        choose_partition_count(indexed_groups, num_memberships or 0), "group"
    ).persist()
    try:
        memberships = cached_groups.selectExpr("group", "explode(members) AS node")
        origin_rows = memberships.filter(
            col("node") == lit(min_node if origin is None else origin)
        )
        levels = [
            materialize(origin_rows.selectExpr("node", "0 AS distance").distinct())
        ]
        while frontier_size := levels[-1].count():
            frontier = broadcast_if_small(levels[-1], frontier_size)
            adjacent_groups = (
                memberships.join(frontier, "node")
                .select("group", "distance")
                .distinct()
            )
            neighbours = cached_groups.join(
                adjacent_groups.hint("shuffle_hash"), "group"
            ).selectExpr("explode(members) AS node", "distance + 1 AS distance")
            # Any neighbour that was already visited must be in the current or previous level.
            candidates = union_by_name([neighbours, *levels[-2:]])
            min_distances = candidates.groupBy("node").agg(
                F.min("distance").alias("distance")
            )
            levels.append(
                materialize(min_distances.filter(col("distance") == len(levels)))
            )
    finally:
        cached_groups.unpersist()
    return nodes.join(never_broadcast(union_by_name(levels)), "node", "left")


def connected_components(groups: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node (``component``) and ``size`` of its component.

    The ``members`` of each row of ``groups`` form a star around the minimum member. Each iteration
    contracts every node into the lowest-ranked of itself and its neighbours, then relabels the
    edges. Random ranks eliminate a constant fraction of the nodes each time, so even a long path
    takes a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    star_edges = materialize(
        groups.selectExpr("array_min(members) AS a", "explode(members) AS b").distinct()
    )
    edges, mappings = star_edges.filter("a != b"), []
    while num_edges := edges.count():
        # Reuse each ranking for two iterations so a star collapses regardless of its centre's rank.
        # The first ranking is by id, which immediately contracts each group to its minimum member.
        seed = len(mappings) // 2
        rank_sql = f"xxhash64(other, {seed})" if seed else "other"
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (old, other)"
        )
        representatives = candidates.groupBy("old").agg(
            expr(f"min_by(other, {rank_sql}) AS new")
        )
        mapping = _NodeMapping(materialize(representatives), most_rows=2 * num_edges)
        edges = stage(_normalize_edges(mapping.apply(mapping.apply(edges, "a"), "b")))
        mappings.append(mapping)

    # Compose the mappings in reverse order so each join is bounded by the size of its iteration.
    while len(mappings) > 1:
        later_mapping = mappings.pop()
        mappings[-1] = mappings[-1]._replace(
            names=later_mapping.apply(mappings[-1].names, "new")
        )
    labels = star_edges.selectExpr("b AS node", "b AS label").distinct()
    if mappings:
        labels = materialize(mappings[0].apply(labels, "label"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, never_broadcast(components), ["label"]).drop("label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


class _NodeMapping(NamedTuple):
    """Mapping from ``old`` to ``new`` ids for the nodes that still had edges in an iteration."""

    names: DataFrame
    most_rows: int

    def apply(self, df: DataFrame, column: str) -> DataFrame:
        lookup = self.names.selectExpr(f"old AS {column}", "new AS _new")
        joined = df.join(broadcast_if_small(lookup, self.most_rows), column, "left")
        return joined.withColumn(column, coalesce("_new", column)).drop("_new")
