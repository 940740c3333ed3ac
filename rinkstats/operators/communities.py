"""Detect small communities in many independent weighted networks by greedy modularity merging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from rinkstats.operators.joins import broadcast_if_small, lookup_join
from rinkstats.operators.stack import union_by_name
from rinkstats.operators.upsert import get_latest_records
from rinkstats.session import materialize, stage

# Positive if the edge weight between two communities exceeds that expected from their degrees,
# in which case merging them increases the network's modularity.
_MODULARITY_GAIN = "double(weight) * total - double(a.degree) * b.degree"


def detect_communities(node_edges: DataFrame, max_size: int) -> DataFrame:
    """Return each ``(network, node)`` with the sorted ``members`` of its community.

    ``node_edges`` has one row per ``network`` and unordered pair ``(a, b)``, with a ``weight``.
    Nodes start as singleton communities. Each iteration merges pairs that are each other's best
    match, until no merge increases modularity while staying within ``max_size`` members.
    """
    node_edges = materialize(node_edges)
    degrees = materialize(
        node_edges.selectExpr("network", "explode(array(a, b)) AS node", "weight")
        .groupBy("network", "node")
        .agg(F.sum("weight").alias("degree"))
    )
    total_degrees = degrees.groupBy("network").agg(F.sum("degree").alias("total"))
    num_nodes = degrees.count()
    edges = lookup_join(
        node_edges, broadcast_if_small(total_degrees, num_nodes), ["network"]
    )
    for endpoint in ("a", "b"):
        singletons = degrees.selectExpr(
            "network",
            f"node AS {endpoint}",
            "struct(array(node) AS members, degree) AS community",
        )
        edges = edges.join(
            broadcast_if_small(singletons, num_nodes), ["network", endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("community", endpoint)

    communities = [degrees.selectExpr("network", "array(node) AS members")]
    while True:
        edges = materialize(
            edges.filter(f"size(a.members) + size(b.members) <= {max_size}")
        )
        merges = stage(_find_mutual_best_merges(edges))
        num_merge_rows = merges.count()
        if num_merge_rows == 0:
            break
        communities.append(merges.select("network", "merged.members"))
        edges = _contract_edges(edges, broadcast_if_small(merges, num_merge_rows))

    memberships = union_by_name(communities).selectExpr("*", "explode(members) AS node")
    return get_latest_records(memberships, ["network", "node"], ["size(members)"])


def _find_mutual_best_merges(edges: DataFrame) -> DataFrame:
    """Map each side of a merge, keyed by minimum member (``leader``), to the ``merged`` community."""
    # Both endpoints rank an edge identically, so each network's best edge is always mutual,
    # which guarantees progress.
    best_edges = (
        edges.filter(f"{_MODULARITY_GAIN} > 0")
        .selectExpr("*", "explode(array(a.members[0], b.members[0])) AS leader")
        .groupBy("network", "leader")
        .agg(
            expr(
                f"max(struct({_MODULARITY_GAIN} AS gain, xxhash64(a, b) AS tiebreak, a, b)) AS choice"
            )
        )
    )
    return (
        best_edges.groupBy("network", "choice.a", "choice.b")
        .count()
        .filter("count = 2")
        .selectExpr(
            "network",
            "explode(array(a.members[0], b.members[0])) AS leader",
            "struct(sort_array(concat(a.members, b.members)) AS members,"
            " a.degree + b.degree AS degree) AS merged",
        )
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            edges.withColumn("leader", expr(f"{endpoint}.members[0]"))
            .join(merges, ["network", "leader"], "left")
            .withColumn(endpoint, coalesce("merged", endpoint))
            .drop("leader", "merged")
        )
    return (
        edges.filter("a != b")
        .groupBy(
            "network",
            "total",
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
