"""Partition pairwise comparisons within arbitrarily large groups into tasks of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from rinkstats.operators.joins import lookup_join

TILE_KEY = ["group", "low", "high"]


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate ``members`` (``group``, ``node``, ``weight``, ``active``) into block-pair tiles.

    A group's active and passive members are hashed separately into blocks of about
    ``block_weight``. Each pair with at least one active member is compared in the single tile whose
    ``low`` and ``high`` are their ``block`` numbers. Passive members need no comparison with each
    other, so no passive-passive tiles are generated.
    """
    block_counts = members.groupBy("group").agg(
        expr(f"ceil(sum(if(active, weight, 0)) / {block_weight}) AS active_blocks"),
        expr(f"ceil(sum(if(active, 0, weight)) / {block_weight}) AS passive_blocks"),
    )
    return (
        lookup_join(
            members, block_counts.filter("active_blocks > 0"), ["group"], "inner"
        )
        .selectExpr(
            "*",
            "if(active, 0, active_blocks)"
            " + pmod(xxhash64(node), if(active, active_blocks, passive_blocks)) AS block",
            "explode(sequence(0, active_blocks + if(active, passive_blocks, 0) - 1)) AS other",
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("active_blocks", "passive_blocks", "other")
    )


def assign_bipartite_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate ``members`` (``group``, ``node``, ``active``) into active-passive block-pair tiles.

    Each active-passive pair within a group appears in exactly one tile. ``low`` indexes the active
    blocks and ``high`` the passive ones. Every block has about ``block_size`` members.
    """
    block_counts = members.groupBy("group").agg(
        expr(f"ceil(count_if(active) / {block_size}) AS lows"),
        expr(f"ceil(count_if(NOT active) / {block_size}) AS highs"),
    )
    replicas = lookup_join(
        members, block_counts.filter("lows > 0 AND highs > 0"), ["group"], "inner"
    ).selectExpr(
        "* EXCEPT (lows, highs)",
        "pmod(xxhash64(group, node), if(active, lows, highs)) AS block",
        "explode(sequence(0, if(active, highs, lows) - 1)) AS other",
    )
    return replicas.selectExpr(
        "* EXCEPT (block, other)",
        "if(active, block, other) AS low",
        "if(active, other, block) AS high",
    )
