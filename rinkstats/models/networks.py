"""Player network analysis based on assists and shared lineups.

Lineups are never expanded into teammate pairs, so a 20-player lineup needs 20 edges instead of 190.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, struct, when

from rinkstats.operators.communities import detect_communities
from rinkstats.operators.graph import connected_components, hop_distances, page_rank
from rinkstats.operators.joins import lookup_within_document
from rinkstats.reports.scoring import explode_scoring_credits, scoring_pairs
from rinkstats.session import materialize
from rinkstats.tables import Tables

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85
SKATERS_ON_ICE = 5


def assist_network_rank(tables: Tables) -> DataFrame:
    """Rank playmakers by PageRank over scorer-to-assister edges weighted by goals."""
    edges = scoring_pairs(tables).selectExpr(
        "scorer_id AS source", "assister_id AS target", "goals AS weight"
    )
    return page_rank(edges, RANK_ITERATIONS, RANK_DAMPING).withColumnRenamed(
        "node", "player_id"
    )


def teammate_groups(tables: Tables) -> DataFrame:
    """Find the connected components of the teammate graph, labelled by minimum player id."""
    return connected_components(_get_lineup_members(tables)).selectExpr(
        "node AS player_id", "component AS group_id", "size AS group_size"
    )


def teammate_distance(tables: Tables, origin: int | None = None) -> DataFrame:
    """Return each player's shortest-path distance from ``origin`` in the teammate graph.

    ``origin`` defaults to the minimum player id. The distance is null for unreachable players.
    """
    return hop_distances(_get_lineup_members(tables), origin).withColumnRenamed(
        "node", "player_id"
    )


def _get_lineup_members(tables: Tables) -> DataFrame:
    """Collect each lineup's ``members``, an array bounded by the size of one box score.

    A player with a null team forms a singleton lineup.
    """
    singleton_key = expr("if(team_abbrev IS NULL, player_id, NULL) AS alone")
    lineups = tables.lineups.groupBy("game_id", "team_abbrev", singleton_key)
    return lineups.agg(expr("sort_array(collect_set(player_id)) AS members")).select(
        "members"
    )


def scoring_units(tables: Tables) -> DataFrame:
    """Detect each team's lines and power-play units: up to five skaters who often score together.

    Returns one row per team, ``situation`` (``power_play`` or ``regular``) and skater who combined
    with a teammate on a goal in that situation. A unit is labelled by its minimum player id.
    ``links`` is the skater's weighted degree; ``links_in_unit`` includes only edges within the unit.
    """
    edges = materialize(_build_scoring_edges(tables))
    unit_pairs = detect_communities(edges, SKATERS_ON_ICE).withColumn(
        "other", explode("members")
    )
    directed_edges = edges.selectExpr(
        "network", "stack(2, a, b, b, a) AS (node, other)", "weight"
    )
    return (
        directed_edges.join(unit_pairs, ["network", "node", "other"], "full")
        .groupBy("network", "node")
        .agg(
            expr("max(members) AS members"),
            expr("sum(weight) AS links"),
            expr(
                "coalesce(sum(weight) FILTER (WHERE members IS NOT NULL), 0) AS links_in_unit"
            ),
        )
        .selectExpr(
            "network.*",
            "members[0] AS unit_id",
            "size(members) AS unit_size",
            "node AS player_id",
            "links",
            "links_in_unit",
        )
    )


def _build_scoring_edges(tables: Tables) -> DataFrame:
    """Build teammate edges weighted by goal count, with one network per team and situation.

    A goal links its scorer to each assisting teammate, regardless of the number of assists.
    """
    teams = tables.skater_lines.select("game_id", "player_id", "team_abbrev")
    is_power_play = tables.labels.strength_flags()["power_play"]
    situation = when(is_power_play, "power_play").otherwise("regular")
    return (
        lookup_within_document(
            explode_scoring_credits(tables.goals_with_assists),
            teams,
            "game_id",
            "player_id",
        )
        .filter("team_abbrev IS NOT NULL")
        .withColumn("network", struct("team_abbrev", situation.alias("situation")))
        .groupBy("game_id", "goal_id", "network")
        .agg(
            expr("max(if(scored, player_id, NULL)) AS scorer"),
            expr("collect_set(player_id) AS skaters"),
        )
        .selectExpr("network", "scorer", "explode(skaters) AS helper")
        .filter("helper != scorer")
        .selectExpr(
            "network", "least(scorer, helper) AS a", "greatest(scorer, helper) AS b"
        )
        .groupBy("network", "a", "b")
        .agg(count("*").alias("weight"))
    )
