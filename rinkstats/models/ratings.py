"""Ratings adjusted for opponent strength.

Matchups are pre-aggregated per pair of opponents, so the cost of an iteration does not depend on
how often each pair met.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, trunc

from rinkstats.operators.network import PartitionedGraph
from rinkstats.reports.games import game_scores, unpivot_games_by_team
from rinkstats.tables import Tables

ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 32
ELO_SCALE = 400
ADJUSTMENT_ITERATIONS = 10
FACEOFF_ITERATIONS = 20

_TEAM_EDGE_COLUMNS = {"team_abbrev": "node", "opponent": "neighbour"}


def team_elo(tables: Tables) -> DataFrame:
    """Compute Elo ratings from decided games, updated weekly by mean actual minus expected wins."""
    return elo_ratings(game_scores(tables))


def elo_ratings(scores: DataFrame) -> DataFrame:
    """Compute :func:`team_elo` ratings from any subset of the game scores."""
    edges = (
        unpivot_games_by_team(scores)
        .filter("won OR lost")
        .withColumnsRenamed(_TEAM_EDGE_COLUMNS)
        .groupBy("node", "neighbour", trunc("game_date", "week").alias("week"))
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
    )
    expected_wins = f"games / (1 + pow(10, (theirs - own) / {ELO_SCALE}))"
    updated_rating = expr(
        f"max(own) + coalesce({ELO_K_FACTOR} * sum(wins - {expected_wins}) / sum(games), 0)"
    )
    with PartitionedGraph(edges) as graph:
        # Safe to collect: there are at most 53 weeks per year of games.
        weeks = sorted(
            row.week for row in graph.links.select("week").distinct().collect()
        )
        ratings = graph.start(lit(ELO_INITIAL_RATING))
        for week in weeks:
            ratings = graph.step(ratings, updated_rating, only=col("week") == week)
        ratings = graph.settle(ratings)
    game_counts = graph.links.groupBy("node").agg(F.sum("games").alias("games"))
    return game_counts.join(ratings, "node").selectExpr(
        "node AS team_abbrev", "games", "value AS rating"
    )


def team_adjusted_scoring(
    tables: Tables, iterations: int = ADJUSTMENT_ITERATIONS
) -> DataFrame:
    """Rate each team's ``attack`` and ``defence`` as multiples of the mean score.

    Lower defence is better. The two ratings are fitted alternately. A prior of one average game
    per team keeps both positive and shrinks the ratings of teams with few games.
    """
    edges = (
        unpivot_games_by_team(game_scores(tables))
        .withColumnsRenamed(_TEAM_EDGE_COLUMNS)
        .groupBy("node", "neighbour")
        .agg(
            count("*").alias("games"),
            F.sum("goals_for").alias("scored"),
            F.sum("goals_against").alias("conceded"),
        )
    )
    with PartitionedGraph(edges) as graph:
        # With no goals the ratings are undefined: the mean is null and the result is empty.
        mean_score_sql = "nullif(try_divide(sum(scored), sum(games)), 0)"
        mean_score = lit(graph.links.selectExpr(mean_score_sql).first()[0]).cast(
            "double"
        )
        expected_goals = mean_score * expr("1 + sum(games * theirs)")
        defence = graph.start(lit(1.0))
        for _ in range(iterations):
            attack = graph.step(
                defence, (F.sum("scored") + mean_score) / expected_goals
            )
            defence = graph.step(
                attack,
                (F.sum("conceded") + mean_score) / expected_goals,
                expr("sum(games) AS games"),
                expr("max(own) AS attack"),
            )
        ratings = graph.settle(defence).filter(mean_score.isNotNull())
    return ratings.selectExpr(
        "node AS team_abbrev", "games", "attack", "value AS defence"
    )


def faceoff_strength(
    matchups: DataFrame, iterations: int = FACEOFF_ITERATIONS
) -> DataFrame:
    """Fit Bradley-Terry faceoff strengths, where ``s`` beats ``t`` with odds of ``s`` to ``t``.

    Each player gets a prior of one win and one loss against an opponent of strength 1, which keeps
    the strength of a winless player positive.
    """
    edges = matchups.selectExpr(
        """stack(2, player_a, player_b, a_wins, player_b, player_a, b_wins)
           AS (node, neighbour, wins)""",
        "a_wins + b_wins AS faceoffs",
    )
    updated_strength = expr(
        "(sum(wins) + 1) / (2 / (max(own) + 1) + sum(faceoffs / (own + theirs)))"
    )
    totals = [expr("sum(faceoffs) AS faceoffs"), expr("sum(wins) AS wins")]
    with PartitionedGraph(edges) as graph:
        strengths = graph.start(lit(1.0))
        for _ in range(iterations):
            strengths = graph.step(strengths, updated_strength, *totals)
        strengths = graph.settle(strengths)
    return strengths.selectExpr(
        "node AS player_id", "faceoffs", "wins", "value AS strength"
    )
