"""Game-level reports. No feed provides a goal's team, so it comes from the scorer's stat line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, collect_list, expr, row_number, struct

from rinkstats.operators.joins import join_unnested, lookup_within_document
from rinkstats.tables import Tables


def get_goals_with_team(tables: Tables) -> DataFrame:
    """Return goals with the scorer's ``team_abbrev``; ``dressed`` is null without a stat line."""
    stat_lines = tables.skater_lines.selectExpr(
        "game_id", "player_id", "team_abbrev", "true AS dressed"
    )
    return lookup_within_document(tables.goals, stat_lines, "game_id", "player_id")


def _build_games_with_goals(tables: Tables, *goal_columns: str) -> DataFrame:
    """Return games with scores, ``winner`` and a ``goals`` array bounded by one game story."""
    goal_struct = struct(*goal_columns, "team_abbrev", "dressed")
    goals_by_game = (
        get_goals_with_team(tables)
        .groupBy("game_id")
        .agg(collect_list(goal_struct).alias("goals"))
    )
    return (
        join_unnested(
            tables.games.drop("home_score", "away_score"), goals_by_game, ["game_id"]
        )
        .withColumn("goals", expr("coalesce(goals, array())"))
        .selectExpr(
            "*",
            "size(filter(goals, goal -> goal.team_abbrev = home_team_abbrev)) AS home_score",
            "size(filter(goals, goal -> goal.team_abbrev = away_team_abbrev)) AS away_score",
            "size(filter(goals, goal -> goal.dressed IS NULL)) AS unassigned_goals",
        )
        .withColumn(
            "winner",
            expr("""CASE WHEN home_score > away_score THEN home_team_abbrev
                        WHEN away_score > home_score THEN away_team_abbrev END"""),
        )
    )


def game_scores(tables: Tables) -> DataFrame:
    """Return the scores and winner of each finished game; ``winner`` is null for ties."""
    return _build_games_with_goals(tables).drop("shootout", "goals")


def game_winning_goals(tables: Tables) -> DataFrame:
    """Return each game's winning goal: the winner's first to exceed the loser's final score."""
    games = _build_games_with_goals(
        tables, "period", "time_in_period", "goal_id", "player_id"
    )
    goal_order_window = Window.partitionBy("game_id").orderBy(
        "period", asc_nulls_last("time_in_period"), "goal_id"
    )
    return (
        games.selectExpr(
            "game_id", "winner", "least(home_score, away_score) AS conceded", "goals"
        )
        .selectExpr("game_id", "winner", "conceded", "inline_outer(goals)")
        .filter("team_abbrev = winner")
        .withColumn("number", row_number().over(goal_order_window))
        .filter("number = conceded + 1")
        .select("game_id", "winner", "goal_id", "player_id", "period")
    )


def with_opposing_goalies(
    df: DataFrame, goalie_lines: DataFrame, *columns: str
) -> DataFrame:
    """Add ``opposing``, an array of the opposing goalies' ``columns``; null teams never match."""
    goalies_by_game = goalie_lines.groupBy("game_id").agg(
        collect_list(struct("team_abbrev", *columns)).alias("goalies")
    )
    return join_unnested(df, goalies_by_game, ["game_id"]).selectExpr(
        "* EXCEPT (goalies)",
        "filter(coalesce(goalies, array()), line -> line.team_abbrev != team_abbrev) AS opposing",
    )


def goal_goalies(tables: Tables) -> DataFrame:
    """Attribute each goal to a goalie when exactly one opposing goalie allowed any goals."""
    goalies_scored_on = tables.goalie_game_stats.filter("goals_allowed > 0")
    return with_opposing_goalies(
        get_goals_with_team(tables), goalies_scored_on, "player_id"
    ).selectExpr(
        "goal_id",
        "team_abbrev AS scoring_team",
        "size(opposing) AS candidates",
        "if(size(opposing) = 1, opposing[0].player_id, NULL) AS goalie_id",
    )


def unpivot_games_by_team(scores: DataFrame) -> DataFrame:
    """Unpivot :func:`game_scores` to one row per game and team, where the two teams differ."""
    unpivot_expr = """
        stack(2,
            home_team_abbrev, away_team_abbrev, home_score, away_score,
            away_team_abbrev, home_team_abbrev, away_score, home_score
        ) AS (team_abbrev, opponent, goals_for, goals_against)"""
    return (
        scores.filter("home_team_abbrev != away_team_abbrev")
        .selectExpr("game_id", "game_date", "ot", unpivot_expr)
        .selectExpr(
            "*", "goals_for > goals_against AS won", "goals_for < goals_against AS lost"
        )
    )
