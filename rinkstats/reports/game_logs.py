"""Skater game logs, point streaks and team splits."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rinkstats.operators.joins import join_unnested, lookup_within_document
from rinkstats.operators.ordered import OrderedGroups
from rinkstats.reports.scoring import aggregate_scoring_by_game
from rinkstats.tables import Tables

ROLLING_WINDOW_GAMES = 5


def with_game_date(stat_lines: DataFrame, tables: Tables) -> DataFrame:
    """Add ``game_date`` to the stat lines, keeping only those from finished games."""
    return join_unnested(
        stat_lines, tables.games.select("game_id", "game_date"), ["game_id"], "inner"
    )


def build_skater_game_logs(tables: Tables) -> DataFrame:
    """Return skater stat lines with that game's ``goals``, ``assists`` and ``points``."""
    scoring = aggregate_scoring_by_game(tables).select(
        "game_id", "player_id", "goals", "assists"
    )
    return (
        lookup_within_document(tables.skater_lines, scoring, "game_id", "player_id")
        .fillna(0, ["goals", "assists"])
        .withColumn("points", expr("goals + assists"))
    )


def _group_games_by_player(tables: Tables, *columns: str) -> OrderedGroups:
    games = with_game_date(build_skater_game_logs(tables), tables)
    player_games = games.select("player_id", "game_id", "game_date", *columns)
    return OrderedGroups.of(player_games, ["player_id"], ["game_date", "game_id"])


def _build_rolling_totals(games: WindowSpec) -> dict[str, Column]:
    rolling_window = games.rowsBetween(1 - ROLLING_WINDOW_GAMES, Window.currentRow)
    return {
        "last5_points": F.sum("points").over(rolling_window),
        "last5_shots": F.sum("shots").over(rolling_window),
    }


def skater_game_log(tables: Tables) -> DataFrame:
    """Return each skater's game log across teams, with cumulative points and rolling totals."""
    game_log = (
        _group_games_by_player(tables, "points", "shots")
        .with_lookback(ROLLING_WINDOW_GAMES - 1, _build_rolling_totals)
        .with_running_sums(game_number=lit(1), season_points=col("points"))
    )
    return game_log.rows.selectExpr(
        "player_id",
        "game_id",
        "game_date",
        "int(game_number) AS game_number",
        "points",
        "season_points",
        "last5_points",
        "last5_shots",
    )


def point_streaks(tables: Tables) -> DataFrame:
    """Return each skater's longest point streak, choosing the earliest on ties.

    Missed games do not end a streak. A streak is ``active`` if it includes the player's last game.
    """
    # Gaps and islands: each game without a point increments ``run``, so a streak shares one value.
    game_log = _group_games_by_player(tables, "points").with_running_sums(
        run=expr("int(points = 0)")
    )
    streaks = game_log.rows.groupBy("player_id", "run").agg(
        expr("count_if(points > 0) AS games"),
        expr("sum(points) AS points"),
        expr("min(game_date) FILTER (WHERE points > 0) AS start_date"),
        expr("max(game_date) AS end_date"),
    )
    longest_streaks = streaks.groupBy("player_id").agg(
        expr(
            "max_by(struct(run, games, points, start_date, end_date), (games, -run)) AS best"
        ),
        expr("max(run) AS last_run"),
    )
    return longest_streaks.filter("best.games > 0").selectExpr(
        "player_id",
        "best.games",
        "best.points",
        "best.start_date",
        "best.end_date",
        "best.run = last_run AS active",
    )


def player_team_splits(tables: Tables) -> DataFrame:
    """Aggregate totals by skater and team, so a traded player's stats are split across teams."""
    return (
        build_skater_game_logs(tables)
        .filter("team_abbrev IS NOT NULL")
        .groupBy("player_id", "team_abbrev")
        .agg(
            expr("count(*) AS games"),
            expr("sum(goals) AS goals"),
            expr("sum(assists) AS assists"),
            expr("sum(shots) AS shots"),
            expr("sum(plus_minus) AS plus_minus"),
            expr("sum(coalesce(toi, 0)) AS toi"),
        )
        .withColumn("points_per_60", expr("try_divide(3600 * (goals + assists), toi)"))
    )
