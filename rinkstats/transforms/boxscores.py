"""Extract games and skater and goalie stat lines from box scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from rinkstats.functions.labels import DEFAULT_LABELS, Labels
from rinkstats.functions.lists import concat_arrays
from rinkstats.functions.parsing import parse_ice_time_seconds, parse_iso_date
from rinkstats.operators.upsert import get_latest_records
from rinkstats.sources.feed_schemas import (
    AWAY_GOALIES,
    AWAY_SKATERS,
    GOALIE_LISTS,
    SKATER_LISTS,
)

# Predicate for box scores that produce a row in the games table.
IS_FINISHED = """
    game_date IS NOT NULL AND last_period_type IS NOT NULL
    AND home_team_abbrev IS NOT NULL AND away_team_abbrev IS NOT NULL"""


def project_boxscores(boxscore_feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Project every box score to one array per lineup field, away players before home players.

    Using parallel arrays instead of an array of player structs allows column pruning, so a query
    scans and shuffles only the fields it uses.
    """
    return boxscore_feed.select(
        expr("id AS game_id"),
        expr("ingest_seq AS box_seq"),
        parse_iso_date("gameDate").alias("game_date"),
        expr("homeTeam.abbrev AS home_team_abbrev"),
        expr("awayTeam.abbrev AS away_team_abbrev"),
        expr("gameOutcome.lastPeriodType AS last_period_type"),
        size(concat_arrays(*AWAY_SKATERS, field="playerId")).alias("away_skaters"),
        concat_arrays(*SKATER_LISTS, field="playerId").alias("skater_ids"),
        concat_arrays(*SKATER_LISTS, field="toi").alias("toi"),
        concat_arrays(*SKATER_LISTS, field="sog").alias("shots"),
        concat_arrays(*SKATER_LISTS, field="plusMinus").alias("plus_minus"),
        size(concat_arrays(*AWAY_GOALIES, field="playerId")).alias("away_goalies"),
        concat_arrays(*GOALIE_LISTS, field="playerId").alias("goalie_ids"),
        concat_arrays(*GOALIE_LISTS, field="starter").alias("started"),
        concat_arrays(*GOALIE_LISTS, field="saves").alias("saves"),
        concat_arrays(*GOALIE_LISTS, field="goalsAgainst").alias("goals_allowed"),
        concat_arrays(*GOALIE_LISTS, field="shotsAgainst").alias("shots_against"),
        *extra_cols,
    )


def get_latest_boxscores(boxscore_feed: DataFrame) -> DataFrame:
    """Return the latest box score for each game, including unfinished games."""
    return get_latest_records(
        project_boxscores(boxscore_feed), ["game_id"], ["box_seq"]
    )


def extract_games(
    boxscores_df: DataFrame, labels: Labels = DEFAULT_LABELS
) -> DataFrame:
    """Return the games that have a valid date, both teams and an outcome.

    ``ot`` is true for any non-regulation ending, including shootouts. Scores are null because box
    scores do not include the final score.
    """
    last_period_type = col("last_period_type")
    return boxscores_df.filter(IS_FINISHED).select(
        "game_id",
        "game_date",
        "home_team_abbrev",
        "away_team_abbrev",
        expr("int(NULL) AS home_score"),
        expr("int(NULL) AS away_score"),
        (~last_period_type.isin(*labels.regulation)).alias("ot"),
        last_period_type.isin(*labels.shootout).alias("shootout"),
    )


def _explode_lineup(
    boxscores_df: DataFrame, ids_col: str, away_count_col: str
) -> DataFrame:
    """Explode ``ids_col``, keeping each player's last entry with its index (``place``) and team."""
    return (
        boxscores_df.selectExpr("*", f"reverse({ids_col}) AS last_first")
        .selectExpr("*", f"posexplode({ids_col}) AS (place, player_id)")
        .filter("array_position(last_first, player_id) = size(last_first) - place")
        .selectExpr(
            "*",
            f"if(place < {away_count_col}, away_team_abbrev, home_team_abbrev) AS team_abbrev",
        )
    )


def build_skater_is_home_expr(player_expr: str) -> str:
    """Build a SQL predicate for whether a skater is on the home team; null if not in the lineup."""
    return _build_is_home_expr(player_expr, "skater_ids", "away_skaters")


def build_goalie_is_home_expr(player_expr: str) -> str:
    """Build a SQL predicate for whether a goalie is on the home team; null if not in the lineup."""
    return _build_is_home_expr(player_expr, "goalie_ids", "away_goalies")


def _build_is_home_expr(player_expr: str, ids_col: str, away_count_col: str) -> str:
    return f"size({ids_col}) - nullif(array_position(reverse({ids_col}), {player_expr}), 0) >= {away_count_col}"


def skater_lines(boxscores_df: DataFrame) -> DataFrame:
    """Return one row per game and skater, with ice time in seconds, shots, plus-minus and team."""
    return _explode_lineup(boxscores_df, "skater_ids", "away_skaters").select(
        "player_id",
        "game_id",
        parse_ice_time_seconds("toi[place]").alias("toi"),
        expr("coalesce(shots[place], 0) AS shots"),
        expr("coalesce(plus_minus[place], 0) AS plus_minus"),
        "team_abbrev",
    )


def extract_goalie_lines(boxscores_df: DataFrame) -> DataFrame:
    """Return one row per game and goalie, including backups who did not play."""
    return _explode_lineup(boxscores_df, "goalie_ids", "away_goalies").selectExpr(
        "player_id",
        "game_id",
        "coalesce(started[place], false) AS started",
        "coalesce(saves[place], 0) AS saves",
        "coalesce(goals_allowed[place], 0) AS goals_allowed",
        "coalesce(shots_against[place], 0) AS shots_against",
        "team_abbrev",
    )


def lineups(boxscores_df: DataFrame) -> DataFrame:
    """Return the player, game and team for every skater and goalie stat line in a single pass."""
    stacked_df = boxscores_df.selectExpr(
        "game_id",
        "home_team_abbrev",
        "away_team_abbrev",
        "stack(2, skater_ids, away_skaters, goalie_ids, away_goalies) AS (ids, away_count)",
    )
    return _explode_lineup(stacked_df, "ids", "away_count").select(
        "player_id", "game_id", "team_abbrev"
    )
