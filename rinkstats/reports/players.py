"""Season reports with one row per player."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, lit, try_divide

from rinkstats.operators.joins import join_unnested, lookup_join
from rinkstats.operators.ordered import with_row_number
from rinkstats.reports.scoring import SCORING_TOTAL_COLUMNS, compute_scoring_totals
from rinkstats.tables import Tables

SUMMARY_COLUMNS = [
    "first_name",
    "last_name",
    "team_name",
    "position",
    "weight",
    "height",
    "games_played",
    "goals",
    "assists",
    "power_play_goals",
    "short_handed_goals",
    "power_play_assists",
    "short_handed_assists",
    "penalty_minutes",
    "faceoff_wins",
    "faceoff_losses",
    "hattricks",
    "shots_on_goal",
    "hits",
    "blocks",
]

# Maps each rate column to the SQL expression that is divided by games played.
_PER_GAME_SOURCE_COLUMNS = {
    "toi_per_game": "toi",
    "shots_per_game": "shots_on_goal",
    "hits_per_game": "hits",
    "blocks_per_game": "blocks",
    "penalty_minutes_per_game": "penalty_minutes",
    "faceoffs_per_game": "(faceoff_wins + faceoff_losses)",
}
PER_GAME_RATES = list(_PER_GAME_SOURCE_COLUMNS)


def get_player_by_id(players: DataFrame, player_id: int | str | None) -> DataFrame:
    """Return a player's first and last name, or no rows for an unknown, null or non-integer ID."""
    id_str = str(player_id).strip()
    parsed_id = lit(id_str if re.fullmatch(r"[+-]?[0-9]+", id_str) else None).try_cast(
        "bigint"
    )
    return players.filter(col("player_id") == parsed_id).select(
        "first_name", "last_name"
    )


def filter_skaters(players: DataFrame) -> DataFrame:
    """Filter out goalies and players with a null position."""
    return players.filter("position_code != 'G'")


def with_team_name(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the current team's ``team_name``, null for a player without a known team."""
    team_names = teams.selectExpr("team_abbrev AS current_team_abbrev", "team_name")
    return lookup_join(players, team_names, ["current_team_abbrev"])


def compute_skater_totals(tables: Tables) -> DataFrame:
    """Aggregate games played and stats per skater with at least one game, regardless of ice time."""
    return tables.skater_game_stats.groupBy("player_id").agg(
        expr("count(*) AS games_played"),
        expr("sum(coalesce(toi, 0)) AS toi"),
        expr("sum(penalty_minutes) AS penalty_minutes"),
        expr("sum(faceoff_wins) AS faceoff_wins"),
        expr("sum(faceoff_losses) AS faceoff_losses"),
        expr("sum(shots) AS shots_on_goal"),
        expr("sum(hits) AS hits"),
        expr("sum(blocks) AS blocks"),
    )


def with_skater_totals(players: DataFrame, tables: Tables) -> DataFrame:
    """Add :func:`compute_skater_totals`. Players who never played get 0 games and null totals."""
    return join_unnested(players, compute_skater_totals(tables), ["player_id"]).fillna(
        0, "games_played"
    )


def with_scoring_totals(players: DataFrame, tables: Tables) -> DataFrame:
    """Add goal, assist and hat trick totals, defaulting to 0."""
    return join_unnested(players, compute_scoring_totals(tables), ["player_id"]).fillna(
        0, SCORING_TOTAL_COLUMNS
    )


def build_summary_by_player_id(tables: Tables) -> DataFrame:
    """Build the unsorted :func:`player_summary` rows, including ``player_id``."""
    skaters = with_team_name(filter_skaters(tables.players), tables.teams)
    totals = with_scoring_totals(with_skater_totals(skaters, tables), tables)
    return totals.withColumnsRenamed(
        {"position_code": "position", "weight_lbs": "weight", "height_inches": "height"}
    ).select("player_id", *SUMMARY_COLUMNS)


def player_summary(tables: Tables) -> DataFrame:
    """Return each skater's bio and scoring, special-teams and physical totals, by goals descending.

    Players with the same name get separate rows. Summed game stats are null rather than 0 for a
    skater with no games.
    """
    sort_columns = [desc("goals"), "last_name", "first_name", "player_id"]
    return build_summary_by_player_id(tables).orderBy(*sort_columns).drop("player_id")


def compute_goal_totals(tables: Tables) -> DataFrame:
    """Count goals for each player who has scored."""
    return tables.goals.groupBy("player_id").agg(count("*").alias("goals"))


def with_goals(players: DataFrame, tables: Tables) -> DataFrame:
    """Add ``goals``, defaulting to 0 for players who never scored."""
    return join_unnested(players, compute_goal_totals(tables), ["player_id"]).fillna(
        0, "goals"
    )


def goal_leaderboard(tables: Tables) -> DataFrame:
    """Rank all skaters by goals descending, breaking ties by last name, first name and ID."""
    skater_names = filter_skaters(tables.players).select(
        "player_id", "first_name", "last_name"
    )
    scorers = with_goals(skater_names, tables).withColumn("fewer_goals", -col("goals"))
    ranked = with_row_number(
        scorers, ["fewer_goals", "last_name", "first_name", "player_id"], "place"
    )
    return ranked.select(
        "player_id", "place", "first_name", "last_name", "goals"
    ).orderBy("place")


def goalie_summary(tables: Tables) -> DataFrame:
    """Return each goalie's season totals and save percentage. Sums are null with no games."""
    goalies = with_team_name(tables.players.filter("position_code = 'G'"), tables.teams)
    totals = tables.goalie_game_stats.groupBy("player_id").agg(
        expr("count(*) AS games_dressed"),
        expr("count_if(started) AS starts"),
        expr("sum(saves) AS saves"),
        expr("sum(goals_allowed) AS goals_allowed"),
        expr("sum(shots_against) AS shots_against"),
    )
    goalie_names = goalies.select("player_id", "first_name", "last_name", "team_name")
    return (
        join_unnested(goalie_names, totals, ["player_id"])
        .fillna(0, ["games_dressed", "starts"])
        .withColumn("save_pct", try_divide("saves", "shots_against"))
    )


def skater_rates(tables: Tables) -> DataFrame:
    """Return per-game rates and faceoff win percentage for comparing skaters."""
    return compute_skater_totals(tables).selectExpr(
        "player_id",
        "games_played AS games",
        *[
            f"{total} / games_played AS {rate}"
            for rate, total in _PER_GAME_SOURCE_COLUMNS.items()
        ],
        "try_divide(faceoff_wins, faceoff_wins + faceoff_losses) AS faceoff_pct",
    )
