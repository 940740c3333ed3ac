"""Intermediate results of the skater summary, for tracing how each metric is derived."""

from pyspark.sql import DataFrame, SparkSession

from rinkstats.queries.audits import play_credits
from rinkstats.queries.inputs import feed_tables
from rinkstats.reports import players, scoring

_PLAYER_GAME_KEY = ["game_id", "player_id"]
_PLAYER_COLUMNS = ["player_id", "first_name", "last_name"]


def lineup_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play credits that match a skater in the game's lineup."""
    return play_credits(spark, data_dir).filter("status = 'credited'").drop("status")


def game_faceoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return faceoff wins and losses per skater and game."""
    stats = feed_tables(spark, data_dir).skater_game_stats
    return stats.select(*_PLAYER_GAME_KEY, "faceoff_wins", "faceoff_losses")


def game_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits per skater and game."""
    return feed_tables(spark, data_dir).skater_game_stats.select(
        *_PLAYER_GAME_KEY, "hits"
    )


def game_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocked shots per skater and game."""
    return feed_tables(spark, data_dir).skater_game_stats.select(
        *_PLAYER_GAME_KEY, "blocks"
    )


def game_penalty_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return penalty minutes per skater and game."""
    return feed_tables(spark, data_dir).skater_game_stats.select(
        *_PLAYER_GAME_KEY, "penalty_minutes"
    )


def games_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games in which each skater has a stat line."""
    return players.compute_skater_totals(feed_tables(spark, data_dir)).select(
        "player_id", "games_played"
    )


def skater_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater's games, ice time, penalty minutes, faceoffs, shots, hits and blocks."""
    return players.compute_skater_totals(feed_tables(spark, data_dir))


def goal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's total goals."""
    return players.compute_goal_totals(feed_tables(spark, data_dir))


def special_teams_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's power-play and short-handed goal totals."""
    scorers = scoring.compute_scoring_totals(feed_tables(spark, data_dir)).filter(
        "goals > 0"
    )
    return scorers.select("player_id", "power_play_goals", "short_handed_goals")


def hattricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scorer's games with three or more goals."""
    scorers = scoring.compute_scoring_totals(feed_tables(spark, data_dir)).filter(
        "goals > 0"
    )
    return scorers.select("player_id", "hattricks")


def assists_with_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assist with the game, scorer and type of its goal."""
    return scoring.join_assists_to_goals(feed_tables(spark, data_dir))


def assist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total assists for each player with at least one."""
    players_with_assists = scoring.compute_scoring_totals(
        feed_tables(spark, data_dir)
    ).filter("assists > 0")
    return players_with_assists.select("player_id", "assists")


def special_teams_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return power-play and short-handed assist totals for each player with any assist."""
    players_with_assists = scoring.compute_scoring_totals(
        feed_tables(spark, data_dir)
    ).filter("assists > 0")
    return players_with_assists.select(
        "player_id", "power_play_assists", "short_handed_assists"
    )


def skaters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players in the summary, which excludes goalies and players with no position."""
    return players.filter_skaters(feed_tables(spark, data_dir).players)


def players_with_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players with their current team name, if known."""
    tables = feed_tables(spark, data_dir)
    enriched_players = players.with_team_name(tables.players, tables.teams)
    return enriched_players.select(*_PLAYER_COLUMNS, "current_team_abbrev", "team_name")


def players_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players with their skater totals, which are null for those who never played."""
    tables = feed_tables(spark, data_dir)
    return players.with_skater_totals(tables.players.select(*_PLAYER_COLUMNS), tables)


def players_with_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players with their goal count, defaulting to 0."""
    tables = feed_tables(spark, data_dir)
    return players.with_goals(tables.players.select(*_PLAYER_COLUMNS), tables)


def players_with_hattricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players with their hat trick count, defaulting to 0."""
    tables = feed_tables(spark, data_dir)
    return players.with_scoring_totals(tables.players, tables).select(
        *_PLAYER_COLUMNS, "hattricks"
    )
