"""Queries that return the flattened rows the loads extract from feeds, without writing them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rinkstats.operators import upsert
from rinkstats.plans.checkpoints import read_checkpoint
from rinkstats.queries.inputs import (
    MID_SEASON,
    SEASON,
    TODAY,
    feed_tables,
    read_seed_table,
)
from rinkstats.sources.feed_schemas import (
    GAME_FEEDS,
    ROSTER_FEED,
    SCHEDULE_FEED,
    TEAM_FEED,
)
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.table_schemas import LAST_UPDATE, PLAYERS, TEAMS
from rinkstats.transforms import bundles, players, schedule, teams


def project_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each team in the team feed."""
    return teams.get_latest_teams(Feeds(spark, data_dir).read(TEAM_FEED))


def roster_players(
    spark: SparkSession, data_dir: str, season: str = SEASON
) -> DataFrame:
    """Return the players on the latest roster of each team in the team feed."""
    feeds = Feeds(spark, data_dir)
    rosters = players.get_latest_rosters(
        feeds.read(ROSTER_FEED), feeds.read(TEAM_FEED), season
    )
    return players.extract_roster_players(rosters)


def profile_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid profile for each player."""
    return feed_tables(spark, data_dir).players


def project_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished games with their overtime and shootout flags."""
    return feed_tables(spark, data_dir).games


def games_before_cutoff(
    spark: SparkSession, data_dir: str, today: date = MID_SEASON
) -> DataFrame:
    """Return finished games dated before the backfill cutoff."""
    return feed_tables(spark, data_dir).games.filter(bundles.is_before_yesterday(today))


def skater_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box-score stats per skater and game."""
    return feed_tables(spark, data_dir).skater_lines


def skater_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box-score stats and play-by-play counts per skater and game."""
    return feed_tables(spark, data_dir).skater_game_stats


def goalie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stats per goalie and game."""
    return feed_tables(spark, data_dir).goalie_game_stats


def extract_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goals from the latest stories."""
    return feed_tables(spark, data_dir).goals


def extract_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary and secondary assists from the latest stories."""
    return feed_tables(spark, data_dir).assists


def unnest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play from the latest play-by-play documents."""
    return feed_tables(spark, data_dir).plays


def pending_games(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the games that the next refresh must load, by date."""
    checkpoint = read_checkpoint(read_seed_table(spark, data_dir, LAST_UPDATE))
    return schedule.pending_games(
        Feeds(spark, data_dir).read(SCHEDULE_FEED), checkpoint, today
    )


def game_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's load status and the sequence numbers of its three current documents."""
    games = bundles.game_bundles(*map(Feeds(spark, data_dir).read, GAME_FEEDS))
    return games.select("game_id", *bundles.SEQUENCE_COLUMNS, "status")


def upsert_replace(
    spark: SparkSession, data_dir: str, season: str = SEASON
) -> DataFrame:
    """Dry-run the roster load: upsert into the stored players, replacing matched rows entirely."""
    stored = read_seed_table(spark, data_dir, PLAYERS)
    return upsert.upsert_replace(
        stored, roster_players(spark, data_dir, season), PLAYERS.key
    )


def upsert_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a league realignment: upsert team attributes, preserving the stored logos."""
    stored = read_seed_table(spark, data_dir, TEAMS)
    return upsert.upsert_update(
        stored, project_teams(spark, data_dir).drop("logo_url"), TEAMS.key
    )
