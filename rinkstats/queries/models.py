"""Rating, network and machine learning queries, computed directly from the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rinkstats.models import forecasts, networks, ratings, season_odds, styles
from rinkstats.queries.inputs import MID_SEASON, feed_tables
from rinkstats.queries.reports import faceoff_matchups


def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating after the last week."""
    return ratings.team_elo(feed_tables(spark, data_dir))


def team_adjusted_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's opponent-adjusted attack and defence ratings."""
    return ratings.team_adjusted_scoring(feed_tables(spark, data_dir))


def faceoff_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater's opponent-adjusted faceoff strength."""
    return ratings.faceoff_strength(faceoff_matchups(spark, data_dir))


def assist_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's PageRank in the assist graph."""
    return networks.assist_network_rank(feed_tables(spark, data_dir))


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the graph linking players who shared a lineup."""
    return networks.teammate_groups(feed_tables(spark, data_dir))


def teammate_distance(
    spark: SparkSession, data_dir: str, origin: int | None = None
) -> DataFrame:
    """Return each player's degrees of separation from ``origin`` (default: lowest player id)."""
    return networks.teammate_distance(feed_tables(spark, data_dir), origin)


def scoring_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each team's lines and power-play units from the players who combine on goals."""
    return networks.scoring_units(feed_tables(spark, data_dir))


def similar_skaters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar skaters for each regular skater."""
    return styles.similar_skaters(feed_tables(spark, data_dir))


def skater_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each regular skater to one of five playing-style clusters."""
    return styles.skater_role_clusters(feed_tables(spark, data_dir))


def position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each regular skater as forward or defence from their playing style."""
    return styles.position_model(feed_tables(spark, data_dir))


def home_win_model(
    spark: SparkSession, data_dir: str, split: date = MID_SEASON
) -> DataFrame:
    """Predict the home win probability for each decided game on or after ``split``."""
    return forecasts.home_win_model(feed_tables(spark, data_dir), split)


def points_projection(
    spark: SparkSession, data_dir: str, split: date = MID_SEASON
) -> DataFrame:
    """Return each skater's projected points per game from ``split`` onward."""
    return forecasts.points_projection(feed_tables(spark, data_dir), split)


def division_odds(
    spark: SparkSession, data_dir: str, day: date = MID_SEASON
) -> DataFrame:
    """Return each team's expected final points and division title probability as of ``day``."""
    return season_odds.division_odds(feed_tables(spark, data_dir), day)
