"""Streaming job queries, each run in an isolated warehouse until all available data is consumed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from rinkstats.queries.inputs import TODAY, create_warehouse
from rinkstats.queries.loads import load_report
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.table_schemas import (
    FETCH_VOLUME,
    LAST_UPDATE,
    PLAYERS,
    READY_GAMES,
)
from rinkstats.streaming import live, loads, monitors


def refresh_stream(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Stream the schedule up to yesterday and return the load report."""
    warehouse = create_warehouse(spark, data_dir, PLAYERS, LAST_UPDATE)
    yesterday = today - timedelta(days=1)
    loads.refresh_stream(
        Feeds(spark, data_dir), warehouse, yesterday
    ).awaitTermination()
    return load_report(warehouse)


def stream_player_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all streamed player profiles and return the players table."""
    warehouse = create_warehouse(spark, data_dir, PLAYERS)
    loads.stream_player_upserts(Feeds(spark, data_dir), warehouse).awaitTermination()
    return warehouse.read(PLAYERS)


def stream_play_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all play-by-play documents and return the live counters per game and player."""
    warehouse = create_warehouse(spark, data_dir)
    live.stream_play_counters(Feeds(spark, data_dir), warehouse).awaitTermination()
    return live.live_counters(warehouse)


def stream_scoring_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all game stories and return the live scoring table."""
    warehouse = create_warehouse(spark, data_dir)
    live.stream_scoring_totals(Feeds(spark, data_dir), warehouse).awaitTermination()
    return live.live_scoring(warehouse)


def stream_goal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all game stories and return the alerts, one per goal and scorer."""
    warehouse = create_warehouse(spark, data_dir)
    live.stream_goal_alerts(Feeds(spark, data_dir), warehouse).awaitTermination()
    return live.goal_alerts(warehouse)


def stream_game_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games whose final box score, plays and story have all arrived, with arrival times."""
    warehouse = create_warehouse(spark, data_dir)
    monitors.stream_game_bundles(Feeds(spark, data_dir), warehouse).awaitTermination()
    return warehouse.read(READY_GAMES)


def stream_fetch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume of box-score fetches."""
    warehouse = create_warehouse(spark, data_dir)
    monitors.stream_fetch_volume(Feeds(spark, data_dir), warehouse).awaitTermination()
    return warehouse.read(FETCH_VOLUME)
