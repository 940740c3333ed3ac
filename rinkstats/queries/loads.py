"""Batch job queries, each run in an isolated warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rinkstats.operators.stack import union_by_name
from rinkstats.plans import checkpoints, dimensions, games, pruning, responses, results
from rinkstats.plans import season as seasons
from rinkstats.quality.constraints import get_tables_by_spec, column_profile
from rinkstats.quality.documents import document_list
from rinkstats.queries.inputs import (
    MID_SEASON,
    SEASON,
    TODAY,
    feed_tables,
    create_warehouse,
    read_seed_table,
)
from rinkstats.reports.loads import (
    game_contents,
    summarize_load_outcomes,
    refresh_backlog,
)
from rinkstats.reports.players import player_summary, build_summary_by_player_id
from rinkstats.session import new_scratch_path
from rinkstats.sources.csv_export import export_csv, read_csv_export
from rinkstats.sources.feed_schemas import SCHEDULE_FEED
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.table_schemas import (
    CORE_TABLES,
    GAMES,
    LAST_UPDATE,
    PLAYERS,
    TEAMS,
)
from rinkstats.sources.warehouse import Warehouse
from rinkstats.tables import FeedTables, StoredTables


def load_report(warehouse: Warehouse) -> DataFrame:
    """Summarize the stored data for each loaded game, with the checkpoint as ``last_date``."""
    stored_tables = StoredTables(warehouse)
    checkpoint = checkpoints.read_checkpoint(stored_tables.snapshot.read(LAST_UPDATE))
    return game_contents(stored_tables, with_known_players=True).withColumn(
        "last_date", lit(checkpoint)
    )


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the team list and return the teams table."""
    warehouse = create_warehouse(spark, data_dir, TEAMS)
    dimensions.load_teams(Feeds(spark, data_dir), warehouse)
    return warehouse.read(TEAMS)


def load_players(spark: SparkSession, data_dir: str, season: str = SEASON) -> DataFrame:
    """Load the season's rosters and return the players table."""
    warehouse = create_warehouse(spark, data_dir, PLAYERS)
    dimensions.load_players(Feeds(spark, data_dir), warehouse, season)
    return warehouse.read(PLAYERS)


def sync_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest profile of every player in a lineup and return the players table."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_warehouse(spark, data_dir, PLAYERS)
    dimensions.sync_players(feeds, warehouse, FeedTables(feeds).lineups)
    return warehouse.read(PLAYERS)


def backfill_season(
    spark: SparkSession, data_dir: str, season: str = SEASON, today: date = MID_SEASON
) -> DataFrame:
    """Backfill the season and return the load report."""
    warehouse = create_warehouse(spark, data_dir, PLAYERS)
    games.backfill_season(Feeds(spark, data_dir), warehouse, season, today)
    return load_report(warehouse)


def refresh_games(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Refresh games from the initial checkpoint and return the load report."""
    warehouse = create_warehouse(spark, data_dir, PLAYERS, LAST_UPDATE)
    games.refresh_games(Feeds(spark, data_dir), warehouse, today)
    return load_report(warehouse)


def read_checkpoint(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the initial checkpoint and the backlog of scheduled games since then."""
    checkpoint = checkpoints.read_checkpoint(
        read_seed_table(spark, data_dir, LAST_UPDATE)
    )
    return refresh_backlog(
        Feeds(spark, data_dir).read(SCHEDULE_FEED), checkpoint, today
    )


def advance_checkpoint(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run a refresh and return all checkpoints. Only the refresh job's checkpoint advances."""
    warehouse = create_warehouse(spark, data_dir, LAST_UPDATE)
    games.refresh_games(Feeds(spark, data_dir), warehouse, today)
    return warehouse.read(LAST_UPDATE)


def quarantined_games(
    spark: SparkSession, data_dir: str, season: str = SEASON, today: date = TODAY
) -> DataFrame:
    """Backfill the season and return the quarantined games with their failure reasons."""
    warehouse = create_warehouse(spark, data_dir)
    games.backfill_season(Feeds(spark, data_dir), warehouse, season, today)
    return games.quarantined_games(warehouse)


def fill_results(
    spark: SparkSession, data_dir: str, season: str = SEASON, today: date = TODAY
) -> DataFrame:
    """Backfill the season, populate the scores and return the games table."""
    warehouse = create_warehouse(spark, data_dir)
    games.backfill_season(Feeds(spark, data_dir), warehouse, season, today)
    results.fill_results(warehouse)
    return warehouse.read(GAMES)


def build_season(
    spark: SparkSession,
    data_dir: str,
    season: str = SEASON,
    today: date = TODAY,
    backfill_day: date = MID_SEASON,
) -> DataFrame:
    """Run all four loads in sequence and return the skater summary by player id."""
    warehouse = create_warehouse(spark, data_dir, TEAMS, PLAYERS)
    seasons.build_season(Feeds(spark, data_dir), warehouse, season, today, backfill_day)
    return build_summary_by_player_id(StoredTables(warehouse))


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight tables, read them back by name and profile column types and null counts."""
    warehouse = create_warehouse(spark, data_dir)
    warehouse.create_tables()
    last_update = {LAST_UPDATE: read_seed_table(spark, data_dir, LAST_UPDATE)}
    warehouse.commit(get_tables_by_spec(feed_tables(spark, data_dir)) | last_update)
    warehouse.register_views()
    return column_profile({spec.name: spark.table(spec.name) for spec in CORE_TABLES})


def ingest_boxscore_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw box-score responses and return the outcome of each."""
    return responses.ingest_boxscore_json(
        Feeds(spark, data_dir), create_warehouse(spark, data_dir)
    )


def load_raw_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw responses and summarize each game's stored data and total skater ice time."""
    warehouse = create_warehouse(spark, data_dir, PLAYERS)
    outcomes = responses.load_raw_boxscores(Feeds(spark, data_dir), warehouse)
    stored_tables = StoredTables(warehouse)
    ice_time = stored_tables.skater_game_stats.groupBy("game_id").agg(
        F.sum("toi").alias("toi")
    )
    summary = summarize_load_outcomes(
        outcomes.select("game_id", "box_seq", "status"), stored_tables
    )
    return summary.join(ice_time, "game_id", "left").fillna(0, ["toi"])


def prune_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the feeds and list every document with its destination (``place``): live or archive."""
    output_dirs = {tier: new_scratch_path(spark, tier) for tier in ("live", "archive")}
    pruning.prune_feeds(Feeds(spark, data_dir), *output_dirs.values())
    return union_by_name(
        document_list(Feeds(spark, output_dir)).selectExpr(
            "feed",
            "ingest_seq",
            f"'{tier}' AS place",
            "fetched_at",
            "bigint(entries) AS entries",
        )
        for tier, output_dir in output_dirs.items()
    )


def export_summary_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the skater summary as CSV to ``folder`` and read it back."""
    folder = folder or new_scratch_path(spark, "summary")
    summary = player_summary(feed_tables(spark, data_dir))
    export_csv(summary, folder)
    return read_csv_export(spark, folder, summary.schema)
