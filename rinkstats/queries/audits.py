"""Data quality queries for feeds and tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rinkstats.quality import constraints, documents, fetching, reconciliation
from rinkstats.queries.inputs import SEASON, TODAY, feed_tables, read_seed_table
from rinkstats.sources import feed_schemas
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.table_schemas import LAST_UPDATE, PLAYERS


def scan_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch time for each team in the team feed."""
    return documents.current_documents(Feeds(spark, data_dir), feed_schemas.TEAM_FEED)


def scan_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch time and player count for each roster."""
    return documents.current_documents(Feeds(spark, data_dir), feed_schemas.ROSTER_FEED)


def scan_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch time for each player profile."""
    return documents.current_documents(
        Feeds(spark, data_dir), feed_schemas.PROFILE_FEED
    )


def scan_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch time and player count for each box score."""
    return documents.current_documents(
        Feeds(spark, data_dir), feed_schemas.BOXSCORE_FEED
    )


def scan_play_by_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch time and play count for each play-by-play document."""
    return documents.current_documents(Feeds(spark, data_dir), feed_schemas.PLAY_FEED)


def scan_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch time and goal count for each story."""
    return documents.current_documents(Feeds(spark, data_dir), feed_schemas.STORY_FEED)


def scan_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch time and game count for each league and schedule date."""
    return documents.current_documents(
        Feeds(spark, data_dir), feed_schemas.SCHEDULE_FEED
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed documents with missing required values."""
    return documents.check_required_fields(Feeds(spark, data_dir))


def check_duplicate_keys(
    spark: SparkSession, data_dir: str, season: str = SEASON
) -> DataFrame:
    """Find duplicate keys in the load inputs."""
    return documents.check_duplicate_keys(Feeds(spark, data_dir), season)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uniqueness and not-null violations in the candidate rows of all eight tables."""
    checkpoints = {LAST_UPDATE: read_seed_table(spark, data_dir, LAST_UPDATE)}
    candidates = documents.get_candidate_rows(Feeds(spark, data_dir))
    return constraints.check_constraints(candidates | checkpoints)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned rows for each of the 14 foreign keys."""
    return constraints.check_foreign_keys(
        constraints.get_tables_by_spec(feed_tables(spark, data_dir))
    )


def label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each label's occurrences in the feeds and flag whether it is recognized."""
    return documents.label_census(feed_tables(spark, data_dir))


def play_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play credit and whether it matches a skater line."""
    tables = feed_tables(spark, data_dir)
    return reconciliation.play_credits(tables, tables.plays)


def shot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's shots and goals with the opposing goalies' stats."""
    return reconciliation.shot_reconciliation(feed_tables(spark, data_dir))


def new_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lineup players, flagging whether each is new and has a profile."""
    tables = feed_tables(spark, data_dir)
    stored = read_seed_table(spark, data_dir, PLAYERS)
    return reconciliation.new_players(tables.lineups, stored, tables.players)


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's scheduled games that are loadable, rescheduled or not in any manifest."""
    return reconciliation.schedule_coverage(Feeds(spark, data_dir))


def fetch_backlog(
    spark: SparkSession, data_dir: str, season: str = SEASON, today: date = TODAY
) -> DataFrame:
    """List the documents that must still be fetched before all due games can be loaded."""
    return fetching.fetch_backlog(Feeds(spark, data_dir), season, today)


def redundant_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches per feed and day, including how many returned unchanged content."""
    return fetching.redundant_fetches(Feeds(spark, data_dir))


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving scoring corrections that a daily refresh misses."""
    tables = feed_tables(spark, data_dir)
    return reconciliation.late_corrections(
        tables.games, tables.feeds.read(feed_schemas.STORY_FEED)
    )
