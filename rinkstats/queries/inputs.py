"""Helpers for reading a data directory, and the default season and dates for queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rinkstats.session import new_scratch_path
from rinkstats.sources.feeds import Feeds, read_table
from rinkstats.sources.table_schemas import LAST_UPDATE, PLAYERS, TEAMS, TableSpec
from rinkstats.sources.warehouse import Warehouse
from rinkstats.tables import FeedTables

SEASON = "20252026"
MID_SEASON = date(2026, 2, 1)
TODAY = date(2026, 4, 1)

SEED_TABLES = {
    TEAMS: "stored_teams",
    PLAYERS: "stored_players",
    LAST_UPDATE: "last_update",
}


def read_seed_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table's initial state, before any load."""
    return read_table(spark, spec, f"{data_dir}/{SEED_TABLES[spec]}.parquet")


def feed_tables(spark: SparkSession, data_dir: str) -> FeedTables:
    """Return the tables derived from the latest documents in the data directory."""
    return FeedTables(Feeds(spark, data_dir), read_seed_table(spark, data_dir, TEAMS))


def create_warehouse(
    spark: SparkSession, data_dir: str, *seed_specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse containing only copies of the given seed tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.commit(
        {spec: read_seed_table(spark, data_dir, spec) for spec in seed_specs}
    )
    return warehouse
