"""Read and write the checkpoint, the last date whose games are considered loaded."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rinkstats.sources.table_schemas import LAST_UPDATE
from rinkstats.sources.warehouse import Warehouse

GAME_UPDATE = "game_update"

_log = logging.getLogger(__name__)


class MissingCheckpointError(LookupError):
    """Raised when there is no checkpoint to resume from because no backfill has completed."""


def read_checkpoint(last_update: DataFrame) -> date:
    """Return the game checkpoint date from a ``last_update`` table."""
    row = last_update.filter(col("update_type") == GAME_UPDATE).first()
    if row is None or row.last_date is None:
        raise MissingCheckpointError(
            f"no '{GAME_UPDATE}' checkpoint; run a backfill first"
        )
    return row.last_date


def checkpoint_row(spark: SparkSession, last_date: date) -> DataFrame:
    """Build the ``last_update`` row for a game checkpoint at ``last_date``."""
    return spark.sql(
        "SELECT ? AS update_type, ? AS last_date", args=[GAME_UPDATE, last_date]
    )


def write_checkpoint(warehouse: Warehouse, last_date: date) -> None:
    """Store ``last_date`` as the game checkpoint, preserving other checkpoint types in the table."""
    checkpoint_df = checkpoint_row(warehouse.spark, last_date)
    is_other_type = col("update_type") != GAME_UPDATE
    warehouse.rewrite(
        LAST_UPDATE,
        lambda df: df.filter(is_other_type).union(checkpoint_df).coalesce(1),
    )
    _log.info("Games are loaded up to and including %s", last_date)
