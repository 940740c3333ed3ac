"""Ingestion of box scores that were landed as raw JSON text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from rinkstats.functions.lists import concat_arrays
from rinkstats.plans.games import load_games
from rinkstats.session import materialize
from rinkstats.sources.feed_schemas import RAW_BOXSCORE_FEED, SKATER_LISTS
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.table_schemas import PARSED_BOXSCORES, REJECTED_RESPONSES
from rinkstats.sources.warehouse import Warehouse
from rinkstats.transforms.responses import parse_boxscores


def ingest_boxscore_json(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Store valid responses as typed documents and quarantine the rest with their raw body.

    Returns one row per response with its ``status`` and, unless it is malformed, its date string,
    skater entry count and total shots.
    """
    parsed = materialize(parse_boxscores(feeds.read(RAW_BOXSCORE_FEED)))
    warehouse.commit(
        {
            PARSED_BOXSCORES: parsed.filter("status = 'ok'"),
            REJECTED_RESPONSES: parsed.filter("status != 'ok'"),
        }
    )
    shots = when(
        col("status") != "malformed", concat_arrays(*SKATER_LISTS, field="sog")
    )
    return parsed.withColumn("shots", shots).selectExpr(
        "ingest_seq",
        "game_id",
        "status",
        "gameDate AS game_date_text",
        "bigint(array_size(shots)) AS skater_entries",
        "aggregate(shots, 0L, (total, taken) -> total + coalesce(taken, 0)) AS shots",
    )


def load_raw_boxscores(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Load every game that has a raw response, using its latest valid response as the box score.

    A response is valid if it is ``ok`` and matches the requested game ID. Invalid responses are
    quarantined and never supersede an earlier valid one. The checkpoint is not updated.
    """
    status_sql = "if(status = 'ok' AND id != game_id, 'wrong game', status)"
    parsed = parse_boxscores(feeds.read(RAW_BOXSCORE_FEED))
    parsed = materialize(parsed.withColumn("status", expr(status_sql)))
    warehouse.upsert(REJECTED_RESPONSES, parsed.filter("status != 'ok'"))
    return load_games(
        feeds, warehouse, parsed, parsed.filter("status = 'ok'").drop("game_id")
    )
