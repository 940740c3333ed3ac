"""Extract each day's games from schedule documents."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rinkstats.operators.upsert import get_latest_records
from rinkstats.sources.feed_schemas import SCHEDULE_FEED


def extract_scheduled_games(schedule_feed: DataFrame) -> DataFrame:
    """Return distinct ``(sched_date, game_id)`` pairs from the latest schedule per league and date.

    An empty array or null element yields a null ``game_id``, so dates without games are preserved.
    """
    schedules = schedule_feed.selectExpr(
        *SCHEDULE_FEED.request_key, "ingest_seq", "games.id AS ids"
    )
    latest_df = get_latest_records(schedules, SCHEDULE_FEED.request_key, ["ingest_seq"])
    return latest_df.selectExpr(
        "sched_date", "explode_outer(ids) AS game_id"
    ).distinct()


def pending_games(schedule_feed: DataFrame, checkpoint: date, today: date) -> DataFrame:
    """Return one row per game and scheduled date strictly between ``checkpoint`` and ``today``."""
    sched_date = col("sched_date")
    return extract_scheduled_games(
        schedule_feed.filter((sched_date > checkpoint) & (sched_date < today))
    ).dropna()
