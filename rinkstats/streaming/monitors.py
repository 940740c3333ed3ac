"""Streaming jobs that monitor feed ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from rinkstats.operators.stack import union_by_name
from rinkstats.sources.feed_schemas import BOXSCORE_FEED, PLAY_FEED, STORY_FEED
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.table_schemas import FETCH_LOG, FETCH_VOLUME, READY_GAMES
from rinkstats.sources.warehouse import Warehouse
from rinkstats.streaming.pace import AVAILABLE_NOW, TriggerConfig


def stream_game_bundles(
    feeds: Feeds, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert games into ``ready_games`` once their final box score, plays and story have arrived.

    The three streams are unioned and aggregated. A stream-stream join would keep every document in
    state and multiply the rows of frequently fetched games; this keeps six values per game.
    """
    finished_df = (
        feeds.stream(BOXSCORE_FEED, pace.files_per_batch)
        .filter("gameOutcome.lastPeriodType IS NOT NULL")
        .withColumnRenamed("id", "game_id")
    )
    streams = {
        "box": finished_df,
        "play": feeds.stream(PLAY_FEED, pace.files_per_batch),
        "story": feeds.stream(STORY_FEED, pace.files_per_batch),
    }
    arrivals_df = union_by_name(
        df.selectExpr(
            "game_id", f"ingest_seq AS {feed}_seq", f"fetched_at AS {feed}_at"
        )
        for feed, df in streams.items()
    )
    games_df = arrivals_df.groupBy("game_id").agg(
        *[F.max(f"{feed}_seq").alias(f"{feed}_seq") for feed in streams],
        greatest(*[F.min(f"{feed}_at") for feed in streams]).alias("ready_at"),
    )
    writer = games_df.dropna().writeStream.outputMode("update")
    return pace.start_batches(
        writer,
        lambda batch_df, _: warehouse.upsert(READY_GAMES, batch_df),
        warehouse,
        "game_bundles",
    )


def stream_fetch_volume(
    feeds: Feeds, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``fetch_volume``: daily box-score deliveries, documents, games and per-game maximum.

    Distinct counts are not additive, so deliveries are logged and the dates in each micro-batch are
    recomputed from the log. The log's key includes the batch ID, which makes replays idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*batch_df.columns).agg(
            count("*").alias("deliveries")
        )
        warehouse.upsert(FETCH_LOG, counts_df.withColumn("micro_batch", lit(batch_id)))
        # Distinct dates are few enough to collect, and literals allow predicate pushdown.
        dates = [day for (day,) in batch_df.select("fetch_date").distinct().collect()]
        affected_df = warehouse.read(FETCH_LOG).filter(col("fetch_date").isin(dates))
        warehouse.upsert(FETCH_VOLUME, _aggregate_daily_volume(affected_df))

    fetches_df = feeds.stream(BOXSCORE_FEED, pace.files_per_batch).selectExpr(
        "date(fetched_at) AS fetch_date", "ingest_seq", "id AS game_id"
    )
    return pace.start_batches(
        fetches_df.writeStream, process_batch, warehouse, "fetch_volume"
    )


def _aggregate_daily_volume(fetch_log_df: DataFrame) -> DataFrame:
    per_game_df = fetch_log_df.groupBy("fetch_date", "game_id").agg(
        F.sum("deliveries").alias("deliveries"),
        count_distinct("ingest_seq").alias("documents"),
    )
    return per_game_df.groupBy("fetch_date").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("documents").alias("documents"),
        count("*").alias("games"),
        F.max("documents").alias("max_per_game"),
    )
