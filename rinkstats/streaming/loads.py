"""Streaming versions of the game and player loads."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rinkstats.operators.stack import union_by_name
from rinkstats.operators.upsert import get_latest_records
from rinkstats.plans.checkpoints import (
    checkpoint_row,
    read_checkpoint,
    write_checkpoint,
)
from rinkstats.plans.games import load_games
from rinkstats.session import materialize
from rinkstats.sources.feed_schemas import PROFILE_FEED, SCHEDULE_FEED
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.table_schemas import (
    APPLIED_PROFILES,
    LAST_UPDATE,
    PLAYERS,
    REJECTED_DOCUMENTS,
    STREAM_ORIGIN,
    UPCOMING_DAYS,
)
from rinkstats.sources.warehouse import Warehouse
from rinkstats.streaming.pace import AVAILABLE_NOW, TriggerConfig
from rinkstats.transforms import required
from rinkstats.transforms.players import extract_valid_profiles


def refresh_stream(
    feeds: Feeds,
    warehouse: Warehouse,
    last_day: date | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load the games in each incoming schedule document and advance the checkpoint.

    Every version of a day's schedule is processed if the day is after the stream's initial
    checkpoint. Days after ``last_day`` (default: yesterday in UTC, evaluated per batch) are
    deferred until the first start or trigger at which they are due, even if no new file arrives.
    Games whose documents are still incomplete at that point are quarantined for retry.
    """
    sched_date = col("sched_date")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        is_due = sched_date <= (
            last_day or datetime.now(UTC).date() - timedelta(days=1)
        )
        checkpoint = read_checkpoint(warehouse.read(LAST_UPDATE))
        deferred_df = warehouse.read(UPCOMING_DAYS).filter(sched_date > checkpoint)
        due_df = batch_df.unionByName(deferred_df).filter(is_due)
        if not batch_df.filter(~is_due).isEmpty():
            warehouse.upsert(UPCOMING_DAYS, batch_df.filter(~is_due).distinct())

        latest_date = due_df.agg(F.max(sched_date)).first()[0]
        if latest_date is not None:
            load_games(
                feeds, warehouse, due_df.selectExpr("explode(games.id) AS game_id")
            )
            if latest_date > checkpoint:
                write_checkpoint(warehouse, latest_date)

    schedule_df = feeds.stream(SCHEDULE_FEED, pace.files_per_batch).filter(
        sched_date > _get_or_init_start_checkpoint(warehouse)
    )
    # The rate source always has new data, forcing a micro-batch per trigger. Its rows are dropped.
    heartbeat_df = (
        feeds.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    stream_df = union_by_name([schedule_df, heartbeat_df.filter("value < 0")]).select(
        schedule_df.columns
    )
    return pace.start_batches(
        stream_df.writeStream, process_batch, warehouse, "refresh"
    )


def _get_or_init_start_checkpoint(warehouse: Warehouse) -> date:
    """Return the initial checkpoint, persisted so that restarts still accept late schedules."""
    if warehouse.snapshot().files(STREAM_ORIGIN):
        return read_checkpoint(warehouse.read(STREAM_ORIGIN))
    checkpoint = read_checkpoint(warehouse.read(LAST_UPDATE))
    warehouse.upsert(STREAM_ORIGIN, checkpoint_row(warehouse.spark, checkpoint))
    return checkpoint


def stream_player_upserts(
    feeds: Feeds, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each player's latest valid profile and quarantine profiles with missing names.

    The last applied ``ingest_seq`` is committed atomically with each player's row, so late or
    replayed documents cannot overwrite it and the stream can be stateless.
    """
    requirements = required.in_profile()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = get_latest_records(
            extract_valid_profiles(batch_df), ["player_id"], ["ingest_seq"]
        )
        applied_df = warehouse.read_for(APPLIED_PROFILES, batch_df.select("player_id"))
        joined_df = latest_df.join(applied_df, "player_id", "left")
        updates_df = materialize(
            joined_df.filter("applied_seq IS NULL OR ingest_seq > applied_seq")
        )
        invalid_df = batch_df.filter(~requirements.present())
        rejected_df = invalid_df.select(
            required.build_quarantine_columns(PROFILE_FEED, requirements)
        )
        warehouse.commit(
            {
                PLAYERS: updates_df,
                APPLIED_PROFILES: updates_df.withColumn(
                    "applied_seq", col("ingest_seq")
                ),
                REJECTED_DOCUMENTS: rejected_df.distinct(),
            }
        )

    writer = feeds.stream(PROFILE_FEED, pace.files_per_batch).writeStream
    return pace.start_batches(writer, process_batch, warehouse, "player_upserts")
