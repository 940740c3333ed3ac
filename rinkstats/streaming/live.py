"""Live statistics from play lists and stories, which are cumulative snapshots of a game."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rinkstats.plans.totals import apply_documents
from rinkstats.sources.feed_schemas import PLAY_FEED, STORY_FEED
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.table_schemas import LIVE_COUNTERS, PLAYER_TOTALS
from rinkstats.sources.warehouse import Warehouse
from rinkstats.streaming.pace import AVAILABLE_NOW, TriggerConfig
from rinkstats.transforms import plays
from rinkstats.transforms.scoring import explode_goal_entries, project_stories

_ALERT_SCHEMA = "goal_id string, player_id bigint, game_id bigint, event_id bigint"
# Number of salt buckets per goal in the first deduplication stage.
_ALERT_SALT_BUCKETS = 256


def stream_play_counters(
    feeds: Feeds, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each game's counters from its latest play list; read them with :func:`live_counters`.

    Each game is stored as one row, so a newer list also removes players it no longer credits.
    The table is versioned by ``play_seq``, so an out-of-order list cannot overwrite a newer one.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.upsert(
            LIVE_COUNTERS,
            plays.compute_counters_by_game(plays.get_latest_play_lists(batch_df)),
        )

    writer = feeds.stream(PLAY_FEED, pace.files_per_batch).writeStream
    return pace.start_batches(writer, process_batch, warehouse, "play_counters")


def live_counters(warehouse: Warehouse) -> DataFrame:
    """Return the five counters per game and credited player, even those not in the lineup."""
    return warehouse.read(LIVE_COUNTERS).selectExpr("game_id", "inline(players)")


def stream_scoring_totals(
    feeds: Feeds, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Update goal and assist totals from the latest stories; see :func:`live_scoring`."""
    writer = feeds.stream(STORY_FEED, pace.files_per_batch).writeStream
    return pace.start_batches(
        writer,
        lambda batch_df, _: apply_documents(warehouse, batch_df),
        warehouse,
        "scoring_totals",
    )


def live_scoring(warehouse: Warehouse) -> DataFrame:
    """Return goals, assists and points for players with at least one point after retractions."""
    totals_df = warehouse.read(PLAYER_TOTALS)
    return totals_df.selectExpr(
        "player_id", "goals", "assists", "goals + assists AS points"
    ).filter("points > 0")


def stream_goal_alerts(
    feeds: Feeds, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append an alert the first time a goal arrives with a given scorer; see :func:`goal_alerts`.

    Streaming deduplication has no map-side reduction, so it runs in two stages: first with a salt,
    to spread a frequently fetched game's goals across tasks, then unsalted on the few rows left.
    """
    dedup_key = ["goal_id", "player_id"]
    stories_df = project_stories(feeds.stream(STORY_FEED, pace.files_per_batch))
    # The input partition ID distinguishes copies of a document and is stable across task retries.
    salt = f"pmod(xxhash64(story_seq, spark_partition_id()), {_ALERT_SALT_BUCKETS}) AS salt"
    alerts_df = (
        explode_goal_entries(stories_df, salt)
        .select(*dedup_key, "game_id", "event_id", "salt")
        .dropDuplicates([*dedup_key, "salt"])
        .drop("salt")
        .dropDuplicates(dedup_key)
    )
    writer = alerts_df.writeStream.format("parquet").option(
        "path", _get_alert_folder(warehouse)
    )
    return pace.start(writer, warehouse, "goal_alerts")


def goal_alerts(warehouse: Warehouse) -> DataFrame:
    """Return all alerts emitted so far, including those for goals that were later retracted."""
    return warehouse.spark.read.schema(_ALERT_SCHEMA).parquet(
        _get_alert_folder(warehouse)
    )


def _get_alert_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.folder}/goal_alerts"
