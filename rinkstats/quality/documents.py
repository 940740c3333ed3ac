"""Audits of landed documents for missing values, duplicate keys and unrecognized labels."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from rinkstats.functions.lists import entry_count
from rinkstats.operators.stack import union_by_name
from rinkstats.operators.upsert import get_latest_records
from rinkstats.quality.constraints import duplicate_keys
from rinkstats.session import create_empty_df
from rinkstats.sources import json_lines, table_schemas
from rinkstats.sources.feed_schemas import (
    BOXSCORE_FEED,
    DOCUMENT_FEEDS,
    GOALIE_LISTS,
    PLAY_FEED,
    PROFILE_FEED,
    ROSTER_FEED,
    ROSTER_LISTS,
    SCHEDULE_FEED,
    SKATER_LISTS,
    STORY_FEED,
    STORY_GOALS,
    TEAM_FEED,
    Feed,
)
from rinkstats.sources.feeds import Feeds
from rinkstats.tables import FeedTables
from rinkstats.transforms import required
from rinkstats.transforms.players import get_valid_roster_entries, get_latest_rosters
from rinkstats.transforms.plays import CREDITS_BY_PLAY_TYPE
from rinkstats.transforms.scoring import explode_goal_entries

_ENTRY_LISTS = {
    ROSTER_FEED: ROSTER_LISTS,
    BOXSCORE_FEED: SKATER_LISTS + GOALIE_LISTS,
    PLAY_FEED: ("plays",),
    STORY_FEED: (STORY_GOALS,),
    SCHEDULE_FEED: ("games",),
}


def _entry_count(feed: Feed) -> Column:
    return entry_count(*_ENTRY_LISTS.get(feed, ())).alias("entries")


def feed_inventory(feeds: Feeds) -> DataFrame:
    """Count each feed's rows, distinct documents and array entries across all rows."""
    return union_by_name(
        feeds.read(feed)
        .select("ingest_seq", _entry_count(feed))
        .selectExpr(
            f"'{feed.name}' AS feed",
            "count(*) AS row_count",
            "count(DISTINCT ingest_seq) AS documents",
            "coalesce(sum(entries), 0) AS entries",
        )
        for feed in DOCUMENT_FEEDS
    )


def malformed_lines(feeds: Feeds) -> DataFrame:
    """Return the file and text of each line in a JSON Lines feed that is not a single document."""
    if feeds.file_format != "json":
        return create_empty_df(feeds.spark, "file string, line string")
    return union_by_name(
        json_lines.malformed_lines(feeds.spark, feed, feeds.path(feed.name))
        for feed in DOCUMENT_FEEDS
    )


def current_documents(feeds: Feeds, feed: Feed) -> DataFrame:
    """Return the ingestion metadata and entry count of the latest document per request key."""
    documents = feeds.read(feed).select(
        *feed.request_key, "ingest_seq", "fetched_at", _entry_count(feed)
    )
    return get_latest_records(
        documents.dropna(subset=feed.request_key), feed.request_key, ["ingest_seq"]
    )


def document_list(feeds: Feeds) -> DataFrame:
    """Return the ``feed``, ingestion metadata and entry count of every landed row."""
    return union_by_name(
        feeds.read(feed).select(
            lit(feed.name).alias("feed"), "ingest_seq", "fetched_at", _entry_count(feed)
        )
        for feed in DOCUMENT_FEEDS
    )


def get_candidate_rows(feeds: Feeds) -> dict[table_schemas.TableSpec, DataFrame]:
    """Extract each table's key and required columns from the latest documents.

    These are the rows before a load drops incomplete records and deduplicates.
    """

    def select_latest(feed: Feed, *columns: str) -> DataFrame:
        return get_latest_records(
            feeds.read(feed), feed.request_key, ["ingest_seq"]
        ).selectExpr(*columns)

    tables = FeedTables(feeds)
    select_boxscores = partial(tables.boxscores.selectExpr, "game_id")
    goals = tables.stories.selectExpr(
        "game_id", "inline(flatten(array_compact(periods.goals)))"
    )
    goals = goals.selectExpr(
        "*", "concat(game_id, '_', eventId) AS goal_id", "playerId player_id"
    )
    name_exprs = ["firstName.default AS first_name", "lastName.default AS last_name"]
    return {
        table_schemas.TEAMS: select_latest(
            TEAM_FEED, "abbr AS team_abbrev", "name AS team_name"
        ),
        table_schemas.PLAYERS: select_latest(PROFILE_FEED, "player_id", *name_exprs),
        table_schemas.GAMES: tables.boxscores,
        table_schemas.GOALS: goals,
        table_schemas.ASSISTS: goals.selectExpr(
            "goal_id", "explode(assists.playerId) player_id"
        ),
        table_schemas.SKATER_GAME_STATS: select_boxscores(
            "explode(skater_ids) AS player_id"
        ),
        table_schemas.GOALIE_GAME_STATS: select_boxscores(
            "explode(goalie_ids) AS player_id"
        ),
    }


def check_required_fields(feeds: Feeds) -> DataFrame:
    """Count missing required values in each incomplete document, including superseded versions."""
    requirements_by_feed = {
        TEAM_FEED: required.in_team(),
        ROSTER_FEED: required.get_roster_requirements(),
        PROFILE_FEED: required.in_profile(),
        BOXSCORE_FEED: required.get_boxscore_requirements(),
        STORY_FEED: required.get_story_requirements(),
        SCHEDULE_FEED: required.get_schedule_requirements(),
    }
    return union_by_name(
        feeds.read(feed)
        .select(
            lit(feed.name).alias("feed"),
            "ingest_seq",
            requirements.missing_values().alias("missing_values"),
        )
        .filter("missing_values > 0")
        for feed, requirements in requirements_by_feed.items()
    ).distinct()


def check_duplicate_keys(feeds: Feeds, season: str) -> DataFrame:
    """Find duplicate keys in the latest documents, for which loads silently keep the last entry."""
    tables = FeedTables(feeds)
    rosters = get_latest_rosters(feeds.read(ROSTER_FEED), feeds.read(TEAM_FEED), season)
    goals = explode_goal_entries(tables.stories)

    def explode_ids(df: DataFrame, parent_key: str, ids_col: str) -> DataFrame:
        return df.selectExpr(parent_key, f"explode({ids_col}) AS player_id").dropna()

    return duplicate_keys(
        {
            table_schemas.PLAYERS: get_valid_roster_entries(rosters),
            table_schemas.SKATER_GAME_STATS: explode_ids(
                tables.boxscores, "game_id", "skater_ids"
            ),
            table_schemas.GOALIE_GAME_STATS: explode_ids(
                tables.boxscores, "game_id", "goalie_ids"
            ),
            table_schemas.GOALS: goals,
            table_schemas.ASSISTS: explode_ids(goals, "goal_id", "assists.player_id"),
        }
    )


def label_census(tables: FeedTables) -> DataFrame:
    """Count each label's occurrences and flag whether the loads and reports recognize it.

    A frequent unmatched value such as ``pp`` means :class:`~rinkstats.Labels` needs reconfiguring.
    """
    labels = tables.labels
    fields = {
        "goal_type": (tables.goals, labels.power_play + labels.short_handed),
        "last_period_type": (tables.boxscores, labels.regulation + labels.shootout),
        "play_type": (tables.plays, tuple(CREDITS_BY_PLAY_TYPE)),
    }
    return union_by_name(
        df.groupBy(col(field).alias("label"))
        .agg(count("*").alias("occurrences"))
        .filter("label IS NOT NULL")
        .select(
            lit(field).alias("field"), "*", col("label").isin(*known).alias("matched")
        )
        for field, (df, known) in fields.items()
    )
