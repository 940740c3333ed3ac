"""Reports on outstanding and redundant fetches, to help the fetcher budget its API calls."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, lag

from rinkstats.operators.joins import join_unnested
from rinkstats.operators.ordered import OrderedGroups
from rinkstats.operators.stack import union_by_name
from rinkstats.sources.feed_schemas import (
    BOXSCORE_FEED,
    DOCUMENT_FEEDS,
    GAME_FEEDS,
    PLAY_FEED,
    PROFILE_FEED,
    SCHEDULE_FEED,
    STORY_FEED,
    Feed,
)
from rinkstats.sources.feeds import Feeds
from rinkstats.tables import FeedTables
from rinkstats.transforms import required
from rinkstats.transforms.bundles import game_bundles, is_before_yesterday
from rinkstats.transforms.schedule import extract_scheduled_games

_REQUIRED_GAME_DOCUMENTS_SQL = f"""
    stack(3,
        '{BOXSCORE_FEED.name}', box_seq IS NOT NULL, box_faults = '' AND game_date IS NOT NULL,
        '{PLAY_FEED.name}', play_seq IS NOT NULL, true,
        '{STORY_FEED.name}', story_seq IS NOT NULL, story_faults = ''
    ) AS (feed, fetched, usable)"""


def fetch_backlog(feeds: Feeds, season: str, today: date) -> DataFrame:
    """Return the ``feed``, ``request_key`` and ``reason`` of each fetch the loads still need.

    Covers the documents of games scheduled before ``today`` or eligible for the season's backfill,
    and the profiles of all lineup players. The reason is ``missing`` if the document was never
    fetched, or ``unusable`` if what was fetched cannot be loaded.
    """
    past_games = extract_scheduled_games(
        feeds.read(SCHEDULE_FEED).filter(col("sched_date") < today)
    ).dropna()
    candidates = (
        union_by_name([past_games, feeds.manifest().filter(col("season") == season)])
        .groupBy("game_id")
        .agg(expr("count(sched_date) > 0 AS scheduled"))
    )
    game_requests = (
        join_unnested(
            candidates, game_bundles(*map(feeds.read, GAME_FEEDS)), ["game_id"]
        )
        .filter(col("scheduled") | is_before_yesterday(today))
        .selectExpr("game_id AS request_key", _REQUIRED_GAME_DOCUMENTS_SQL)
    )

    lineup_players = FeedTables(feeds).lineups.select("player_id").distinct()
    profiles = (
        feeds.read(PROFILE_FEED)
        .groupBy("player_id")
        .agg(bool_or(required.in_profile().present()).alias("usable"))
    )
    profile_requests = join_unnested(
        lineup_players, profiles, ["player_id"]
    ).selectExpr(
        "player_id AS request_key",
        f"'{PROFILE_FEED.name}' AS feed",
        "usable IS NOT NULL AS fetched",
        "usable",
    )
    return (
        union_by_name([game_requests, profile_requests])
        .filter("NOT fetched OR NOT usable")
        .selectExpr(
            "feed", "request_key", "if(fetched, 'unusable', 'missing') AS reason"
        )
    )


def redundant_fetches(feeds: Feeds) -> DataFrame:
    """Count total ``fetches``, ``first_fetches`` and ``unchanged`` fetches per feed and day.

    A fetch is unchanged if its content matches the previous fetch for the same request key.
    Content is compared by hash to avoid shuffling full documents.
    """
    fetches = union_by_name(
        _fingerprint_fetches(feeds, feed) for feed in DOCUMENT_FEEDS
    ).distinct()
    with_previous = OrderedGroups.of(
        fetches, ["feed", "request"], ["ingest_seq"]
    ).with_lookback(1, lambda window: {"previous": lag("content").over(window)})
    return with_previous.rows.groupBy("feed", "fetch_date").agg(
        expr("count(*) AS fetches"),
        expr("count_if(previous IS NULL) AS first_fetches"),
        expr("count_if(previous = content) AS unchanged"),
    )


def _fingerprint_fetches(feeds: Feeds, feed: Feed) -> DataFrame:
    # Hash the JSON: Spark's native hashes skip nulls and cannot tell which field holds a value.
    return feeds.read(feed).selectExpr(
        f"'{feed.name}' AS feed",
        f"to_json(struct({', '.join(feed.request_key)})) AS request",
        "ingest_seq",
        "date(fetched_at) AS fetch_date",
        "md5(to_json(struct(* EXCEPT (ingest_seq, fetched_at)))) AS content",
    )
