"""Loads of the five game tables. The jobs differ only in how they choose their games.

Those that validate return one row per game that they dealt with: the documents used, a ``status``
and, unless that is ``complete``, the ``reason`` why the game went to quarantine instead.
"""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rinkstats.functions.labels import DEFAULT_LABELS, Labels
from rinkstats.operators.joins import IdSet
from rinkstats.plans.checkpoints import (
    MissingCheckpointError,
    read_checkpoint,
    write_checkpoint,
)
from rinkstats.plans.dimensions import lineup_profiles
from rinkstats.session import materialize, create_empty_df
from rinkstats.sources.feed_schemas import (
    BOXSCORE_FEED,
    GAME_FEEDS,
    PLAY_FEED,
    SCHEDULE_FEED,
    STORY_FEED,
)
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.table_schemas import (
    ASSISTS,
    GAMES,
    GOALIE_GAME_STATS,
    GOALS,
    LAST_UPDATE,
    LOADED_GAMES,
    PLAYERS,
    REJECTED_GAMES,
    SKATER_GAME_STATS,
    TableSpec,
)
from rinkstats.sources.warehouse import DataFrameSource, Warehouse
from rinkstats.transforms import boxscores, plays, scoring
from rinkstats.transforms.bundles import (
    SEQUENCE_COLUMNS,
    get_latest_sequences,
    game_bundles,
    is_before_yesterday,
)
from rinkstats.transforms.schedule import pending_games

_log = logging.getLogger(__name__)


def backfill_season(
    feeds: Feeds, warehouse: Warehouse, season: str, today: date
) -> DataFrame:
    """Load the season's listed games from before yesterday, then set the checkpoint.

    The checkpoint is the last day covered, so the next refresh begins with yesterday's games. One
    that exists already is not moved over a day on which any other game is scheduled.
    """
    listed = _season_games(feeds, season)
    current = get_latest_sequences(*map(feeds.read, GAME_FEEDS), listed)
    outcomes = _load_documents(
        feeds, warehouse, current.filter(is_before_yesterday(today))
    )
    write_checkpoint(warehouse, _last_day_covered(feeds, warehouse, listed, today))
    return outcomes


def refresh_games(feeds: Feeds, warehouse: Warehouse, today: date) -> DataFrame:
    """Load the games scheduled after the checkpoint up to yesterday, then move it to yesterday."""
    checkpoint = read_checkpoint(warehouse.read(LAST_UPDATE))
    pending = pending_games(feeds.read(SCHEDULE_FEED), checkpoint, today)
    outcomes = load_games(feeds, warehouse, pending)
    yesterday = today - timedelta(days=1)
    if yesterday > checkpoint:
        write_checkpoint(warehouse, yesterday)
    return outcomes


def reload_changed_games(
    feeds: Feeds, warehouse: Warehouse, season: str, today: date
) -> DataFrame:
    """Load those games of a backfill that are not stored, or were stored from other documents.

    A refresh never looks back, so this is how late corrections and completions get in. The result
    tells which of the two a game's ``change`` is: ``corrected`` or ``recovered``. The checkpoint
    stays where it is.
    """
    loaded = warehouse.read(LOADED_GAMES)
    current = get_latest_sequences(
        *map(feeds.read, GAME_FEEDS), _season_games(feeds, season)
    )
    changed = current.join(loaded, ["game_id", *SEQUENCE_COLUMNS], "left_anti")
    outcomes = _load_documents(
        feeds, warehouse, changed.filter(is_before_yesterday(today))
    )
    known = loaded.selectExpr("game_id", "'corrected' AS change")
    return outcomes.join(known, "game_id", "left").fillna("recovered", "change")


def quarantined_games(warehouse: Warehouse) -> DataFrame:
    """The games that were rejected and have not been loaded since."""
    return warehouse.read(REJECTED_GAMES)


def retry_quarantined_games(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Try the quarantined games again, including exhibitions, which no manifest lists."""
    return load_games(feeds, warehouse, quarantined_games(warehouse))


def load_games(
    feeds: Feeds,
    warehouse: Warehouse,
    games: DataFrame,
    boxscore_feed: DataFrame | None = None,
) -> DataFrame:
    """Load each ``game_id`` of ``games`` whose documents are complete; quarantine the others whole.

    Only these games' documents are shuffled, and without any game no feed is read. The box scores
    can be taken from a ``boxscore_feed`` other than the landed one.
    """
    wanted = IdSet.of(games.select("game_id"))
    if not wanted.size:
        return create_empty_df(feeds.spark, REJECTED_GAMES.ddl)
    boxscore_feed = (
        feeds.read(BOXSCORE_FEED) if boxscore_feed is None else boxscore_feed
    )
    sequences = get_latest_sequences(
        wanted.prefilter(boxscore_feed, "id"),
        wanted.prefilter(feeds.read(PLAY_FEED), "game_id"),
        wanted.prefilter(feeds.read(STORY_FEED), "game_id"),
        wanted.ids,
    )
    return _load_documents(feeds, warehouse, sequences, boxscore_feed)


def upsert_game_tables(
    warehouse: Warehouse,
    boxscore_feed: DataFrame,
    play_feed: DataFrame,
    story_feed: DataFrame,
    labels: Labels = DEFAULT_LABELS,
) -> None:
    """Store whatever rows each game's newest documents among these give, even if it is incomplete.

    Rows replace the stored rows of their keys and nothing is deleted, so a withdrawn goal stays.
    """
    rows = _build_game_table_rows(
        boxscores.get_latest_boxscores(boxscore_feed),
        plays.get_latest_play_lists(play_feed),
        scoring.get_latest_stories(story_feed),
        labels,
    )
    warehouse.commit(rows)


def _load_documents(
    feeds: Feeds,
    warehouse: Warehouse,
    sequences: DataFrame,
    boxscore_feed: DataFrame | None = None,
) -> DataFrame:
    """Load games from the documents that ``sequences`` names, in one commit.

    Finding those took a few narrow columns of each feed. The documents themselves are now asked for
    by ``ingest_seq``: feeds lie roughly in that order, so a day's load skips the season's files.
    """
    boxscore_feed = (
        feeds.read(BOXSCORE_FEED) if boxscore_feed is None else boxscore_feed
    )
    sequences = materialize(sequences.select("game_id", *SEQUENCE_COLUMNS))
    box_seqs, play_seqs, story_seqs = IdSet.per_column(
        sequences.select(*SEQUENCE_COLUMNS)
    )
    _log.info("Checking %d box scores and %d stories", box_seqs.size, story_seqs.size)
    # Validation is finished, and fixed, before the first write.
    bundles = materialize(
        game_bundles(
            box_seqs.prefilter(boxscore_feed, "ingest_seq"),
            sequences.selectExpr("game_id", "play_seq AS ingest_seq"),
            story_seqs.prefilter(feeds.read(STORY_FEED), "ingest_seq"),
            sequences,
        )
    )
    outcomes = bundles.select(*REJECTED_GAMES.columns)

    complete = bundles.filter("status = 'complete'")
    accepted = play_seqs.narrowed_to(complete.select("play_seq"))
    play_lists = plays.get_latest_play_lists(
        accepted.prefilter(feeds.read(PLAY_FEED), "ingest_seq")
    )
    warehouse.commit(
        {
            **_build_game_table_rows(complete, play_lists, complete, feeds.labels),
            PLAYERS: partial(lineup_profiles, feeds, boxscores.lineups(complete)),
            LOADED_GAMES: complete,
            REJECTED_GAMES: outcomes.filter("status != 'complete'"),
        },
        deletes={REJECTED_GAMES: complete},
    )
    return outcomes


def _build_game_table_rows(
    box_scores: DataFrame, play_lists: DataFrame, stories: DataFrame, labels: Labels
) -> dict[TableSpec, DataFrameSource]:
    """The rows of the five game tables, from one document of each kind per game."""
    return {
        SKATER_GAME_STATS: lambda: plays.skater_game_stats(
            boxscores.skater_lines(box_scores), plays.explode_plays(play_lists)
        ),
        GOALIE_GAME_STATS: lambda: boxscores.extract_goalie_lines(box_scores),
        GOALS: lambda: scoring.extract_goal_rows(scoring.goals_with_assists(stories)),
        ASSISTS: lambda: scoring.extract_assist_rows(
            scoring.goals_with_assists(stories)
        ),
        GAMES: lambda: boxscores.extract_games(box_scores, labels),
    }


def _season_games(feeds: Feeds, season: str) -> DataFrame:
    return feeds.manifest().filter(col("season") == season)


def _last_day_covered(
    feeds: Feeds, warehouse: Warehouse, listed: DataFrame, today: date
) -> date:
    yesterday = today - timedelta(days=1)
    try:
        checkpoint = read_checkpoint(warehouse.read(LAST_UPDATE))
    except MissingCheckpointError:
        return yesterday - timedelta(days=1)
    pending = pending_games(feeds.read(SCHEDULE_FEED), checkpoint, yesterday)
    (first_gap,) = (
        pending.join(listed, "game_id", "left_anti").agg(F.min("sched_date")).first()
    )
    return (first_gap or yesterday) - timedelta(days=1)
