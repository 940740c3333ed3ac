"""Extract goals and assists from scoring summaries ("stories")."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rinkstats.functions.lists import deduplicate_by_key
from rinkstats.operators.upsert import get_latest_records

# Event ids are not unique across games, so the key includes the game id.
_GOAL_ID_EXPR = "concat(game_id, '_', event_id) AS goal_id"

# Filter out assists with a null player after indexing, so the others keep their original position.
_ASSISTS_EXPR = """
    filter(
        transform(coalesce(goal.assists, array()), (assist, place) -> struct(
            assist.playerId AS player_id,
            if(place = 0, 'primary', 'secondary') AS assist_type)),
        assist -> assist.player_id IS NOT NULL)"""

_PERIOD_GOALS_EXPR = f"""
    transform(coalesce(block.goals, array()), goal -> struct(
        goal.eventId AS event_id,
        goal.playerId AS player_id,
        block.periodDescriptor.number AS period,
        goal.timeInPeriod AS time_in_period,
        goal.strength AS strength,
        goal.highlightClipSharingUrl AS video_link,
        {_ASSISTS_EXPR} AS assists))"""

_VALID_GOALS_EXPR = f"""
    filter(
        flatten(transform(periods, block -> {_PERIOD_GOALS_EXPR})),
        goal -> goal.event_id IS NOT NULL AND goal.player_id IS NOT NULL
            AND goal.period IS NOT NULL)"""


def project_stories(story_feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the keys, scoring ``periods`` and any ``extra_cols`` from every ingested story."""
    return story_feed.selectExpr(
        "game_id", "ingest_seq AS story_seq", "summary.scoring AS periods", *extra_cols
    )


def get_latest_stories(story_feed: DataFrame) -> DataFrame:
    """Return the latest story for each game."""
    return get_latest_records(project_stories(story_feed), ["game_id"], ["story_seq"])


def explode_goal_entries(stories: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each goal entry that has an event id, scorer and period. Events are not deduplicated."""
    entries = stories.selectExpr("game_id", *extra_cols, f"inline({_VALID_GOALS_EXPR})")
    return entries.selectExpr(_GOAL_ID_EXPR, "*")


def goals_with_assists(stories: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the goals table rows, each with an ``assists`` array.

    If a story has duplicate entries for an event, the goal fields come from the last one. Assists
    are merged from all of them, keeping the last assist per player.
    """
    merged_assists_expr = (
        "flatten(filter(repeating, entry -> entry.event_id = event_id).assists)"
    )
    return (
        stories.selectExpr("game_id", *extra_cols, f"{_VALID_GOALS_EXPR} AS entries")
        .withColumn("goals", deduplicate_by_key("entries", "event_id"))
        # Copy the entries array into every goal row only for the rare story with duplicate events.
        .selectExpr("*", "if(size(goals) < size(entries), entries, NULL) AS repeating")
        .selectExpr("*", "inline(coalesce(goals, array()))")
        .withColumn("assists", expr(f"coalesce({merged_assists_expr}, assists)"))
        .select(
            expr(_GOAL_ID_EXPR),
            "game_id",
            "player_id",
            "period",
            "time_in_period",
            expr("lower(coalesce(strength, '')) AS goal_type"),
            expr("bigint(NULL) AS goalie_id"),
            "video_link",
            deduplicate_by_key("assists", "player_id").alias("assists"),
            *extra_cols,
        )
    )


def extract_goal_rows(goals: DataFrame) -> DataFrame:
    """Build the goals table from :func:`goals_with_assists`. Stories do not identify the goalie."""
    return goals.drop("assists")


def extract_assist_rows(goals: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the assists table from :func:`goals_with_assists`, passing through ``extra_cols``."""
    # Use inline_outer: with inline, Spark would recompute each array just to check if it is empty.
    assists = goals.selectExpr("goal_id", "inline_outer(assists)", *extra_cols)
    valid_df = assists.filter("player_id IS NOT NULL")
    return valid_df.select("player_id", "goal_id", "assist_type", *extra_cols)
