"""Combine each game's box score, play list and story, and validate that the game can be loaded."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from rinkstats.functions.parsing import parse_iso_date
from rinkstats.operators.stack import union_by_name
from rinkstats.transforms import required
from rinkstats.transforms.boxscores import project_boxscores
from rinkstats.transforms.scoring import project_stories

SEQUENCE_COLUMNS = ["box_seq", "play_seq", "story_seq"]

_REASON_EXPR = """
    concat_ws('; ',
        if(box_seq IS NULL, 'no box score', NULL),
        if(play_seq IS NULL, 'no play list', NULL),
        if(story_seq IS NULL, 'no story', NULL),
        if(box_seq IS NOT NULL AND game_date IS NULL, 'no valid date', NULL),
        nullif(box_faults, ''),
        nullif(story_faults, '')) AS reason"""

_STATUS_EXPR = """
    CASE
        WHEN box_seq IS NULL OR play_seq IS NULL OR story_seq IS NULL THEN 'missing'
        WHEN reason != '' THEN 'invalid'
        ELSE 'complete'
    END AS status"""


def get_latest_sequences(
    boxscore_feed: DataFrame,
    play_feed: DataFrame,
    story_feed: DataFrame,
    game_ids_df: DataFrame,
) -> DataFrame:
    """Return ``game_date`` and the latest ``ingest_seq`` per feed for each requested game."""
    boxscores_df = boxscore_feed.withColumn("game_date", parse_iso_date("gameDate"))
    dfs = [
        boxscores_df.selectExpr("id AS game_id", "ingest_seq AS box_seq", "game_date"),
        play_feed.selectExpr("game_id", "ingest_seq AS play_seq"),
        story_feed.selectExpr("game_id", "ingest_seq AS story_seq"),
        game_ids_df.selectExpr("game_id", "true AS wanted").dropna(),
    ]
    agg_exprs = [F.max(name).alias(name) for name in (*SEQUENCE_COLUMNS, "wanted")]
    agg_exprs.append(max_by("game_date", "box_seq").alias("game_date"))
    return (
        union_by_name(dfs)
        .groupBy("game_id")
        .agg(*agg_exprs)
        .filter("wanted")
        .drop("wanted")
    )


def game_bundles(
    boxscore_feed: DataFrame,
    play_feed: DataFrame,
    story_feed: DataFrame,
    game_ids_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per game with its latest documents, validation ``status`` and ``reason``.

    The result covers exactly the games in ``game_ids_df``, or by default all games with a document.
    Each row can be used as both a latest box score and a latest story. Only ``play_seq`` is kept
    from the play list, which is by far the largest document and has no required fields.

    The feeds are unioned and aggregated rather than joined. This takes one shuffle for all three,
    and partial aggregation first reduces a frequently fetched game to one row per task.
    """
    boxscores_df = boxscore_feed.withColumn(
        "box_faults", required.get_boxscore_requirements().reason()
    )
    stories_df = story_feed.withColumn(
        "story_faults", required.get_story_requirements().reason()
    )
    dfs_by_order_col = {
        "box_seq": project_boxscores(boxscores_df, "box_faults"),
        "play_seq": play_feed.selectExpr("game_id", "ingest_seq AS play_seq"),
        "story_seq": project_stories(stories_df, "story_faults"),
    }
    if game_ids_df is not None:
        dfs_by_order_col["wanted"] = game_ids_df.selectExpr("game_id", "true AS wanted")

    combined_df = union_by_name(dfs_by_order_col.values())
    bundles_df = combined_df.groupBy("game_id").agg(
        *[
            expr(f"max_by({name}, {order_col}) AS {name}")
            for order_col, df in dfs_by_order_col.items()
            for name in df.columns
            if name != "game_id"
        ]
    )
    if game_ids_df is not None:
        bundles_df = bundles_df.filter("wanted").drop("wanted")
    return bundles_df.selectExpr("*", _REASON_EXPR).selectExpr("*", _STATUS_EXPR)


def is_before_yesterday(today: date) -> Column:
    """Return a predicate that excludes games dated yesterday or later, which may not be final yet.

    Games without a valid date pass the filter, so a load quarantines them instead of skipping them.
    """
    game_date = col("game_date")
    return game_date.isNull() | (game_date < today - timedelta(days=1))
