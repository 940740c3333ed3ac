"""Delete stored rows withdrawn by upstream corrections, which load jobs never remove."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit

from rinkstats.operators.joins import join_unnested
from rinkstats.operators.stack import union_by_name
from rinkstats.session import materialize
from rinkstats.sources.feed_schemas import GAME_FEEDS
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.table_schemas import (
    ASSISTS,
    GOALIE_GAME_STATS,
    GOALS,
    SKATER_GAME_STATS,
    TableSpec,
)
from rinkstats.sources.warehouse import Snapshot, Warehouse
from rinkstats.transforms import boxscores, scoring
from rinkstats.transforms.bundles import game_bundles


def purge_withdrawn_rows(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Delete goals, assists and stat lines that no longer appear in a game's latest documents.

    Games with missing or invalid documents are skipped. Returns each deleted row's ``table_name``,
    ``row_key`` and ``game_id``, plus ``rows_left``, the game's remaining row count in that table.
    """
    complete_games = materialize(
        game_bundles(*map(feeds.read, GAME_FEEDS)).filter("status = 'complete'")
    )
    goals = scoring.goals_with_assists(complete_games)
    source_rows_by_table = {
        GOALS: scoring.extract_goal_rows(goals),
        ASSISTS: scoring.extract_assist_rows(goals),
        SKATER_GAME_STATS: boxscores.skater_lines(complete_games),
        GOALIE_GAME_STATS: boxscores.extract_goalie_lines(complete_games),
    }
    snapshot_before = warehouse.snapshot()
    deletes = {}
    for spec, source_df in source_rows_by_table.items():
        candidate_keys = join_unnested(
            _read_stored_keys(snapshot_before, spec),
            complete_games,
            ["game_id"],
            "left_semi",
        )
        deletes[spec] = materialize(
            join_unnested(candidate_keys, source_df, spec.key, "left_anti")
        )
    warehouse.commit({}, deletes)

    snapshot_after = warehouse.snapshot()
    return union_by_name(
        deleted_keys.join(
            _read_stored_keys(snapshot_after, spec).groupBy("game_id").count(),
            "game_id",
            "left",
        ).select(
            lit(spec.name).alias("table_name"),
            concat_ws("|", *spec.key).alias("row_key"),
            "game_id",
            expr("coalesce(count, 0) AS rows_left"),
        )
        for spec, deleted_keys in deletes.items()
    )


def _read_stored_keys(snapshot: Snapshot, spec: TableSpec) -> DataFrame:
    return snapshot.read(spec).select(*spec.key).withColumn("game_id", expr(spec.game))
