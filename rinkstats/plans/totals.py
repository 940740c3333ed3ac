"""Per-player totals, updated incrementally from new and corrected documents.

A ledger records the contributions of each game's latest document so a correction can reverse them.
The ledger and totals are committed atomically, so no document is applied twice or partially. The
update is a read-modify-write, so only one such job or stream may run at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from rinkstats.operators.joins import join_unnested
from rinkstats.operators.stack import union_by_name
from rinkstats.reports.scoring import explode_scoring_credits
from rinkstats.session import materialize
from rinkstats.sources.table_schemas import GAME_SHARES, PLAYER_TOTALS
from rinkstats.sources.warehouse import Warehouse
from rinkstats.transforms.boxscores import get_latest_boxscores
from rinkstats.transforms.scoring import get_latest_stories, goals_with_assists

_TOTAL_COLUMNS = ["games", "goals", "assists"]


def update_player_totals(
    warehouse: Warehouse, stories: DataFrame, boxscores: DataFrame
) -> DataFrame:
    """Run :func:`apply_documents` and return all totals, with prior values in ``old_`` columns."""
    old_totals = warehouse.read(PLAYER_TOTALS).withColumnsRenamed(
        {c: f"old_{c}" for c in _TOTAL_COLUMNS}
    )
    apply_documents(warehouse, stories, boxscores)
    return old_totals.join(warehouse.read(PLAYER_TOTALS), "player_id", "right").fillna(
        0
    )


def apply_documents(
    warehouse: Warehouse, stories: DataFrame, boxscores: DataFrame | None = None
) -> None:
    """Apply story and box-score documents to the stored totals of goals, assists and games.

    A document replaces its game's previous contributions from the same feed, so totals can
    decrease. Documents no newer than the last one applied to their game are ignored.
    """
    contributions = [_get_story_contributions(stories)]
    if boxscores is not None:
        contributions.append(_get_boxscore_contributions(boxscores))
    updates = materialize(
        _filter_newer_contributions(warehouse, union_by_name(contributions))
    )
    warehouse.commit(
        {
            GAME_SHARES: updates,
            PLAYER_TOTALS: _compute_updated_totals(warehouse, updates),
        }
    )


def _get_boxscore_contributions(boxscores: DataFrame) -> DataFrame:
    return get_latest_boxscores(boxscores).selectExpr(
        "'boxscore' AS source",
        "game_id",
        "box_seq AS ingest_seq",
        """transform(array_distinct(array_compact(skater_ids)), id ->
            struct(id AS player_id, 1 AS games, 0 AS goals, 0 AS assists)) AS shares""",
    )


def _get_story_contributions(stories: DataFrame) -> DataFrame:
    latest_stories = get_latest_stories(stories)
    contribution_sql = "struct(player_id, 0 AS games, int(scored) AS goals, int(NOT scored) AS assists)"
    # Each collected list is bounded by the size of a single story.
    contributions = (
        explode_scoring_credits(goals_with_assists(latest_stories))
        .groupBy("game_id")
        .agg(expr(f"collect_list({contribution_sql}) AS shares"))
    )
    return join_unnested(latest_stories, contributions, ["game_id"]).selectExpr(
        "'story' AS source", "game_id", "story_seq AS ingest_seq", "shares"
    )


def _filter_newer_contributions(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    existing = warehouse.read_for(GAME_SHARES, incoming.select("game_id")).selectExpr(
        "source", "game_id", "ingest_seq AS recorded_seq", "shares AS replaced"
    )
    joined = join_unnested(incoming, existing, GAME_SHARES.key)
    return joined.filter("recorded_seq IS NULL OR ingest_seq > recorded_seq")


def _compute_updated_totals(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    deltas = updates.selectExpr(
        "explode(map(1, shares, -1, replaced)) AS (sign, signed)"
    )
    deltas = deltas.selectExpr("sign", "inline(signed)")
    stored_totals = warehouse.read_for(PLAYER_TOTALS, deltas.select("player_id"))
    return (
        union_by_name([stored_totals.withColumn("sign", lit(1)), deltas])
        .groupBy("player_id")
        .agg(*[expr(f"sum(sign * {name}) AS {name}") for name in _TOTAL_COLUMNS])
    )
