"""Transform play-by-play lists into events, player stat credits and per-game counters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, isnotnull, struct, when

from rinkstats.operators.joins import lookup_within_document
from rinkstats.operators.upsert import get_latest_records
from rinkstats.sources.table_schemas import SKATER_GAME_STATS

# Maps each event column to its field path in the play struct.
_PLAY_FIELDS = {
    "event_id": "eventId",
    "period": "periodDescriptor.number",
    "time_in_period": "timeInPeriod",
    "play_type": "typeDescKey",
    "winning_player_id": "details.winningPlayerId",
    "losing_player_id": "details.losingPlayerId",
    "hitting_player_id": "details.hittingPlayerId",
    "blocking_player_id": "details.blockingPlayerId",
    "committed_by_player_id": "details.committedByPlayerId",
    "duration": "details.duration",
}

# Maps each play type to its (stat, player column, amount expression) credits. Shots are excluded
# because the box score already counts them.
CREDITS_BY_PLAY_TYPE = {
    "faceoff": [
        ("faceoff_wins", "winning_player_id", "1"),
        ("faceoff_losses", "losing_player_id", "1"),
    ],
    "hit": [("hits", "hitting_player_id", "1")],
    "blocked-shot": [("blocks", "blocking_player_id", "1")],
    "penalty": [("penalty_minutes", "committed_by_player_id", "coalesce(duration, 0)")],
}
COUNTER_COLUMNS = [
    stat for credits in CREDITS_BY_PLAY_TYPE.values() for stat, _, _ in credits
]


def get_latest_play_lists(play_feed: DataFrame) -> DataFrame:
    """Return the latest play list per game, with one array per field to allow column pruning."""
    documents = play_feed.selectExpr(
        "game_id",
        "ingest_seq AS play_seq",
        *[f"plays.{path} AS {name}" for name, path in _PLAY_FIELDS.items()],
    )
    return get_latest_records(documents, ["game_id"], ["play_seq"])


def explode_plays(play_lists: DataFrame) -> DataFrame:
    """Return one row per play, including duplicates and nulls; ``play_index`` is zero-based."""
    return _explode_play_lists(play_lists, "posexplode").drop("play_seq")


def play_credits(plays: DataFrame) -> DataFrame:
    """Return one row per ``stat`` credited by a play, even if ``player_id`` is null."""
    return plays.selectExpr("game_id", "play_index", f"inline({_build_credits_expr()})")


def compute_play_counters(plays: DataFrame) -> DataFrame:
    """Aggregate the five counters per game and credited player, including those not in the lineup."""
    return _aggregate_credits(
        play_credits(plays).filter("player_id IS NOT NULL"), "game_id"
    )


def compute_counters_by_game(play_lists: DataFrame) -> DataFrame:
    """Return :func:`compute_play_counters` as one ``players`` array per play list, even if empty."""
    document_key = ["game_id", "play_seq"]
    plays = _explode_play_lists(play_lists, "posexplode_outer")
    counters = _aggregate_credits(
        plays.selectExpr(*document_key, f"inline_outer({_build_credits_expr()})"),
        *document_key,
    )
    player_struct = when(isnotnull("player_id"), struct("player_id", *COUNTER_COLUMNS))
    return counters.groupBy(*document_key).agg(
        collect_list(player_struct).alias("players")
    )


def skater_game_stats(skater_lines: DataFrame, plays: DataFrame) -> DataFrame:
    """Join play counters onto skater stat lines, dropping credits with no matching line in the game."""
    joined_df = lookup_within_document(
        skater_lines, compute_play_counters(plays), "game_id", "player_id"
    )
    return joined_df.fillna(0, COUNTER_COLUMNS).select(*SKATER_GAME_STATS.columns)


def _explode_play_lists(play_lists: DataFrame, generator: str) -> DataFrame:
    field_exprs = [f"{name}[play_index] AS {name}" for name in _PLAY_FIELDS]
    indexed_df = play_lists.selectExpr(
        "*", f"{generator}(play_type) AS (play_index, _type)"
    )
    return indexed_df.selectExpr("game_id", "play_seq", "play_index", *field_exprs)


def _build_credits_expr() -> str:
    branches = []
    for play_type, credits in CREDITS_BY_PLAY_TYPE.items():
        credit_structs = ", ".join(
            f"struct('{stat}' AS stat, {player_col} AS player_id, {amount_expr} AS amount)"
            for stat, player_col, amount_expr in credits
        )
        branches.append(f"WHEN '{play_type}' THEN array({credit_structs})")
    return f"CASE play_type {' '.join(branches)} END"


def _aggregate_credits(credits: DataFrame, *group_cols: str) -> DataFrame:
    agg_exprs = [
        expr(f"int(sum(if(stat = '{name}', amount, 0))) AS {name}")
        for name in COUNTER_COLUMNS
    ]
    return credits.groupBy(*group_cols, "player_id").agg(*agg_exprs)
