"""Load progress and outcome reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit

from rinkstats.operators.joins import lookup_join
from rinkstats.operators.stack import union_by_name
from rinkstats.sources.table_schemas import ASSISTS
from rinkstats.tables import Tables
from rinkstats.transforms.schedule import pending_games

_COUNT_COLUMNS = ["skaters", "goalies", "goals", "assists", "shots", "hits"]


def refresh_backlog(
    schedule_feed: DataFrame, checkpoint: date, today: date
) -> DataFrame:
    """Return the checkpoint and the counts of game days and games pending for the next refresh."""
    return pending_games(schedule_feed, checkpoint, today).select(
        lit(checkpoint).alias("last_date"),
        count_distinct("sched_date").alias("pending_days"),
        count_distinct("game_id").alias("pending_games"),
    )


def game_contents(tables: Tables, with_known_players: bool = False) -> DataFrame:
    """Return the date, row counts, and total shots and hits for each game in any game table.

    ``with_known_players`` adds a count of the game's distinct players found in the players table.
    """
    source_dfs = [
        tables.games.select("game_id", "game_date"),
        tables.skater_game_stats.selectExpr("game_id", "1 AS skaters", "shots", "hits"),
        tables.goalie_game_stats.selectExpr("game_id", "1 AS goalies"),
        tables.goals.selectExpr("game_id", "1 AS goals"),
        tables.assists.selectExpr(f"{ASSISTS.game} AS game_id", "1 AS assists"),
    ]
    count_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS
    ]
    if with_known_players:
        lineups = tables.lineups.select("game_id", "player_id")
        source_dfs.append(
            lookup_join(
                lineups, tables.players.select("player_id"), ["player_id"], "inner"
            )
        )
        count_exprs.append(
            expr("bigint(size(collect_set(player_id))) AS known_players")
        )
    return (
        union_by_name(source_dfs)
        .groupBy("game_id")
        .agg(F.max("game_date").alias("game_date"), *count_exprs)
    )


def summarize_load_outcomes(outcomes: DataFrame, tables: Tables) -> DataFrame:
    """Join ``outcomes`` to each game's stored counts, mapping status ``complete`` to ``loaded``."""
    game_counts = game_contents(tables, with_known_players=True)
    summary = outcomes.replace("complete", "loaded", "status").join(
        game_counts, "game_id", "left"
    )
    return summary.fillna(0, [*_COUNT_COLUMNS, "known_players"])
