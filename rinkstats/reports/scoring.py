"""Goal and assist reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from rinkstats.tables import Tables
from rinkstats.transforms.scoring import extract_assist_rows

HATTRICK_GOALS = 3

# Maps each count column to its SQL predicate on the scoring credits.
_COUNT_CONDITIONS = {
    "goals": "scored",
    "assists": "NOT scored",
    "power_play_goals": "scored AND power_play",
    "short_handed_goals": "scored AND short_handed",
    "power_play_assists": "NOT scored AND power_play",
    "short_handed_assists": "NOT scored AND short_handed",
}
SCORING_TOTAL_COLUMNS = [*_COUNT_CONDITIONS, "hattricks"]


def explode_scoring_credits(goals_with_assists: DataFrame) -> DataFrame:
    """Explode each goal into one row per credited player; ``scored`` is false for assists."""
    goal_columns = ["game_id", "goal_id", "goal_type"]
    return goals_with_assists.selectExpr(
        *goal_columns,
        "posexplode(concat(array(player_id), assists.player_id)) AS (place, player_id)",
    ).selectExpr(*goal_columns, "player_id", "place = 0 AS scored")


def aggregate_scoring_by_game(tables: Tables) -> DataFrame:
    """Count total and special-teams goals and assists per player and game."""
    return (
        explode_scoring_credits(tables.goals_with_assists)
        .withColumns(tables.labels.strength_flags())
        .groupBy("game_id", "player_id")
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            ]
        )
    )


def compute_scoring_totals(tables: Tables) -> DataFrame:
    """Aggregate goals, assists and hat tricks per player, with at most one hat trick per game."""
    return (
        aggregate_scoring_by_game(tables)
        .groupBy("player_id")
        .agg(
            *[expr(f"sum({name}) AS {name}") for name in _COUNT_CONDITIONS],
            expr(f"count_if(goals >= {HATTRICK_GOALS}) AS hattricks"),
        )
    )


def goals_per_game(tables: Tables) -> DataFrame:
    """Count goals per scorer and game, including overtime and shootouts, and flag hat tricks."""
    return (
        tables.goals.withColumns(tables.labels.strength_flags())
        .groupBy("player_id", "game_id")
        .agg(
            count("*").alias("goals"),
            count_if("power_play").alias("power_play_goals"),
            count_if("short_handed").alias("short_handed_goals"),
        )
        .withColumn("hattrick", col("goals") >= HATTRICK_GOALS)
    )


def assisted_goals(tables: Tables) -> DataFrame:
    """Return one row per assisted goal, with its assist count and primary assister."""
    return tables.goals_with_assists.filter("size(assists) > 0").selectExpr(
        "goal_id",
        "game_id",
        "player_id",
        "goal_type",
        "bigint(size(assists)) AS assists",
        "array_min(filter(assists, a -> a.assist_type = 'primary').player_id) AS primary_player_id",
    )


def join_assists_to_goals(tables: Tables) -> DataFrame:
    """Return each assist with its goal's game, scorer and type."""
    goals = tables.goals_with_assists.withColumnRenamed("player_id", "scorer_id")
    return extract_assist_rows(goals, "game_id", "scorer_id", "goal_type")


def scoring_pairs(tables: Tables) -> DataFrame:
    """Count goals, primary assists and games per scorer-assister pair, excluding self-assists."""
    return (
        join_assists_to_goals(tables)
        .withColumnRenamed("player_id", "assister_id")
        .filter("scorer_id != assister_id")
        .groupBy("game_id", "scorer_id", "assister_id")
        .agg(
            expr("count(*) AS goals"),
            expr("count_if(assist_type = 'primary') AS primaries"),
        )
        .groupBy("scorer_id", "assister_id")
        .agg(
            F.sum("goals").alias("goals"),
            F.sum("primaries").alias("primary_assists"),
            count("*").alias("games"),
        )
    )
