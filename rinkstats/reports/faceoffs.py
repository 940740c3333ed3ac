"""Head-to-head faceoff reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, greatest, least

from rinkstats.operators.joins import join_unnested


def faceoff_matchups(plays: DataFrame, skater_lines: DataFrame) -> DataFrame:
    """Return the record for each pair of skaters who faced off; ``player_a`` has the lower id.

    A faceoff counts only if both players have a skater stat line in that game.
    """
    # Each collected array is bounded by the size of a single box score.
    lineups = skater_lines.groupBy("game_id").agg(
        collect_list("player_id").alias("dressed")
    )
    faceoffs = plays.filter("play_type = 'faceoff'").selectExpr(
        "game_id", "winning_player_id AS winner", "losing_player_id AS loser"
    )
    return (
        join_unnested(faceoffs.filter("winner != loser"), lineups, ["game_id"], "inner")
        .filter("array_contains(dressed, winner) AND array_contains(dressed, loser)")
        .groupBy(
            "game_id",
            least("winner", "loser").alias("player_a"),
            greatest("winner", "loser").alias("player_b"),
        )
        .agg(
            expr("count_if(winner < loser) AS a_wins"),
            expr("count_if(winner > loser) AS b_wins"),
        )
        .groupBy("player_a", "player_b")
        .agg(
            F.sum("a_wins").alias("a_wins"),
            F.sum("b_wins").alias("b_wins"),
            count("*").alias("games"),
        )
    )
