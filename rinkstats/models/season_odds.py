"""Monte Carlo simulation of the rest of the season, using ratings as of a given date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rinkstats.models.ratings import ELO_SCALE, ELO_INITIAL_RATING, elo_ratings
from rinkstats.operators.joins import lookup_join
from rinkstats.operators.stack import union_by_name
from rinkstats.reports.games import game_scores, unpivot_games_by_team
from rinkstats.session import materialize
from rinkstats.tables import FeedTables

# Limits the standard error of an estimated probability to 0.005.
SIMULATED_SEASONS = 10_000
# Simulated game results per task, which amounts to a few seconds of work.
_RESULTS_PER_TASK = 20_000_000


def division_odds(
    tables: FeedTables, as_of: date, num_seasons: int = SIMULATED_SEASONS
) -> DataFrame:
    """Return each team's points before ``as_of``, games remaining and end-of-season projection.

    Win probabilities come from the Elo ratings at ``as_of``, and losers earn an overtime point at
    the rate observed so far. ``expected_points`` is exact. ``title_chance`` is the fraction of
    ``num_seasons`` simulations in which the team tops its division on points, with ties split.
    """
    played_games = materialize(game_scores(tables).filter(col("game_date") < as_of))
    overtime_rate = (
        played_games.filter("winner IS NOT NULL").selectExpr("avg(int(ot))").first()[0]
        or 0.0
    )
    earned_points = unpivot_games_by_team(played_games).selectExpr(
        "team_abbrev", "2 * int(won) + int(lost AND ot) points"
    )
    teams = tables.teams.select("team_abbrev", "division").dropna()
    remaining_games = _remaining_games(tables, as_of, elo_ratings(played_games))
    remaining_games = materialize(
        lookup_join(remaining_games, teams, ["team_abbrev"], "inner")
    )

    expected_future_points = expr(
        f"coalesce(sum(2 * chance + (1 - chance) * double({overtime_rate})), 0)"
    )
    projections = (
        union_by_name([earned_points, remaining_games])
        .groupBy("team_abbrev")
        .agg(
            expr("coalesce(sum(points), 0) AS points"),
            count("chance").alias("games_left"),
            (expr("coalesce(sum(points), 0)") + expected_future_points).alias(
                "expected_points"
            ),
        )
    )
    projections = materialize(teams.join(projections, "team_abbrev", "left").fillna(0))
    title_odds = _simulate_title_odds(
        projections, remaining_games, overtime_rate, num_seasons
    )
    return projections.join(title_odds, "team_abbrev")


def _remaining_games(tables: FeedTables, as_of: date, ratings: DataFrame) -> DataFrame:
    """Return one row per team and game on or after ``as_of``, with win probability ``chance``."""
    games = tables.boxscores.filter(col("game_date") >= as_of)
    games = games.filter("home_team_abbrev != away_team_abbrev")
    for side in ("home", "away"):
        side_ratings = ratings.selectExpr(
            f"team_abbrev AS {side}_team_abbrev", f"rating AS {side}"
        )
        games = lookup_join(games, side_ratings, [f"{side}_team_abbrev"]).fillna(
            ELO_INITIAL_RATING, [side]
        )
    return games.selectExpr(
        "*", f"1 / (1 + pow(10, (away - home) / {ELO_SCALE})) p"
    ).selectExpr(
        "game_id",
        """stack(2, home_team_abbrev, true, p, away_team_abbrev, false, 1 - p)
           AS (team_abbrev, is_home, chance)""",
    )


def _simulate_title_odds(
    projections: DataFrame,
    remaining_games: DataFrame,
    overtime_rate: float,
    num_seasons: int,
) -> DataFrame:
    def draw_uniform(seed: int) -> Column:
        """Hash game and season to (0, 1), so both teams and any task retry get the same draw."""
        bits = shiftrightunsigned(xxhash64("game_id", "season", lit(seed)), 32)
        return (bits + 0.5) / 2**32

    won = when(col("is_home"), draw_uniform(0)).otherwise(1 - draw_uniform(0)) < col(
        "chance"
    )
    game_points = when(won, 2).otherwise((draw_uniform(1) < overtime_rate).cast("int"))
    inputs = union_by_name(
        [remaining_games, projections.select("team_abbrev", "division", "points")]
    )
    parallelism = inputs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, inputs.count() * num_seasons // _RESULTS_PER_TASK)
    # Range partitioning splits skewed teams and co-locates the rest for map-side aggregation.
    final_standings = (
        inputs.repartitionByRange(num_partitions, "team_abbrev", "game_id")
        .withColumn("season", explode(sequence(lit(1), lit(num_seasons))))
        .groupBy("division", "season", "team_abbrev")
        .agg(F.sum(coalesce("points", game_points)).alias("points"))
    )
    division_window = Window.partitionBy("division", "season")
    return (
        final_standings.withColumn(
            "first",
            (col("points") == F.max("points").over(division_window)).cast("int"),
        )
        .withColumn("share", col("first") / F.sum("first").over(division_window))
        .groupBy("team_abbrev")
        .agg(avg("share").alias("title_chance"))
    )
