"""Reports by team, division and conference."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    lag,
    least,
    lit,
    row_number,
)

from rinkstats.operators.joins import lookup_join
from rinkstats.reports.game_logs import player_team_splits
from rinkstats.reports.games import (
    game_scores,
    unpivot_games_by_team,
    get_goals_with_team,
)
from rinkstats.session import materialize
from rinkstats.tables import Tables

TOP_SCORER_COUNT = 3
# Longer rest periods are capped at this many days and reported in the same bucket.
MAX_REST_DAYS = 4

_ROLLUP_COLUMNS = ["conference", "division", "team_abbrev"]


def team_standings(tables: Tables) -> DataFrame:
    """Return each team's record, points and division rank, excluding tied games.

    A win is worth two points and a loss after regulation one. Teams tied on points share a rank.
    """
    records = (
        unpivot_games_by_team(game_scores(tables))
        .filter("won OR lost")
        .groupBy("team_abbrev")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("count_if(won) AS wins"),
            F.expr("count_if(lost AND NOT ot) AS losses"),
            F.expr("count_if(lost AND ot) AS ot_losses"),
            F.expr("2 * count_if(won) + count_if(lost AND ot) AS points"),
            F.expr("sum(goals_for) AS goals_for"),
            F.expr("sum(goals_against) AS goals_against"),
        )
    )
    teams = records.join(
        tables.teams.select("team_abbrev", "division"), "team_abbrev", "left"
    )
    return _with_division_rank(materialize(teams)).select(
        "team_abbrev", "division", *records.columns[1:], "division_rank"
    )


def _with_division_rank(teams: DataFrame) -> DataFrame:
    """Add ``division_rank``, ranking distinct point totals to keep window partitions small."""
    higher_points_window = (
        Window.partitionBy("division")
        .orderBy(desc("points"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    num_teams_ahead = coalesce(F.sum("count").over(higher_points_window), lit(0))
    ranks = (
        teams.filter("division IS NOT NULL")
        .groupBy("division", "points")
        .count()
        .select(
            "division",
            "points",
            (num_teams_ahead + 1).cast("int").alias("division_rank"),
        )
    )
    return lookup_join(teams, ranks, ["division", "points"])


def team_top_scorers(tables: Tables, places: int = TOP_SCORER_COUNT) -> DataFrame:
    """Return each team's top scorers, counting only games played for that team."""
    rank_window = Window.partitionBy("team_abbrev").orderBy(
        desc("points"), desc("goals"), "player_id"
    )
    # Spark pushes the row number limit down to each task before shuffling by team.
    top_scorers = (
        player_team_splits(tables)
        .selectExpr("team_abbrev", "player_id", "goals", "goals + assists AS points")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
    )
    player_names = tables.players.select("player_id", "first_name", "last_name")
    return lookup_join(top_scorers, player_names, ["player_id"]).select(
        "team_abbrev",
        "place",
        "player_id",
        "first_name",
        "last_name",
        "goals",
        "points",
    )


def scoring_rollup(tables: Tables) -> DataFrame:
    """Roll up goals and distinct scorers by team, division, conference and overall."""
    count_columns = ["goals", "power_play_goals", "short_handed_goals"]
    goals_by_scorer = (
        get_goals_with_team(tables)
        .withColumns(tables.labels.strength_flags())
        .groupBy("team_abbrev", "player_id")
        .agg(
            count("*").alias("goals"),
            count_if("power_play").alias("power_play_goals"),
            count_if("short_handed").alias("short_handed_goals"),
        )
    )
    level_expr = """
        CASE grouping_id() WHEN 0 THEN 'team' WHEN 1 THEN 'division' WHEN 3 THEN 'conference'
        ELSE 'all' END AS level"""
    return (
        lookup_join(
            goals_by_scorer, tables.teams.select(*_ROLLUP_COLUMNS), ["team_abbrev"]
        )
        .fillna("(unknown)", _ROLLUP_COLUMNS)
        .rollup(*_ROLLUP_COLUMNS)
        .agg(
            F.expr(level_expr),
            *[F.sum(name).alias(name) for name in count_columns],
            count_distinct("player_id").alias("scorers"),
        )
        .fillna("(all)", _ROLLUP_COLUMNS)
        .select("level", *_ROLLUP_COLUMNS, *count_columns, "scorers")
    )


def rest_day_splits(tables: Tables) -> DataFrame:
    """Aggregate each team's results by days since its previous game, excluding its first game."""
    measures = {
        "games": "1",
        "wins": "int(won)",
        "goals_for": "goals_for",
        "goals_against": "goals_against",
    }
    # Only the first game on a date has rest days. Pre-aggregate each date into its first game and
    # later games so that window partitions are bounded by the number of dates, not games.
    first_game_exprs = [
        f"bigint(min_by({expr}, game_id)) AS {name}" for name, expr in measures.items()
    ]
    later_game_exprs = [
        f"sum({expr}) - min_by({expr}, game_id) AS {name}"
        for name, expr in measures.items()
    ]
    daily_results = (
        unpivot_games_by_team(game_scores(tables))
        .groupBy("team_abbrev", "game_date")
        .agg(
            F.expr(f"struct({', '.join(first_game_exprs)}) AS opening"),
            F.expr(f"struct({', '.join(later_game_exprs)}) AS later"),
        )
    )
    previous_date = lag("game_date").over(
        Window.partitionBy("team_abbrev").orderBy("game_date")
    )
    return (
        daily_results.withColumn("rest", date_diff("game_date", previous_date))
        .selectExpr(
            "team_abbrev", "stack(2, rest, opening, 0, later) AS (rest, results)"
        )
        .filter("rest IS NOT NULL AND results.games > 0")
        .groupBy("team_abbrev", least("rest", lit(MAX_REST_DAYS)).alias("days_since"))
        .agg(*[F.sum(f"results.{name}").alias(name) for name in measures])
    )
