"""Forecasts trained on games before a split date and applied to games on or after it."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
)

from rinkstats.models.regression import fit_linear, fit_logistic
from rinkstats.operators.joins import (
    lookup_join,
    lookup_within_document,
    never_broadcast,
)
from rinkstats.reports.game_logs import build_skater_game_logs, with_game_date
from rinkstats.reports.games import game_scores
from rinkstats.session import materialize
from rinkstats.tables import Tables

# Number of zero-differential pseudo-games added to a team's form to smooth small samples.
FORM_PRIOR_GAMES = 8
# Clip predicted probabilities away from 0 and 1.
_MIN_PROBABILITY = 1e-6

_FORM_FEATURES = ["goal_form", "shot_form"]


def home_win_model(tables: Tables, split_date: date) -> DataFrame:
    """Return the home win probability and result of each decided game on or after ``split_date``.

    Uses logistic regression on both teams' per-game goal and shot differentials from earlier days.
    """
    games = materialize(_games_with_form(tables).filter("winner IS NOT NULL"))
    home_won = col("home_score") > col("away_score")
    is_training = col("game_date") < split_date
    raw_probability = fit_logistic(
        games.filter(is_training), _FORM_FEATURES, home_won, penalty=0.02
    )
    probability = greatest(
        lit(_MIN_PROBABILITY), least(raw_probability, lit(1 - _MIN_PROBABILITY))
    )
    return games.filter(~is_training).select(
        "game_id", home_won.alias("home_won"), probability.alias("probability")
    )


def _games_with_form(tables: Tables) -> DataFrame:
    """Return game scores with home-minus-away form features as of the previous day."""
    shots = (
        tables.skater_lines.filter("team_abbrev IS NOT NULL")
        .groupBy("game_id", "team_abbrev")
        .agg(F.sum("shots").alias("shots"))
    )
    games = game_scores(tables)
    for side in ("home", "away"):
        side_shots = shots.toDF("game_id", f"{side}_team_abbrev", f"{side}_shots")
        games = lookup_within_document(
            games, side_shots, "game_id", f"{side}_team_abbrev"
        )
    games = materialize(games)

    # Pre-aggregate by day so each team's window partition has at most one row per calendar day.
    daily_totals = (
        games.selectExpr(
            "*", "stack(2, home_team_abbrev, 1, away_team_abbrev, -1) AS (team, sign)"
        )
        .groupBy("team", "game_date")
        .agg(
            expr("count(*) AS games"),
            expr("sum(sign * (home_score - away_score)) AS goal_form"),
            expr("sum(sign * (home_shots - away_shots)) AS shot_form"),
        )
    )
    history_window = (
        Window.partitionBy("team")
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed_games = F.sum("games").over(history_window) + FORM_PRIOR_GAMES
    per_game = [
        coalesce(F.sum(c).over(history_window) / smoothed_games, lit(0.0)).alias(c)
        for c in _FORM_FEATURES
    ]
    form = daily_totals.select("team", "game_date", struct(*per_game).alias("form"))

    for side in ("home", "away"):
        join_keys = [f"{side}_team_abbrev", "game_date"]
        games = lookup_join(
            games, never_broadcast(form.toDF(*join_keys, side)), join_keys
        )
    form_diffs = {name: expr(f"home.{name} - away.{name}") for name in _FORM_FEATURES}
    return games.withColumns(form_diffs).drop("home", "away")


def points_projection(tables: Tables, split_date: date) -> DataFrame:
    """Return each skater's ``predicted`` and ``actual`` points per game on or after ``split_date``.

    The prediction is an empirical Bayes estimate. A regression on ice time and shots gives a prior
    rate, and the observed rate is shrunk towards it. Shrinkage is stronger for skaters with fewer
    games and when sampling noise explains more of the variance between skaters.
    """
    skaters = materialize(
        with_game_date(build_skater_game_logs(tables), tables)
        .withColumn("earlier", col("game_date") < split_date)
        .groupBy("player_id")
        .agg(
            expr("count_if(earlier) AS games_before"),
            expr("count_if(NOT earlier) AS games_after"),
            expr("avg(points) FILTER (WHERE NOT earlier) AS actual"),
            expr("avg(points) FILTER (WHERE earlier) AS rate"),
            expr("var_pop(points) FILTER (WHERE earlier) AS variance"),
            expr("avg(shots) FILTER (WHERE earlier) AS shots"),
            expr("coalesce(avg(toi) FILTER (WHERE earlier), 0) AS toi"),
        )
        .filter("games_before > 0")
    )
    games, rate = col("games_before"), col("rate")
    prior_rate = greatest(fit_linear(skaters, ["toi", "shots"], rate, games), lit(0.0))

    # Between-skater variance is the residual variance that within-skater variance does not explain.
    within_var = coalesce(
        try_divide(F.sum(games * col("variance")), F.sum(games - 1)), avg(rate)
    )
    between_var = (
        F.sum(games * (rate - prior_rate) ** 2) - within_var * count("*")
    ) / F.sum(games)
    within_var, between_var = (
        lit(max(value or 0.0, 0.0))
        for value in skaters.agg(within_var, between_var).first()
    )
    reliability = coalesce(
        try_divide(games * between_var, games * between_var + within_var), lit(1.0)
    )
    predicted = reliability * rate + (1 - reliability) * prior_rate
    return skaters.select(
        "player_id",
        "games_before",
        "games_after",
        "actual",
        predicted.alias("predicted"),
    )
