"""Team performance reports: special teams and shot attempt share.

Both include only games with complete boxscore, play-by-play and story documents, since missing
data would look like a game with no penalties or goals. Plays have no team field, so the team is
derived from the player's boxscore entry.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, count, expr

from rinkstats.operators.joins import join_unnested
from rinkstats.operators.upsert import get_latest_records
from rinkstats.sources.feed_schemas import GAME_FEEDS, PLAY_FEED
from rinkstats.tables import FeedTables
from rinkstats.transforms.boxscores import (
    build_goalie_is_home_expr,
    build_skater_is_home_expr,
)
from rinkstats.transforms.bundles import game_bundles

# Longer penalties are misconducts, which leave the team at full strength.
POWER_PLAY_MINUTES = (2, 4, 5)
SHOT_ATTEMPT_TYPES = ("goal", "shot-on-goal", "missed-shot", "blocked-shot")

_UNPIVOT_TEAMS_EXPR = "stack(2, home_team_abbrev, true, away_team_abbrev, false) AS (team_abbrev, is_home)"


def team_special_teams(tables: FeedTables) -> DataFrame:
    """Compute power-play and penalty-kill opportunities, goals and success rates per team."""
    penalties = tables.plays.filter(
        (col("play_type") == "penalty") & col("duration").isin(*POWER_PLAY_MINUTES)
    )
    power_play_goals = tables.goals.filter(tables.labels.strength_flags()["power_play"])
    games = _get_complete_games(tables)
    for name, events, player_column in (
        ("penalties", penalties, "committed_by_player_id"),
        ("goals", power_play_goals, "player_id"),
    ):
        # Each array is bounded by one document's size. Map its player IDs to home-team flags.
        players_by_game = events.groupBy("game_id").agg(
            collect_list(player_column).alias(name)
        )
        is_home_expr = f"coalesce({build_skater_is_home_expr('id')}, {build_goalie_is_home_expr('id')})"
        games = join_unnested(games, players_by_game, ["game_id"]).withColumn(
            name, expr(f"transform(coalesce({name}, array()), id -> {is_home_expr})")
        )
    filter_args = {
        "power_plays": "penalties, by_home -> by_home != is_home",
        "times_short": "penalties, by_home -> by_home = is_home",
        "power_play_goals": "goals, by_home -> by_home = is_home",
        "power_play_goals_against": "goals, by_home -> by_home != is_home",
    }
    return (
        games.selectExpr(_UNPIVOT_TEAMS_EXPR, "penalties", "goals")
        .groupBy("team_abbrev")
        .agg(
            count("*").alias("games"),
            *[
                expr(f"sum(size(filter({args}))) AS {name}")
                for name, args in filter_args.items()
            ],
        )
        .selectExpr(
            "*",
            "try_divide(power_play_goals, power_plays) AS power_play_pct",
            "1 - try_divide(power_play_goals_against, times_short) AS penalty_kill_pct",
        )
    )


def shot_attempt_share(tables: FeedTables) -> DataFrame:
    """Compute shot attempts and goals for and against, per team and score state.

    The score state (leading, tied or trailing) comes from the preceding goals in the same
    play-by-play document.
    """
    # Extract the shot attempts first so that deduplication handles smaller rows.
    documents = tables.feeds.read(PLAY_FEED).selectExpr(
        "game_id",
        "ingest_seq",
        f"""array_compact(zip_with(plays.typeDescKey, plays.details.shootingPlayerId, (kind, id) ->
            if(kind IN {SHOT_ATTEMPT_TYPES}, struct(id AS shooter, kind = 'goal' AS scored), NULL)
        )) AS attempts""",
    )
    latest_documents = get_latest_records(documents, ["game_id"], ["ingest_seq"])
    game_window = Window.partitionBy("game_id").orderBy("place")
    home_lead = expr("sum(int(attempt.scored) * if(by_home, 1, -1))").over(
        game_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    score_state_expr = """
        CASE WHEN coalesce(home_lead, 0) = 0 THEN 'tied'
             WHEN (home_lead > 0) = is_home THEN 'leading' ELSE 'trailing' END AS score_state"""
    return (
        join_unnested(
            _get_complete_games(tables), latest_documents, ["game_id"], "inner"
        )
        .selectExpr("*", "posexplode(attempts) AS (place, attempt)")
        .withColumn("by_home", expr(build_skater_is_home_expr("attempt.shooter")))
        .filter("by_home IS NOT NULL")
        .withColumn("home_lead", home_lead)
        .selectExpr(_UNPIVOT_TEAMS_EXPR, "home_lead", "by_home", "attempt.scored")
        .groupBy("team_abbrev", expr(score_state_expr))
        .agg(
            expr("count_if(by_home = is_home) AS attempts_for"),
            expr("count_if(by_home != is_home) AS attempts_against"),
            expr("count_if(scored AND by_home = is_home) AS goals_for"),
            expr("count_if(scored AND by_home != is_home) AS goals_against"),
            expr("count_if(by_home = is_home) / count(*) AS attempt_share"),
        )
    )


def _get_complete_games(tables: FeedTables) -> DataFrame:
    bundles = game_bundles(*map(tables.feeds.read, GAME_FEEDS))
    return bundles.filter(
        "status = 'complete' AND home_team_abbrev != away_team_abbrev"
    )
