"""Reconciliation checks between feeds that describe the same games and players."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from rinkstats.operators.joins import (
    join_unnested,
    lookup_within_document,
    never_broadcast,
)
from rinkstats.operators.upsert import get_latest_records
from rinkstats.reports.games import with_opposing_goalies
from rinkstats.sources.feed_schemas import GAME_FEEDS, SCHEDULE_FEED
from rinkstats.sources.feeds import Feeds
from rinkstats.tables import Tables
from rinkstats.transforms import plays as play_lists
from rinkstats.transforms.boxscores import IS_FINISHED
from rinkstats.transforms.bundles import game_bundles
from rinkstats.transforms.schedule import extract_scheduled_games
from rinkstats.transforms.scoring import goals_with_assists, project_stories


def play_credits(tables: Tables, plays: DataFrame) -> DataFrame:
    """Return each play credit with a ``status`` showing whether it matches a skater line."""
    credits = play_lists.play_credits(plays)
    enriched = credits
    for role, lines in {
        "skater": tables.skater_lines,
        "goalie": tables.goalie_game_stats,
    }.items():
        role_lookup = lines.selectExpr("game_id", "player_id", f"true AS is_{role}")
        enriched = lookup_within_document(enriched, role_lookup, "game_id", "player_id")
    status_sql = """
        CASE WHEN player_id IS NULL THEN 'no_player' WHEN is_skater THEN 'credited'
             WHEN is_goalie THEN 'goalie' ELSE 'not_listed' END AS status"""
    return enriched.selectExpr(*credits.columns, status_sql)


def shot_reconciliation(tables: Tables) -> DataFrame:
    """Reconcile each team's shots and goals in each game with the opposing goalies' stats."""
    goal_counts = tables.goals.groupBy("game_id", "player_id").agg(
        count("*").alias("goals")
    )
    lines = tables.skater_lines.filter("team_abbrev IS NOT NULL")
    team_totals = (
        lookup_within_document(lines, goal_counts, "game_id", "player_id")
        .groupBy("game_id", "team_abbrev")
        .agg(expr("sum(shots) AS shots"), expr("coalesce(sum(goals), 0) AS goals"))
    )
    goalie_cols = ["shots_against", "goals_allowed"]
    sum_exprs = [
        f"aggregate(opposing.{name}, bigint(NULL), (total, n) -> coalesce(total, 0) + n) AS {name}"
        for name in goalie_cols
    ]
    return (
        with_opposing_goalies(team_totals, tables.goalie_game_stats, *goalie_cols)
        .selectExpr(*team_totals.columns, *sum_exprs)
        .withColumn(
            "agrees", expr("shots <=> shots_against AND goals <=> goals_allowed")
        )
    )


def new_players(
    lineups: DataFrame, stored_players: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each lineup player's game count, and whether they are new and have a profile."""
    lineup_players = (
        lineups.select("game_id", "player_id")
        .distinct()
        .groupBy("player_id")
        .agg(count("*").alias("games"))
    )
    for flag, players in {"stored": stored_players, "profiled": profiles}.items():
        flag_lookup = players.selectExpr("player_id", f"true AS {flag}")
        lineup_players = join_unnested(lineup_players, flag_lookup, ["player_id"])
    return lineup_players.selectExpr(
        "player_id",
        "games",
        "stored IS NULL AS is_new",
        "profiled IS NOT NULL AS has_profile",
    )


def schedule_coverage(feeds: Feeds) -> DataFrame:
    """Count each day's scheduled games that are loadable, rescheduled or not in any manifest."""
    bundles = game_bundles(*map(feeds.read, GAME_FEEDS))
    games = bundles.selectExpr(
        "game_id", "status", f"if({IS_FINISHED}, game_date, NULL) AS played_on"
    )
    manifest_games = (
        feeds.manifest().select("game_id").distinct().withColumn("listed", lit(True))
    )
    # A game has at most one row per day, so the number of days bounds the rows per join key.
    return (
        extract_scheduled_games(feeds.read(SCHEDULE_FEED))
        .join(never_broadcast(games), "game_id", "left")
        .join(never_broadcast(manifest_games), "game_id", "left")
        .groupBy("sched_date")
        .agg(
            expr("count(game_id) AS scheduled"),
            expr("count_if(status = 'complete') AS loadable"),
            expr("count_if(played_on != sched_date) AS moved"),
            expr("count(game_id) - count(listed) AS not_in_manifest"),
        )
    )


def late_corrections(games: DataFrame, story_feed: DataFrame) -> DataFrame:
    """Find goals that changed after the day a daily refresh would load their game."""
    # Only the latest story per game and day is needed, which limits rows for often-refetched games.
    fetches = project_stories(story_feed, "date(fetched_at) AS fetched_on")
    daily_stories = get_latest_records(
        fetches, ["game_id", "fetched_on"], ["story_seq"]
    )
    versions = (
        daily_stories.join(games.select("game_id", "game_date"), "game_id")
        .withColumn(
            "loaded_seq", expr("if(fetched_on <= game_date + 1, story_seq, NULL)")
        )
        .groupBy("game_id")
        .agg(
            expr("max(loaded_seq) < max(story_seq) AS superseded"),
            expr("max_by(periods, loaded_seq) AS loaded"),
            expr("max_by(periods, story_seq) AS current"),
        )
        .filter("superseded")
        .selectExpr(
            "game_id", "stack(2, false, loaded, true, current) AS (is_new, periods)"
        )
    )
    change_type_sql = """
        CASE WHEN old_player_id IS NULL THEN 'added'
             WHEN new_player_id IS NULL THEN 'withdrawn'
             WHEN old_player_id != new_player_id THEN 'scorer'
             WHEN old_assists != new_assists THEN 'assists' END AS change_type"""
    return (
        goals_with_assists(versions, "is_new")
        .groupBy("game_id", "goal_id")
        .agg(
            expr("max(player_id) FILTER (WHERE NOT is_new) AS old_player_id"),
            expr("max(player_id) FILTER (WHERE is_new) AS new_player_id"),
            expr("max(sort_array(assists)) FILTER (WHERE NOT is_new) AS old_assists"),
            expr("max(sort_array(assists)) FILTER (WHERE is_new) AS new_assists"),
        )
        .selectExpr(
            "goal_id", "game_id", change_type_sql, "old_player_id", "new_player_id"
        )
        .filter("change_type IS NOT NULL")
    )
