"""Historical reports. These read the feeds because the stored tables overwrite earlier values."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, expr, lag, last, lit

from rinkstats.functions.lists import concat_arrays
from rinkstats.operators.joins import lookup_join, never_broadcast
from rinkstats.operators.ordered import OrderedGroups
from rinkstats.operators.stack import union_by_name
from rinkstats.reports.game_logs import with_game_date
from rinkstats.sources.feed_schemas import ROSTER_FEED, ROSTER_LISTS
from rinkstats.tables import Tables
from rinkstats.transforms.players import extract_valid_profiles


def _flag_changes(documents: WindowSpec) -> dict[str, Column]:
    return {"is_change": ~lag("tracked").over(documents).eqNullSafe(col("tracked"))}


def player_history(profile_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's team, position and sweater number.

    Every change starts a new numbered version, even if it reverts to earlier values. The current
    version has a null ``valid_to``.
    """
    profiles = extract_valid_profiles(profile_feed).selectExpr(
        "player_id",
        "ingest_seq",
        "fetched_at",
        "struct(current_team_abbrev AS team_abbrev, position_code, sweater_number) AS tracked",
    )
    versioned_profiles = (
        OrderedGroups.of(profiles.distinct(), ["player_id"], ["ingest_seq"])
        .with_lookback(1, _flag_changes)
        .with_running_sums(own_version=expr("int(is_change)"))
    )
    # A version's first document also sets the previous version's ``valid_to``, so emit it for both.
    version_offsets_expr = "if(is_change AND own_version > 1, array(0, 1), array(0))"
    return (
        versioned_profiles.rows.selectExpr(
            "*", f"explode({version_offsets_expr}) AS back"
        )
        .groupBy("player_id", expr("int(own_version - back) AS version"))
        .agg(
            expr("any_value(tracked) FILTER (WHERE back = 0) AS tracked"),
            expr("count_if(back = 0) AS documents"),
            expr("min(fetched_at) FILTER (WHERE back = 0 AND is_change) AS valid_from"),
            expr("min(fetched_at) FILTER (WHERE back = 1) AS valid_to"),
        )
        .select(
            "player_id", "version", "tracked.*", "documents", "valid_from", "valid_to"
        )
    )


def roster_moves(roster_feed: DataFrame) -> DataFrame:
    """Return the players who ``joined`` or ``left`` between consecutive roster snapshots."""
    player_ids = array_compact(concat_arrays(*ROSTER_LISTS, field="id")).alias(
        "players"
    )
    rosters = roster_feed.select(
        "ingest_seq", *ROSTER_FEED.request_key, player_ids
    ).distinct()
    rosters_with_previous = OrderedGroups.of(
        rosters, ROSTER_FEED.request_key, ["ingest_seq"]
    ).with_lookback(1, lambda window: {"before": lag("players").over(window)})
    moves_expr = """
        stack(2, 'joined', array_except(players, before), 'left', array_except(before, players))
        AS (move, moved)"""
    return rosters_with_previous.rows.selectExpr(
        "ingest_seq", "team_abbrev", "season", moves_expr
    ).selectExpr(
        "ingest_seq", "explode(moved) AS player_id", "team_abbrev", "season", "move"
    )


def lineup_profile_as_of(tables: Tables, profile_feed: DataFrame) -> DataFrame:
    """Join each skater stat line to the latest profile fetched on or before the game date.

    The as-of join is resolved per player and day because the number of days is small, whereas the
    number of stat lines and profiles per player is unbounded.
    """
    join_keys = ["player_id", "game_date"]
    stat_lines = with_game_date(tables.skater_lines, tables).select(
        *join_keys, "game_id", "team_abbrev"
    )
    profiles = extract_valid_profiles(profile_feed).selectExpr(
        "player_id",
        "date(fetched_at) AS game_date",
        "struct(fetched_at, ingest_seq, current_team_abbrev, weight_lbs) AS profile",
    )
    as_of_window = Window.partitionBy("player_id").orderBy("game_date")
    game_day_profiles = (
        union_by_name(
            [profiles, stat_lines.select(*join_keys, lit(True).alias("played"))]
        )
        .groupBy(*join_keys)
        .agg(F.max("profile").alias("profile"), F.max("played").alias("played"))
        .withColumn("profile", last("profile", ignorenulls=True).over(as_of_window))
        .filter("played AND profile IS NOT NULL")
        .drop("played")
    )
    return lookup_join(
        stat_lines, never_broadcast(game_day_profiles), join_keys
    ).selectExpr(
        "player_id",
        "game_id",
        "game_date",
        "profile.ingest_seq AS profile_seq",
        "profile.current_team_abbrev AS profile_team",
        "profile.weight_lbs",
        "profile.current_team_abbrev = team_abbrev AS same_team",
    )
