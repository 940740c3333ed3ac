"""Approximate aggregates using mergeable sketches: tasks shuffle fixed-size summaries, not rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from rinkstats.operators.joins import lookup_join
from rinkstats.operators.stack import union_by_name
from rinkstats.reports.game_logs import with_game_date
from rinkstats.sources.feed_schemas import GAME_FEEDS, PROFILE_FEED
from rinkstats.sources.feeds import Feeds
from rinkstats.tables import Tables

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_HLL_PRECISION_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the frequent-items sketch's error is below 0.1% of the row count, so a
# 0.75% threshold finds every key with at least 1% of the rows and none with less than 0.5%.
_MAX_TRACKED_KEYS = 6_000
_HEAVY_HITTER_THRESHOLD = 0.0075


def approx_active_players(tables: Tables) -> DataFrame:
    """Estimate the distinct players in lineups per month (``YYYY-MM``) and overall (``all``)."""
    return (
        with_game_date(tables.lineups, tables)
        .groupBy(trunc("game_date", "month").alias("month"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("player_id", _HLL_PRECISION_BITS).alias("sketch"),
        )
        .rollup("month")
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("players"),
        )
        .selectExpr(
            "coalesce(date_format(month, 'yyyy-MM'), 'all') AS span",
            "line_count",
            "players",
        )
    )


def approx_toi_quantiles(tables: Tables) -> DataFrame:
    """Estimate per-game ice time quantiles by position, excluding stat lines with no ice time."""
    stat_lines = tables.skater_lines.filter("toi > 0").select("player_id", "toi")
    quantiles = percentile_approx("toi", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        lookup_join(
            stat_lines,
            tables.players.select("player_id", "position_code"),
            ["player_id"],
        )
        .fillna("(unknown)", "position_code")
        .groupBy("position_code")
        .agg(count("*").alias("line_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "position_code",
            "line_count",
            *[f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)],
        )
    )


def approx_most_fetched(feeds: Feeds) -> DataFrame:
    """Find heavy hitters: players and games with roughly 1% or more of their feed's fetches."""
    fetches = union_by_name(
        feeds.read(feed).selectExpr(
            f"'{feed.name}' AS feed", f"{feed.request_key[0]} AS key"
        )
        for feed in (PROFILE_FEED, *GAME_FEEDS)
    )
    return (
        fetches.groupBy("feed")
        .agg(
            expr("count(*) AS feed_rows"),
            expr(
                f"approx_top_k(key, {_MAX_TRACKED_KEYS}, {_MAX_TRACKED_KEYS}) AS frequent"
            ),
        )
        .selectExpr(
            "feed", "feed_rows", "inline(frequent) AS (request_key, estimated_rows)"
        )
        .filter(col("estimated_rows") >= _HEAVY_HITTER_THRESHOLD * col("feed_rows"))
        .select("feed", "request_key", "feed_rows", "estimated_rows")
    )
