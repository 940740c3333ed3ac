"""Registries of the jobs, streams and reports available from the CLI."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rinkstats.functions.labels import Labels
from rinkstats.models import forecasts, networks, ratings, season_odds, styles
from rinkstats.plans import dimensions, purges, responses, results, season, totals
from rinkstats.plans import games as game_loads
from rinkstats.plans.checkpoints import read_checkpoint
from rinkstats.quality import constraints, documents, fetching, reconciliation
from rinkstats.reports import (
    estimates,
    faceoffs,
    game_logs,
    games,
    history,
    loads,
    players,
    scoring,
    team_play,
    teams,
)
from rinkstats.sources.feed_schemas import (
    BOXSCORE_FEED,
    GAME_FEEDS,
    PROFILE_FEED,
    ROSTER_FEED,
    SCHEDULE_FEED,
    STORY_FEED,
    Feed,
)
from rinkstats.sources.feeds import Feeds, is_fetched_before
from rinkstats.sources.table_schemas import LAST_UPDATE, PLAYERS
from rinkstats.sources.warehouse import Warehouse
from rinkstats.streaming import live, monitors
from rinkstats.streaming import loads as streaming_loads
from rinkstats.tables import FeedTables, StoredTables, Tables
from rinkstats.transforms.schedule import pending_games


class UsageError(ValueError):
    """Raised when a command is missing a required option."""


@dataclass(frozen=True)
class Context:
    """Paths and parameters for one CLI invocation. Each is required only when it is used."""

    spark: SparkSession
    feeds_folder: str | None
    file_format: str
    warehouse_folder: str | None
    labels: Labels
    today: date
    season_name: str | None = None
    since: date | None = None
    origin: int | None = None

    @cached_property
    def feeds(self) -> Feeds:
        folder = _require_option(self.feeds_folder, "--feeds")
        return Feeds(self.spark, folder, self.file_format, self.labels)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, _require_option(self.warehouse_folder, "--warehouse")
        )

    @cached_property
    def feed_tables(self) -> FeedTables:
        return FeedTables(self.feeds)

    @cached_property
    def tables(self) -> Tables:
        """Stored tables if a warehouse is configured, otherwise tables derived from the feeds."""
        if self.warehouse_folder:
            return StoredTables(self.warehouse, self.labels)
        return self.feed_tables

    @property
    def checkpoint(self) -> date:
        return read_checkpoint(self.warehouse.read(LAST_UPDATE))

    @property
    def season(self) -> str:
        return _require_option(self.season_name, "--season")


def _require_option(value, option: str):
    if value is None:
        raise UsageError(f"this command needs {option}")
    return value


def _read_recent_feed(c: Context, feed: Feed) -> DataFrame:
    feed_df = c.feeds.read(feed)
    return feed_df if c.since is None else feed_df.filter(~is_fetched_before(c.since))


# Job name -> (description, callable). A job may return a DataFrame, which the CLI counts by status.
JOBS: dict[str, tuple[str, Callable[[Context], DataFrame | None]]] = {
    "build-season": (
        "run load-teams, load-players, backfill and refresh in turn",
        lambda c: season.build_season(c.feeds, c.warehouse, c.season, c.today),
    ),
    "load-teams": (
        "insert new teams and update known ones",
        lambda c: dimensions.load_teams(c.feeds, c.warehouse),
    ),
    "load-players": (
        "load the season's rosters into the players table",
        lambda c: dimensions.load_players(c.feeds, c.warehouse, c.season),
    ),
    "sync-players": (
        "give everyone in a lineup their latest biography",
        lambda c: dimensions.sync_players(c.feeds, c.warehouse, c.feed_tables.lineups),
    ),
    "backfill": (
        "load the season's games from before yesterday and set the checkpoint",
        lambda c: game_loads.backfill_season(c.feeds, c.warehouse, c.season, c.today),
    ),
    "refresh": (
        "load the games scheduled since the checkpoint and advance it",
        lambda c: game_loads.refresh_games(c.feeds, c.warehouse, c.today),
    ),
    "catch-up": (
        "load the season's games whose documents were corrected or completed later",
        lambda c: game_loads.reload_changed_games(
            c.feeds, c.warehouse, c.season, c.today
        ),
    ),
    "retry": (
        "try the quarantined games again",
        lambda c: game_loads.retry_quarantined_games(c.feeds, c.warehouse),
    ),
    "upsert-games": (
        "store the rows of the documents fetched from --since on, even of incomplete games",
        lambda c: game_loads.upsert_game_tables(
            c.warehouse, *[_read_recent_feed(c, feed) for feed in GAME_FEEDS], c.labels
        ),
    ),
    "fill-results": (
        "set the stored games' scores and the stored goals' goalies",
        lambda c: results.fill_results(c.warehouse),
    ),
    "update-totals": (
        "apply the documents fetched from --since on to the per-player totals",
        lambda c: totals.apply_documents(
            c.warehouse,
            _read_recent_feed(c, STORY_FEED),
            _read_recent_feed(c, BOXSCORE_FEED),
        ),
    ),
    "ingest-boxscores": (
        "parse raw box-score responses and quarantine broken ones",
        lambda c: responses.ingest_boxscore_json(c.feeds, c.warehouse),
    ),
    "load-raw": (
        "load the games whose box scores landed as raw responses",
        lambda c: responses.load_raw_boxscores(c.feeds, c.warehouse),
    ),
    "purge": (
        "delete the stored goals, assists and lines that corrections withdrew",
        lambda c: purges.purge_withdrawn_rows(c.feeds, c.warehouse).selectExpr(
            "concat('deleted from ', table_name) AS status"
        ),
    ),
}

STREAMS = {
    "refresh": streaming_loads.refresh_stream,
    "player-upserts": streaming_loads.stream_player_upserts,
    "play-counters": live.stream_play_counters,
    "scoring-totals": live.stream_scoring_totals,
    "goal-alerts": live.stream_goal_alerts,
    "game-bundles": monitors.stream_game_bundles,
    "fetch-volume": monitors.stream_fetch_volume,
}

# Reports whose only required argument is a Tables instance.
TABLE_REPORTS: list[Callable[[Tables], DataFrame]] = [
    players.player_summary,
    players.goal_leaderboard,
    players.goalie_summary,
    players.skater_rates,
    scoring.goals_per_game,
    scoring.assisted_goals,
    scoring.scoring_pairs,
    game_logs.player_team_splits,
    game_logs.skater_game_log,
    game_logs.point_streaks,
    games.game_scores,
    games.goal_goalies,
    games.game_winning_goals,
    teams.team_standings,
    teams.team_top_scorers,
    teams.scoring_rollup,
    teams.rest_day_splits,
    loads.game_contents,
    reconciliation.shot_reconciliation,
    estimates.approx_active_players,
    estimates.approx_toi_quantiles,
    ratings.team_elo,
    ratings.team_adjusted_scoring,
    networks.assist_network_rank,
    networks.teammate_groups,
    networks.scoring_units,
    styles.similar_skaters,
    styles.skater_role_clusters,
    styles.position_model,
]


def _wrap_table_report(
    report: Callable[[Tables], DataFrame],
) -> Callable[[Context], DataFrame]:
    return lambda c: report(c.tables)


def _faceoff_matchups(c: Context) -> DataFrame:
    return faceoffs.faceoff_matchups(c.feed_tables.plays, c.tables.skater_lines)


REPORTS: dict[str, Callable[[Context], DataFrame]] = {
    **{report.__name__: _wrap_table_report(report) for report in TABLE_REPORTS},
    "home_win_model": lambda c: forecasts.home_win_model(
        c.tables, _require_option(c.since, "--since")
    ),
    "points_projection": lambda c: forecasts.points_projection(
        c.tables, c.since or c.today
    ),
    "division_odds": lambda c: season_odds.division_odds(
        c.feed_tables, c.since or c.today
    ),
    "team_special_teams": lambda c: team_play.team_special_teams(c.feed_tables),
    "shot_attempt_share": lambda c: team_play.shot_attempt_share(c.feed_tables),
    "teammate_distance": lambda c: networks.teammate_distance(c.tables, c.origin),
    "faceoff_matchups": _faceoff_matchups,
    "faceoff_strength": lambda c: ratings.faceoff_strength(_faceoff_matchups(c)),
    "player_history": lambda c: history.player_history(c.feeds.read(PROFILE_FEED)),
    "roster_moves": lambda c: history.roster_moves(c.feeds.read(ROSTER_FEED)),
    "lineup_profile_as_of": lambda c: history.lineup_profile_as_of(
        c.tables, c.feeds.read(PROFILE_FEED)
    ),
    "pending_games": lambda c: pending_games(
        c.feeds.read(SCHEDULE_FEED), c.checkpoint, c.today
    ),
    "refresh_backlog": lambda c: loads.refresh_backlog(
        c.feeds.read(SCHEDULE_FEED), c.checkpoint, c.today
    ),
    "fetch_backlog": lambda c: fetching.fetch_backlog(c.feeds, c.season, c.today),
    "redundant_fetches": lambda c: fetching.redundant_fetches(c.feeds),
    "quarantined_games": lambda c: game_loads.quarantined_games(c.warehouse),
    "check_constraints": lambda c: constraints.check_constraints(
        documents.get_candidate_rows(c.feeds)
    ),
    "check_foreign_keys": lambda c: constraints.check_foreign_keys(
        constraints.get_tables_by_spec(c.tables)
    ),
    "check_required_fields": lambda c: documents.check_required_fields(c.feeds),
    "check_duplicate_keys": lambda c: documents.check_duplicate_keys(c.feeds, c.season),
    "feed_inventory": lambda c: documents.feed_inventory(c.feeds),
    "malformed_lines": lambda c: documents.malformed_lines(c.feeds),
    "label_census": lambda c: documents.label_census(c.feed_tables),
    "approx_most_fetched": lambda c: estimates.approx_most_fetched(c.feeds),
    "play_credits": lambda c: reconciliation.play_credits(
        c.tables, c.feed_tables.plays
    ),
    "new_players": lambda c: reconciliation.new_players(
        c.feed_tables.lineups, c.warehouse.read(PLAYERS), c.feed_tables.players
    ),
    "schedule_coverage": lambda c: reconciliation.schedule_coverage(c.feeds),
    "late_corrections": lambda c: reconciliation.late_corrections(
        c.tables.games, c.feeds.read(STORY_FEED)
    ),
    "live_counters": lambda c: live.live_counters(c.warehouse),
    "live_scoring": lambda c: live.live_scoring(c.warehouse),
    "goal_alerts": lambda c: live.goal_alerts(c.warehouse),
}
