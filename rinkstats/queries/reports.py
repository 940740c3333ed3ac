"""Report queries, computed directly from the feeds."""

from pyspark.sql import DataFrame, SparkSession

from rinkstats.queries.inputs import feed_tables, read_seed_table
from rinkstats.reports import (
    estimates,
    faceoffs,
    game_logs,
    games,
    history,
    players,
    scoring,
    team_play,
    teams,
)
from rinkstats.sources.feed_schemas import PROFILE_FEED, ROSTER_FEED
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.table_schemas import PLAYERS


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater's profile and season totals, top scorers first."""
    return players.player_summary(feed_tables(spark, data_dir))


def player_by_id(
    spark: SparkSession, data_dir: str, player_id: int | str | None = "5100001"
) -> DataFrame:
    """Look up a stored player's names by an integer or string id."""
    return players.get_player_by_id(
        read_seed_table(spark, data_dir, PLAYERS), player_id
    )


def goal_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all skaters by goals."""
    return players.goal_leaderboard(feed_tables(spark, data_dir))


def goalie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goalie's season totals and save percentage."""
    return players.goalie_summary(feed_tables(spark, data_dir))


def skater_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater's per-game rates and faceoff percentage."""
    return players.skater_rates(feed_tables(spark, data_dir))


def goals_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals per scorer and game, flagging hat tricks."""
    return scoring.goals_per_game(feed_tables(spark, data_dir))


def assisted_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per goal with at least one assist."""
    return scoring.assisted_goals(feed_tables(spark, data_dir))


def scoring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each player assisted each scorer."""
    return scoring.scoring_pairs(feed_tables(spark, data_dir))


def player_team_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater's totals for each team they played for."""
    return game_logs.player_team_splits(feed_tables(spark, data_dir))


def skater_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater's game log with cumulative points and rolling totals."""
    return game_logs.skater_game_log(feed_tables(spark, data_dir))


def point_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater's longest point streak."""
    return game_logs.point_streaks(feed_tables(spark, data_dir))


def faceoff_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of skaters who faced off."""
    tables = feed_tables(spark, data_dir)
    return faceoffs.faceoff_matchups(tables.plays, tables.skater_lines)


def game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores and winner of each finished game."""
    return games.game_scores(feed_tables(spark, data_dir))


def goal_goalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each goal to the goalie who allowed it, where the box score is unambiguous."""
    return games.goal_goalies(feed_tables(spark, data_dir))


def game_winning_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's winning goal."""
    return games.game_winning_goals(feed_tables(spark, data_dir))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record, points and division rank."""
    return teams.team_standings(feed_tables(spark, data_dir))


def team_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top three scorers."""
    return teams.team_top_scorers(feed_tables(spark, data_dir))


def scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up goals by team, division and conference, with a grand total."""
    return teams.scoring_rollup(feed_tables(spark, data_dir))


def rest_day_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's results grouped by days since its previous game."""
    return teams.rest_day_splits(feed_tables(spark, data_dir))


def team_special_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's power-play and penalty-kill rates."""
    return team_play.team_special_teams(feed_tables(spark, data_dir))


def shot_attempt_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's share of shot attempts while leading, tied and trailing."""
    return team_play.shot_attempt_share(feed_tables(spark, data_dir))


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each player's team, position and sweater number."""
    return history.player_history(Feeds(spark, data_dir).read(PROFILE_FEED))


def roster_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players who joined or left between consecutive roster snapshots."""
    return history.roster_moves(Feeds(spark, data_dir).read(ROSTER_FEED))


def lineup_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater stat line with the player's profile as of the game date."""
    tables = feed_tables(spark, data_dir)
    return history.lineup_profile_as_of(tables, tables.feeds.read(PROFILE_FEED))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players in lineups per month and for the season."""
    return estimates.approx_active_players(feed_tables(spark, data_dir))


def approx_toi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ice time per game, by position."""
    return estimates.approx_toi_quantiles(feed_tables(spark, data_dir))


def approx_most_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which players and games are fetched most often."""
    return estimates.approx_most_fetched(Feeds(spark, data_dir))
