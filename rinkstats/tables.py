"""Input tables for reports and models, read from the warehouse or computed from the feeds."""

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rinkstats.functions.labels import DEFAULT_LABELS, Labels
from rinkstats.operators.upsert import upsert_update
from rinkstats.sources import table_schemas
from rinkstats.sources.feed_schemas import (
    BOXSCORE_FEED,
    PLAY_FEED,
    PROFILE_FEED,
    STORY_FEED,
    TEAM_FEED,
)
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.warehouse import Warehouse
from rinkstats.transforms import boxscores, players, plays, scoring, teams


class Tables(Protocol):
    """Tables available to reports. Each DataFrame has one row per primary key."""

    labels: Labels
    teams: DataFrame
    players: DataFrame
    games: DataFrame
    goals: DataFrame
    assists: DataFrame
    skater_game_stats: DataFrame
    goalie_game_stats: DataFrame
    # The box-score columns of skater_game_stats, which do not depend on play lists.
    skater_lines: DataFrame
    # Player, game and team for every skater and goalie stat line.
    lineups: DataFrame
    # Goals, each with an array of (player_id, assist_type) assists.
    goals_with_assists: DataFrame


@dataclass(frozen=True)
class FeedTables:
    """Tables computed from the latest feed documents, even those that a load would reject.

    ``known_teams`` holds existing teams that the team feed may no longer list.
    """

    feeds: Feeds
    known_teams: DataFrame | None = None

    @property
    def labels(self) -> Labels:
        return self.feeds.labels

    @cached_property
    def boxscores(self) -> DataFrame:
        return boxscores.get_latest_boxscores(self.feeds.read(BOXSCORE_FEED))

    @cached_property
    def stories(self) -> DataFrame:
        return scoring.get_latest_stories(self.feeds.read(STORY_FEED))

    @cached_property
    def plays(self) -> DataFrame:
        return plays.explode_plays(
            plays.get_latest_play_lists(self.feeds.read(PLAY_FEED))
        )

    @cached_property
    def teams(self) -> DataFrame:
        latest_df = teams.get_latest_teams(self.feeds.read(TEAM_FEED))
        if self.known_teams is None:
            return latest_df
        return upsert_update(self.known_teams, latest_df, table_schemas.TEAMS.key)

    @cached_property
    def players(self) -> DataFrame:
        return players.get_latest_profiles(self.feeds.read(PROFILE_FEED))

    @cached_property
    def games(self) -> DataFrame:
        return boxscores.extract_games(self.boxscores, self.labels)

    @cached_property
    def skater_lines(self) -> DataFrame:
        return boxscores.skater_lines(self.boxscores)

    @cached_property
    def skater_game_stats(self) -> DataFrame:
        return plays.skater_game_stats(self.skater_lines, self.plays)

    @cached_property
    def goalie_game_stats(self) -> DataFrame:
        return boxscores.extract_goalie_lines(self.boxscores)

    @cached_property
    def lineups(self) -> DataFrame:
        return boxscores.lineups(self.boxscores)

    @cached_property
    def goals_with_assists(self) -> DataFrame:
        return scoring.goals_with_assists(self.stories)

    @cached_property
    def goals(self) -> DataFrame:
        return scoring.extract_goal_rows(self.goals_with_assists)

    @cached_property
    def assists(self) -> DataFrame:
        return scoring.extract_assist_rows(self.goals_with_assists)


class StoredTables:
    """Warehouse tables read from a snapshot taken at construction, unaffected by later loads."""

    def __init__(self, warehouse: Warehouse, labels: Labels = DEFAULT_LABELS):
        self.snapshot = warehouse.snapshot()
        self.labels = labels

    @cached_property
    def teams(self) -> DataFrame:
        return self.snapshot.read(table_schemas.TEAMS)

    @cached_property
    def players(self) -> DataFrame:
        return self.snapshot.read(table_schemas.PLAYERS)

    @cached_property
    def games(self) -> DataFrame:
        return self.snapshot.read(table_schemas.GAMES)

    @cached_property
    def goals(self) -> DataFrame:
        return self.snapshot.read(table_schemas.GOALS)

    @cached_property
    def assists(self) -> DataFrame:
        return self.snapshot.read(table_schemas.ASSISTS)

    @cached_property
    def skater_game_stats(self) -> DataFrame:
        return self.snapshot.read(table_schemas.SKATER_GAME_STATS)

    @cached_property
    def goalie_game_stats(self) -> DataFrame:
        return self.snapshot.read(table_schemas.GOALIE_GAME_STATS)

    @cached_property
    def skater_lines(self) -> DataFrame:
        return self.skater_game_stats.drop(*plays.COUNTER_COLUMNS)

    @cached_property
    def lineups(self) -> DataFrame:
        columns = ["player_id", "game_id", "team_abbrev"]
        return self.skater_game_stats.select(columns).union(
            self.goalie_game_stats.select(columns)
        )

    @cached_property
    def goals_with_assists(self) -> DataFrame:
        # A goal's assists all come from one document, so the collected array is bounded.
        assists_by_goal_df = self.assists.groupBy("goal_id").agg(
            expr("collect_list(struct(player_id, assist_type)) AS assists")
        )
        return self.goals.join(assists_by_goal_df, "goal_id", "left").withColumn(
            "assists", expr("coalesce(assists, array())")
        )
