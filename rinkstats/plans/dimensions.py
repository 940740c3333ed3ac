"""Load jobs for the teams and players dimension tables."""

from pyspark.sql import DataFrame

from rinkstats.operators.joins import IdSet
from rinkstats.sources.feed_schemas import PROFILE_FEED, ROSTER_FEED, TEAM_FEED
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.table_schemas import PLAYERS, REJECTED_DOCUMENTS, TEAMS
from rinkstats.sources.warehouse import Warehouse
from rinkstats.transforms import players, teams


def load_teams(feeds: Feeds, warehouse: Warehouse) -> None:
    """Upsert teams and quarantine incomplete documents."""
    team_feed = feeds.read(TEAM_FEED)
    warehouse.commit(
        {
            TEAMS: teams.get_latest_teams(team_feed),
            REJECTED_DOCUMENTS: teams.get_rejected_teams(team_feed),
        }
    )


def load_players(feeds: Feeds, warehouse: Warehouse, season: str) -> None:
    """Upsert the players on each listed team's roster and quarantine incomplete entries."""
    rosters = players.get_latest_rosters(
        feeds.read(ROSTER_FEED), feeds.read(TEAM_FEED), season
    )
    warehouse.commit(
        {
            PLAYERS: players.extract_roster_players(rosters),
            REJECTED_DOCUMENTS: players.get_rejected_roster_entries(rosters),
        }
    )


def sync_players(feeds: Feeds, warehouse: Warehouse, lineups: DataFrame) -> None:
    """Upsert each player in ``lineups`` from their latest profile, if they have one."""
    warehouse.upsert(PLAYERS, lineup_profiles(feeds, lineups))


def lineup_profiles(feeds: Feeds, lineups: DataFrame) -> DataFrame:
    """Return a players table row for each player in ``lineups`` who has a valid profile."""
    player_ids = IdSet.of(lineups.select("player_id"))
    profiles = players.get_latest_profiles(
        player_ids.prefilter(feeds.read(PROFILE_FEED), "player_id")
    )
    return player_ids.finish(profiles)
