"""End-to-end warehouse build from the feeds."""

import logging
from datetime import date

from rinkstats.plans.dimensions import load_players, load_teams
from rinkstats.plans.games import backfill_season, refresh_games
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def build_season(
    feeds: Feeds,
    warehouse: Warehouse,
    season: str,
    today: date,
    backfill_date: date | None = None,
) -> None:
    """Load teams and rosters, backfill the season, then refresh scheduled games through yesterday.

    The backfill runs as of ``backfill_date`` (default: ``today``), and the refresh resumes from its
    checkpoint. Order matters: profiles of players in loaded games overwrite their roster rows.
    A failed job raises, so subsequent jobs do not run.
    """
    warehouse.create_tables()
    _log.info("Loading teams and the rosters of %s", season)
    load_teams(feeds, warehouse)
    load_players(feeds, warehouse, season)
    _log.info("Backfilling season %s", season)
    backfill_season(feeds, warehouse, season, backfill_date or today)
    _log.info("Refreshing up to the eve of %s", today)
    refresh_games(feeds, warehouse, today)
