"""Job that populates the derived columns that no feed provides."""

from rinkstats.reports.games import game_scores, goal_goalies
from rinkstats.sources.table_schemas import GAMES, GOALS
from rinkstats.sources.warehouse import Warehouse
from rinkstats.tables import StoredTables


def fill_results(warehouse: Warehouse) -> None:
    """Populate each game's score and each goal's goalie, writing only the changed rows.

    Loading a game leaves these columns null, so run this after the loads.
    """
    tables = StoredTables(warehouse)
    score_cols = ["game_id", "home_score", "away_score"]
    goalie_cols = ["goal_id", "goalie_id"]
    score_updates = (
        game_scores(tables).select(score_cols).subtract(tables.games.select(score_cols))
    )
    goalie_updates = (
        goal_goalies(tables)
        .select(goalie_cols)
        .subtract(tables.goals.select(goalie_cols))
    )
    warehouse.update({GAMES: score_updates, GOALS: goalie_updates})
