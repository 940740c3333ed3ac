"""Report tests beyond SQL row comparison: ordering, parameters, estimates and stored tables."""

import random

import numpy as np
import pytest

from rinkstats import Feeds, FeedTables, Labels, StoredTables, Warehouse
from rinkstats.models.networks import teammate_distance
from rinkstats.quality.constraints import get_tables_by_spec
from rinkstats.queries import reports, sql
from rinkstats.queries.inputs import feed_tables
from rinkstats.reports import game_logs, games, players, scoring, teams
from tests.comparing import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.landing import create_df, write_data_folder
from tests.small_league import make_document


@pytest.fixture(params=["messy_dir", "large_season_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stored(spark, messy_dir, tmp_path_factory) -> StoredTables:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    warehouse.commit(get_tables_by_spec(feed_tables(spark, messy_dir)))
    return StoredTables(warehouse)


@pytest.mark.parametrize(
    "report",
    [
        players.player_summary,
        players.goalie_summary,
        scoring.assisted_goals,
        scoring.scoring_pairs,
        game_logs.skater_game_log,
        games.goal_goalies,
        teams.team_standings,
    ],
    ids=lambda report: report.__name__,
)
def test_reports_on_stored_tables_match_reports_on_feeds(stored, messy_dir, report):
    assert_matches_sql(report(stored), messy_dir, sql.statement(report.__name__))


def test_summary_and_leaderboard_are_sorted_by_rank(spark, messy_dir, as_if_large):
    expected_sql = """
        SELECT place, first_name, last_name, goals, weight_lbs
        FROM goal_leaderboard NATURAL JOIN profile_players"""
    expected = sorted(fetch_sql_rows(messy_dir, expected_sql))
    summary = reports.player_summary(spark, messy_dir).collect()
    assert [(r.first_name, r.last_name, r.goals, r.weight) for r in summary] == [
        row[1:] for row in expected
    ]
    assert [
        row[1:] for row in reports.goal_leaderboard(spark, messy_dir).collect()
    ] == [row[:4] for row in expected]


@pytest.mark.parametrize(
    ("player_id", "found"),
    [(2**40, True), (str(2**40), True)]
    + [
        (bad_id, False)
        for bad_id in (1, None, "", "abc", f"{2**40}.5", "9" * 30, "1 OR 1 = 1")
    ],
)
def test_get_player_by_id_accepts_int_or_string(spark, player_id, found):
    schema = "player_id long, first_name string, last_name string"
    players_df = create_df(spark, [(2**40, "Al", "Ames")], schema)
    assert (
        players.get_player_by_id(players_df, player_id).collect()
        == [("Al", "Ames")] * found
    )


def test_custom_label_mappings_are_applied(spark, small_feeds):
    labels = Labels(
        power_play=("even strength", "it's on"), regulation=("OT",), shootout=("REG",)
    )
    tables = FeedTables(Feeds(spark, small_feeds.folder, labels=labels))
    game_flags_df = tables.games.select("game_id", "ot", "shootout")
    assert_rows_equal(
        game_flags_df, [(101, True, True), (102, True, False), (103, False, False)]
    )
    totals_df = scoring.compute_scoring_totals(tables).filter("goals > 0")
    assert_rows_equal(
        totals_df.select("player_id", "power_play_goals"), [(1, 1), (4, 1)]
    )


@pytest.mark.parametrize(("origin", "reached"), [(7, {7: 0, 4: 1, 6: 1}), (99, {})])
def test_teammate_distance_from_custom_origin(small_feeds, origin, reached):
    distances_df = teammate_distance(FeedTables(small_feeds), origin)
    assert_rows_equal(
        distances_df,
        [(player_id, reached.get(player_id)) for player_id in (1, 2, 3, 4, 6, 7)],
    )


def test_approx_active_players_is_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT coalesce(month, 'all'), count(*), count(DISTINCT player_id)
           FROM (SELECT *, strftime(game_date, '%Y-%m') AS month
                 FROM lineups JOIN project_games USING (game_id))
           GROUP BY ROLLUP (month)""",
    )
    estimated = reports.approx_active_players(spark, data_dir).collect()
    for row, (span, line_count, player_count) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert (row.span, row.line_count) == (span, line_count)
        assert abs(row.players - player_count) <= max(2, 0.05 * player_count)


def test_approx_toi_quantiles_are_within_half_a_percentile(spark, data_dir):
    toi_by_position = dict(
        fetch_sql_rows(
            data_dir,
            """SELECT coalesce(position_code, '(unknown)'), list(toi)
               FROM skater_lines LEFT JOIN profile_players USING (player_id)
               WHERE toi > 0 GROUP BY 1""",
        )
    )
    estimated = reports.approx_toi_quantiles(spark, data_dir).collect()
    assert sorted(row.position_code for row in estimated) == sorted(toi_by_position)
    for position, line_count, *quantiles in estimated:
        toi_values = np.array(toi_by_position[position])
        assert line_count == len(toi_values)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in toi_values
            assert (toi_values < value).mean() <= probability + 0.005
            assert (toi_values <= value).mean() >= probability - 0.005


def test_approx_most_fetched_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    player_ids = [*range(10, 29_560), *[1] * 301, *[2] * 149]
    random.Random(0).shuffle(player_ids)
    profiles = [
        make_document(seq, player_id=player_id)
        for seq, player_id in enumerate(player_ids)
    ]
    folder = write_data_folder(tmp_path, {"profile_feed": profiles})
    (heavy_hitter,) = reports.approx_most_fetched(spark, folder).collect()
    assert heavy_hitter[:3] == ("profile_feed", 1, 30_000)
    assert abs(heavy_hitter.estimated_rows - 301) <= 30


def test_approx_most_fetched_finds_all_heavy_hitters_and_no_rare_keys(spark, data_dir):
    key_columns = {
        "profile": "player_id",
        "boxscore": "id",
        "play": "game_id",
        "story": "game_id",
    }
    estimated = reports.approx_most_fetched(spark, data_dir).collect()
    for feed, key in key_columns.items():
        exact = dict(
            fetch_sql_rows(
                data_dir, f"SELECT {key}, count(*) FROM {feed}_feed GROUP BY 1"
            )
        )
        total_rows = sum(exact.values())
        feed_estimates = [row for row in estimated if row.feed == f"{feed}_feed"]
        heavy_hitters = {
            key for key, row_count in exact.items() if row_count >= 0.01 * total_rows
        }
        assert heavy_hitters <= {row.request_key for row in feed_estimates}
        for row in feed_estimates:
            assert row.feed_rows == total_rows
            assert exact[row.request_key] >= 0.005 * total_rows
            assert (
                abs(row.estimated_rows - exact[row.request_key]) <= 0.005 * total_rows
            )
