"""Tests for model accuracy on held-out data and for data leakage during training."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from rinkstats.queries import models
from rinkstats.queries.inputs import MID_SEASON
from tests.brute_force import find_nearest_neighbours
from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.landing import write_data_folder
from tests.messy_league import generate_messy_league
from tests.small_league import boxscore, make_goal, skater, story, team


def load_standardized_features(data_dir: str) -> tuple[list[int], np.ndarray]:
    """Return the IDs and z-scored rates of skaters with at least five games."""
    query = "SELECT * EXCLUDE (games, faceoff_pct) FROM skater_rates WHERE games >= 5"
    rows = sorted(fetch_sql_rows(data_dir, query))
    rates = np.array([row[1:] for row in rows])
    return [row[0] for row in rows], (rates - rates.mean(axis=0)) / rates.std(axis=0)


def write_league_with_altered_results(cutoff: date, folder) -> str:
    """Write the messy league with altered goals and shots for games on or after ``cutoff``."""
    league = generate_messy_league(seed=1)
    sorted_boxscores = sorted(
        league["boxscore_feed"], key=lambda row: row["ingest_seq"]
    )
    latest = {row["id"]: row for row in sorted_boxscores}
    ids_to_alter = {
        game
        for game, row in latest.items()
        if (row["gameDate"] or "") >= cutoff.isoformat()
    }
    for row in league["story_feed"]:
        if (
            row["game_id"] in ids_to_alter
            and row["summary"]
            and row["summary"]["scoring"]
        ):
            del row["summary"]["scoring"][1:]
    for game in ids_to_alter:
        home_lineup = (latest[game]["playerByGameStats"] or {}).get("homeTeam") or {}
        for forward in filter(None, home_lineup.get("forwards") or []):
            forward["sog"] = 30
    return write_data_folder(folder, league)


@pytest.mark.parametrize("folder", ["messy_dir", "large_season_dir"])
def test_similar_skaters_match_exact_nearest_neighbours(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows_equal(
        models.similar_skaters(spark, data_dir),
        find_nearest_neighbours(*load_standardized_features(data_dir), 5),
    )


@pytest.mark.parametrize("folder", ["season_dir", "large_season_dir"])
def test_role_clusters_are_compact_and_converged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ids, points = load_standardized_features(data_dir)
    rows = sorted(models.skater_role_clusters(spark, data_dir).collect())
    assert [row.player_id for row in rows] == ids
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == set(range(5))

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_clusters = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_clusters == clusters).mean() >= 0.9
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.65 * (points**2).sum()


def test_position_model_meets_holdout_accuracy_threshold(spark, season_dir):
    rows = models.position_model(spark, season_dir).collect()
    assert (
        sorted(row.player_id for row in rows)
        == load_standardized_features(season_dir)[0]
    )
    assert all(row.held_out == (row.player_id % 5 == 0) for row in rows)
    assert {row.predicted for row in rows} == {"D", "F"}
    is_correct = [
        row.predicted == row.known for row in rows if row.held_out and row.known
    ]
    assert len(is_correct) >= 50
    assert np.mean(is_correct) >= 0.85


def test_position_model_has_no_holdout_label_leakage(spark, messy_dir, tmp_path):
    league = generate_messy_league(seed=1)
    for profile in league["profile_feed"]:
        if profile["player_id"] % 5 == 0:
            profile["position"] = "D"
    altered_df = models.position_model(spark, write_data_folder(tmp_path, league)).drop(
        "known"
    )
    assert_rows_equal(
        altered_df, models.position_model(spark, messy_dir).drop("known").collect()
    )


def test_home_win_model_beats_base_rate_brier_score(spark, large_season_dir):
    decided_games_sql = """
        SELECT game_id, home_score > away_score, game_date
        FROM game_scores WHERE winner IS NOT NULL"""
    games = fetch_sql_rows(large_season_dir, decided_games_sql)
    base_rate = np.mean(
        [home_won for _, home_won, game_date in games if game_date < MID_SEASON]
    )
    rows = models.home_win_model(spark, large_season_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        g[:2] for g in games if g[2] >= MID_SEASON
    )
    home_won, probability = np.array(
        [(row.home_won, row.probability) for row in rows]
    ).T
    assert ((probability > 0) & (probability < 1)).all()
    assert np.mean((probability - home_won) ** 2) < np.mean((base_rate - home_won) ** 2)


def test_home_win_model_has_no_same_day_or_future_leakage(spark, messy_dir, tmp_path):
    cutoff = date(2026, 2, 14)
    game_dates = fetch_sql_rows(
        messy_dir, "SELECT game_id, game_date FROM project_games"
    )
    ids_through_cutoff = {game for game, game_date in game_dates if game_date <= cutoff}
    original, altered = (
        {
            row.game_id: row.probability
            for row in models.home_win_model(spark, folder).collect()
        }
        for folder in (messy_dir, write_league_with_altered_results(cutoff, tmp_path))
    )
    common_ids = original.keys() & altered.keys()
    changed_ids = {
        game for game in common_ids if altered[game] != pytest.approx(original[game])
    }
    assert changed_ids
    assert common_ids & ids_through_cutoff
    assert not changed_ids & ids_through_cutoff


def test_points_projection_beats_mean_baseline(spark, large_season_dir):
    projection_df = models.points_projection(spark, large_season_dir)
    log_sql = f"(SELECT *, game_date < '{MID_SEASON}' AS earlier FROM skater_game_log)"
    expected_sql = f"""
        SELECT player_id, count(*) FILTER (earlier), count(*) FILTER (NOT earlier),
               avg(points) FILTER (NOT earlier)
        FROM {log_sql} GROUP BY 1 HAVING bool_or(earlier)"""
    assert_rows_equal(
        projection_df.drop("predicted"), fetch_sql_rows(large_season_dir, expected_sql)
    )

    rows = projection_df.collect()
    assert all(row.predicted >= 0 for row in rows)
    eval_pairs = [
        (r.actual, r.predicted) for r in rows if min(r.games_before, r.games_after) >= 5
    ]
    assert len(eval_pairs) >= 300
    actual, predicted = np.array(eval_pairs).T
    ((mean,),) = fetch_sql_rows(
        large_season_dir, f"SELECT avg(points) FROM {log_sql} WHERE earlier"
    )
    assert np.mean((predicted - actual) ** 2) <= 0.95 * np.mean((mean - actual) ** 2)


def test_points_projection_has_no_future_leakage(spark, messy_dir, tmp_path):
    original_df = models.points_projection(spark, messy_dir)
    altered_df = models.points_projection(
        spark, write_league_with_altered_results(MID_SEASON, tmp_path)
    )
    assert not altered_df.exceptAll(original_df).isEmpty()
    assert_rows_equal(altered_df.drop("actual"), original_df.drop("actual").collect())


def test_scoring_units_detect_lines_and_power_play_units(spark, tmp_path):
    lineup = {"forwards": [skater(player_id) for player_id in range(1, 8)]}
    goal_specs = [
        (None, 1, 2, 3),
        (None, 3, 1, 2),
        (None, 4, 5, 6),
        (None, 6, 5),
        (None, 3, 4),
    ]
    goal_specs += [("PowerPlay", 1, 4), ("PowerPlay", 4, 1), ("PowerPlay", 2, 5, 2)]
    # Unassisted goals, assisters missing from the lineup and opposing players create no links.
    goal_specs += [(None, 7), (None, 7, 99), (None, 7, 20)]
    goals = [
        make_goal(n, scorer, kind, *assisters)
        for n, (kind, scorer, *assisters) in enumerate(goal_specs)
    ]
    league = {
        "boxscore_feed": [
            boxscore(
                1, 101, "2025-10-01", "REG", AAA=lineup, BBB={"defense": [skater(20)]}
            )
        ],
        "story_feed": [story(1, 101, goals)],
    }
    regular = [
        (1, 1, 3, 3),
        (1, 2, 2, 2),
        (1, 3, 4, 3),
        (4, 4, 3, 2),
        (4, 5, 2, 2),
        (4, 6, 2, 2),
    ]
    power_play = [(1, 1, 2, 2), (1, 4, 2, 2), (2, 2, 1, 1), (2, 5, 1, 1)]
    assert_rows_equal(
        models.scoring_units(spark, write_data_folder(tmp_path, league)),
        [("AAA", "regular", unit_id, 3, *rest) for unit_id, *rest in regular]
        + [("AAA", "power_play", unit_id, 2, *rest) for unit_id, *rest in power_play],
    )


@pytest.mark.parametrize("on_goal", [(1, 3, 2, 4), (3, 4, 1, 2)])
def test_goal_links_scorer_to_every_assister_regardless_of_id_order(
    spark, tmp_path, on_goal
):
    scorer, *assisters = on_goal
    lineup = {"forwards": [skater(player_id) for player_id in on_goal]}
    league = {
        "boxscore_feed": [boxscore(1, 101, "2025-10-01", "REG", AAA=lineup, BBB={})],
        "story_feed": [story(1, 101, [make_goal(1, scorer, None, *assisters)])],
    }
    units_df = models.scoring_units(spark, write_data_folder(tmp_path, league))
    assert_rows_equal(
        units_df.select("player_id", "links"),
        [(scorer, 3), *[(n, 1) for n in assisters]],
    )


def test_division_odds_match_analytical_values(spark, tmp_path):
    lineup = {"forwards": [skater(1)]}
    # AAA has beaten BBB in overtime and ZZZ (which has no division) in regulation.
    league = {
        "team_feed": [
            team(1, "AAA", "Alpha"),
            team(2, "BBB", "Beta"),
            team(3, "CCC", "Gamma"),
        ],
        "boxscore_feed": [
            boxscore(1, 101, "2025-10-01", "OT", AAA=lineup, BBB={}),
            boxscore(2, 102, "2025-10-02", "REG", AAA=lineup, ZZZ={}),
            boxscore(3, 103, "2026-02-01", None, BBB={}, AAA={}),
            boxscore(4, 104, "2026-02-02", "REG", CCC=lineup, BBB={}),
        ],
        "story_feed": [story(n, 100 + n, [make_goal(1, 1)]) for n in (1, 2, 4)],
    }
    p_beats_aaa = 1 / (1 + 10 ** (32 / 400))
    p_beats_ccc = 1 / (1 + 10 ** (16 / 400))
    # After beating AAA, BBB has 3 points to AAA's 4 or 5. It then earns 2, 1 or 0 against CCC.
    p_title = p_beats_aaa * (p_beats_ccc * (1 / 2 + 1 / 4) + (1 - p_beats_ccc) / 8)
    odds_df = models.division_odds(spark, write_data_folder(tmp_path, league))
    assert_rows_equal(
        odds_df.drop("title_chance"),
        [
            ("AAA", "North", 4, 1, 6 - 1.5 * p_beats_aaa),
            ("BBB", "North", 1, 2, 2 + 1.5 * (p_beats_aaa + p_beats_ccc)),
            ("CCC", "North", 0, 1, 2 - 1.5 * p_beats_ccc),
        ],
    )
    probabilities = dict(odds_df.select("team_abbrev", "title_chance").collect())
    assert probabilities == pytest.approx(
        {"AAA": 1 - p_title, "BBB": p_title, "CCC": 0}, abs=0.015
    )


def test_title_probabilities_sum_to_one_per_division(spark, messy_dir):
    totals_df = (
        models.division_odds(spark, messy_dir).groupBy("division").sum("title_chance")
    )
    expected_sql = "SELECT DISTINCT division, 1.0::DOUBLE FROM load_teams WHERE division IS NOT NULL"
    assert_rows_equal(totals_df, fetch_sql_rows(messy_dir, expected_sql))


def test_scoring_units_have_valid_size_and_team_membership(spark, messy_dir):
    rows = models.scoring_units(spark, messy_dir).collect()
    unit_sizes = Counter((row.team_abbrev, row.situation, row.unit_id) for row in rows)
    assert all(row.unit_size == unit_sizes[row[:3]] <= 5 for row in rows)
    assert (
        len({(row.team_abbrev, row.situation, row.player_id) for row in rows})
        == len(rows)
        > 0
    )
    team_players = set(
        fetch_sql_rows(messy_dir, "SELECT team_abbrev, player_id FROM skater_lines")
    )
    assert {(row.team_abbrev, row.player_id) for row in rows} <= team_players
