"""Tests for the data quality audits, using a league small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from rinkstats import Feeds
from rinkstats.quality.constraints import check_constraints, duplicate_keys
from rinkstats.quality.documents import feed_inventory
from rinkstats.queries import audits, loads
from rinkstats.sources.table_schemas import SKATER_GAME_STATS, TEAMS
from tests.comparing import assert_rows_equal, count_hash_aggregate_groups
from tests.landing import create_df, write_data_folder
from tests.small_league import (
    SEASON,
    TABLES,
    TODAY,
    boxscore,
    make_goal,
    skater,
    story,
    team,
)


def test_feed_inventory_counts_rows_documents_and_entries(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, TABLES | {"story_feed": TABLES["story_feed"] * 2}
    )
    assert_rows_equal(
        feed_inventory(Feeds(spark, data_dir)),
        [
            ("team_feed", 3, 3, 0),
            ("roster_feed", 2, 2, 8),
            ("profile_feed", 2, 2, 0),
            ("boxscore_feed", 3, 3, 10),
            ("play_feed", 3, 3, 14),
            ("story_feed", 6, 3, 12),
            ("schedule_feed", 3, 3, 3),
        ],
    )


def test_fetch_is_redundant_only_if_unchanged_from_previous_fetch(spark, tmp_path):
    names = ["Alpha", "Alpha", "Aces", "Alpha"]
    fetches = [team(seq, "AAA", name) for seq, name in enumerate(names)] + [
        team(9, "BBB", "Alpha")
    ]
    data_dir = write_data_folder(
        tmp_path, {"team_feed": [*reversed(fetches), fetches[0]]}
    )
    counts_df = audits.redundant_fetches(spark, data_dir)
    assert_rows_equal(counts_df, [("team_feed", date(2025, 10, 3), 5, 2, 1)])


def test_scan_teams_skips_documents_with_null_abbreviation(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, {"team_feed": [team(1, "AAA", "A"), team(2, None, "B")]}
    )
    assert_rows_equal(audits.scan_teams(spark, data_dir).select("abbr"), [("AAA",)])


def test_constraint_violations_are_reported_by_key(spark, tmp_path):
    lineup = {"forwards": [skater(1), skater(None)], "defense": [skater(1)]}
    invalid_rows = {
        "boxscore_feed": [boxscore(9, 103, "soon", "REG", AAA=lineup, BBB={})],
        "story_feed": [
            story(
                9,
                103,
                [make_goal(5, 1, None, 2, 2), make_goal(5, None), make_goal(None, 1)],
            )
        ],
    }
    tables = {name: rows + invalid_rows.get(name, []) for name, rows in TABLES.items()}
    assert_rows_equal(
        audits.check_constraints(spark, write_data_folder(tmp_path, tables)),
        [
            ("teams", "BBB", 1, 1, "team_name"),
            ("games", "103", 1, 1, "game_date"),
            ("goals", "103_5", 2, 1, "player_id"),
            ("goals", "", 1, 1, "goal_id"),
            ("assists", "2|103_5", 2, 0, ""),
            ("skater_game_stats", "1|103", 2, 0, ""),
            ("skater_game_stats", "|103", 1, 1, "player_id"),
        ],
    )


@pytest.mark.parametrize("audit", [check_constraints, duplicate_keys])
def test_valid_keys_are_excluded_from_hash_aggregation(spark, audit):
    lineups_df = spark.range(1000).selectExpr(
        "id AS game_id", "concat(sequence(1, 36), if(id = 7, array(5), array())) AS ids"
    )
    stats_df = lineups_df.repartition("game_id").selectExpr(
        "game_id", "explode(ids) AS player_id"
    )
    violations_df = audit({SKATER_GAME_STATS: stats_df}).select("row_key", "entries")
    assert_rows_equal(violations_df, [("5|7", 2)])
    assert 0 < count_hash_aggregate_groups(violations_df) <= 2


def test_null_keys_are_grouped_across_partitions(spark, as_if_large):
    teams_df = spark.range(6, numPartitions=6).selectExpr(
        "if(id = 0, '', NULL) AS team_abbrev", "if(id = 1, NULL, 'Aces') AS team_name"
    )
    assert_rows_equal(
        check_constraints({TEAMS: teams_df}),
        [("teams", "", 5, 5, "team_abbrev, team_name")],
    )
    assert_rows_equal(duplicate_keys({TEAMS: teams_df}), [("teams", "", 5)])


def test_hash_collisions_are_not_reported_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda key, salt: length(key))
    rows = [("AAA", "Aces"), ("BBB", "Bears"), ("BBB", "Bulls")]
    teams_df = create_df(spark, rows, "team_abbrev string, team_name string")
    assert_rows_equal(
        check_constraints({TEAMS: teams_df}), [("teams", "BBB", 2, 0, "")]
    )
    assert_rows_equal(duplicate_keys({TEAMS: teams_df}), [("teams", "BBB", 2)])


def test_backlog_includes_manifest_games_missing_from_schedule(spark, tmp_path):
    tables = {
        "game_manifest": [
            {"game_id": game_id, "season": SEASON} for game_id in (101, 103)
        ],
        "boxscore_feed": TABLES["boxscore_feed"],
        "play_feed": TABLES["play_feed"],
    }
    backlog_df = audits.fetch_backlog(
        spark, write_data_folder(tmp_path, tables), today=TODAY
    )
    assert_rows_equal(
        backlog_df.filter("feed != 'profile_feed'"), [("story_feed", 101, "missing")]
    )


def test_backlog_includes_all_quarantined_games(spark, season_dir):
    quarantined_ids = {
        row.game_id for row in loads.quarantined_games(spark, season_dir).collect()
    }
    backlog_keys = {
        row.request_key for row in audits.fetch_backlog(spark, season_dir).collect()
    }
    assert quarantined_ids and quarantined_ids <= backlog_keys
