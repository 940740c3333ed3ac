"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re
from datetime import date

import pytest

from rinkstats import Feeds
from rinkstats.operators.joins import IdSet
from rinkstats.queries import audits, extracts, reports, summary_parts
from rinkstats.sources.feed_schemas import PLAY_FEED
from tests.comparing import plan
from tests.test_queries_match_sql import QUERIES

_MODULES = {module.__name__ for module in (audits, extracts, reports, summary_parts)}
READ_ONLY_QUERIES = sorted(
    name for name, query in QUERIES.items() if query.__module__ in _MODULES
)


@pytest.fixture(autouse=True)
def whole_scan_descriptions(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cross_join_python_udf_or_unpartitioned_window(
    spark, messy_dir, as_if_large, name
):
    plan_text = plan(QUERIES[name](spark, messy_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan_text)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("skater_lines", 1),
        ("extract_assists", 1),
        ("assisted_goals", 1),
        ("goals_per_game", 1),
        ("skater_game_stats", 2),
        ("play_credits", 3),
        ("game_winning_goals", 3),
    ],
)
def test_per_game_queries_shuffle_only_to_deduplicate_documents(
    spark, season_dir, name, scans
):
    plan_text = plan(QUERIES[name](spark, season_dir))
    assert plan_text.count("FileScan") == plan_text.count("Exchange") == scans


def test_documents_are_partially_aggregated_before_shuffle(spark, season_dir):
    plan_text = plan(extracts.unnest_plays(spark, season_dir))
    assert re.search(
        r"Exchange hashpartitioning\(game_id.*\n.*partial_max_by", plan_text
    )


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        (
            "player_summary",
            "rosterSpots|shootingPlayerId|goalies|plusMinus|toi|headshot|birthDate",
        ),
        ("faceoff_matchups", "hittingPlayerId|timeInPeriod|sog"),
        ("project_games", "playerByGameStats"),
        ("game_bundles", "plays|sog"),
    ],
)
def test_scans_prune_unused_nested_fields(spark, season_dir, name, unused):
    read_schemas = " ".join(
        re.findall("ReadSchema: (.*)", plan(QUERIES[name](spark, season_dir)))
    )
    assert "ingest_seq" in read_schemas
    assert not re.findall(unused, read_schemas)


def test_large_id_set_is_aggregated_into_blocks_before_broadcast(spark, monkeypatch):
    monkeypatch.setattr("rinkstats.operators.joins.MAX_BROADCAST_ROWS", 4)
    plan_text = plan(IdSet.of(spark.range(100)).prefilter(spark.range(1000), "id"))
    assert re.search(r"BroadcastExchange .*\n.*HashAggregate\(keys=\[_block", plan_text)


def test_predicates_are_pushed_down_to_scan(spark, season_dir):
    assert "EqualTo(player_id,7)" in plan(reports.player_by_id(spark, season_dir, "7"))
    pending_df = extracts.pending_games(spark, season_dir, date(2026, 3, 1))
    assert "LessThan(sched_date,2026-03-01)" in plan(pending_df)
    game_ids = IdSet.of(spark.range(5, 9))
    plays_df = game_ids.prefilter(Feeds(spark, season_dir).read(PLAY_FEED), "game_id")
    assert "GreaterThanOrEqual(game_id,5), LessThanOrEqual(game_id,8)" in plan(plays_df)
