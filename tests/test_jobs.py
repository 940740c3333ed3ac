"""Tests for the batch jobs, using a league small enough to verify by hand."""

import json
from datetime import date, timedelta

import pytest

from rinkstats import Feeds, StoredTables, Warehouse
from rinkstats.plans import games, totals
from rinkstats.plans.checkpoints import (
    MissingCheckpointError,
    read_checkpoint,
    write_checkpoint,
)
from rinkstats.plans.dimensions import load_players, load_teams
from rinkstats.plans.pruning import prune_feeds
from rinkstats.plans.purges import purge_withdrawn_rows
from rinkstats.plans.responses import ingest_boxscore_json, load_raw_boxscores
from rinkstats.plans.results import fill_results
from rinkstats.plans.season import build_season
from rinkstats.quality.constraints import get_tables_by_spec, check_foreign_keys
from rinkstats.quality.documents import document_list
from rinkstats.queries import loads
from rinkstats.reports.players import player_summary
from rinkstats.sources import table_schemas as tables
from rinkstats.sources.feed_schemas import (
    BOXSCORE_FEED,
    DOCUMENT_FEEDS,
    GAME_FEEDS,
    STORY_FEED,
)
from rinkstats.sources.json_lines import write_json_lines
from rinkstats.sources.manifests import write_manifests
from tests.comparing import (
    assert_rows_equal,
    collect_sorted,
    count_shuffled_rows,
    fetch_sql_rows,
)
from tests.faults import InjectedFailure, inject_write_failure
from tests.landing import create_df, append_table_file, write_data_folder
from tests.small_league import (
    SEASON,
    SUMMARY_AFTER_BACKFILL,
    TABLES,
    TODAY,
    boxscore,
    make_document,
    make_goal,
    skater,
    story,
)


@pytest.fixture
def feeds_with(spark, tmp_path):
    """Return a factory that writes the small league to a temp folder, with table overrides."""
    return lambda **overrides: Feeds(
        spark, write_data_folder(tmp_path / "feeds", TABLES | overrides)
    )


def collect_tables(warehouse: Warehouse, specs=tables.CORE_TABLES) -> dict[str, list]:
    return {spec.name: collect_sorted(warehouse.read(spec)) for spec in specs}


def checkpoint(warehouse: Warehouse) -> date:
    return read_checkpoint(warehouse.read(tables.LAST_UPDATE))


def test_dimension_loads_backfill_and_refresh_end_to_end(small_feeds, warehouse):
    load_teams(small_feeds, warehouse)
    load_players(small_feeds, warehouse, SEASON)
    assert_rows_equal(
        warehouse.read(tables.REJECTED_DOCUMENTS).drop("content"),
        [("team_feed", 3, 0, "missing name"), ("roster_feed", 1, 4, "missing id")],
    )

    games.backfill_season(small_feeds, warehouse, SEASON, TODAY)
    stored = StoredTables(warehouse)
    assert checkpoint(warehouse) == date(2025, 10, 2)
    assert player_summary(stored).collect() == SUMMARY_AFTER_BACKFILL
    game_flags_df = stored.games.select("game_id", "ot", "shootout")
    assert_rows_equal(game_flags_df, [(101, False, False), (102, True, True)])
    orphans_df = check_foreign_keys(get_tables_by_spec(stored)).filter(
        "orphan_rows > 0"
    )
    assert_rows_equal(orphans_df, [("assists", "player_id", 7, 1, 1)])

    # The backfill excludes yesterday's game and the refresh picks it up, so no date is skipped.
    assert_rows_equal(
        games.refresh_games(small_feeds, warehouse, TODAY).select("game_id"), [(103,)]
    )
    assert checkpoint(warehouse) == date(2025, 10, 3)
    ames_summary = player_summary(StoredTables(warehouse)).first()
    assert (ames_summary.games_played, ames_summary.shots_on_goal) == (3, 8)

    for run_date in (TODAY, TODAY - timedelta(days=2)):
        assert games.refresh_games(small_feeds, warehouse, run_date).collect() == []
        assert checkpoint(warehouse) == date(2025, 10, 3)


def test_build_season_is_idempotent(spark, messy_dir, warehouse):
    def build_and_collect() -> dict:
        build_season(
            Feeds(spark, messy_dir),
            warehouse,
            SEASON,
            date(2026, 4, 1),
            date(2026, 2, 1),
        )
        return collect_tables(warehouse, tables.ALL_TABLES)

    assert build_and_collect() == build_and_collect()


def test_build_season_supports_json_feeds(spark, small_feeds, warehouse, tmp_path):
    json_feeds = Feeds(spark, str(tmp_path / "landing"), "json")
    for feed in DOCUMENT_FEEDS:
        write_json_lines(small_feeds.read(feed), json_feeds.path(feed.name))
    write_manifests(small_feeds.manifest(), json_feeds.path("game_manifest"))
    build_season(json_feeds, warehouse, SEASON, TODAY - timedelta(days=1))
    assert player_summary(StoredTables(warehouse)).collect() == SUMMARY_AFTER_BACKFILL


def test_job_failure_skips_downstream_jobs(small_feeds, warehouse):
    with pytest.raises(InjectedFailure):
        build_season(
            small_feeds, inject_write_failure(warehouse, tables.PLAYERS), SEASON, TODAY
        )
    assert [name for name, rows in collect_tables(warehouse).items() if rows] == [
        "teams"
    ]


def test_refresh_without_checkpoint_writes_nothing(small_feeds, warehouse, tmp_path):
    with pytest.raises(MissingCheckpointError):
        games.refresh_games(small_feeds, warehouse, TODAY)
    assert list(tmp_path.iterdir()) == []


@pytest.fixture(scope="module")
def refreshed_without_a_stop(spark, small_feeds, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("undisturbed")))
    write_checkpoint(warehouse, date(2025, 9, 30))
    games.refresh_games(small_feeds, warehouse, TODAY)
    return collect_tables(warehouse)


@pytest.mark.parametrize(
    "spec",
    [tables.SKATER_GAME_STATS, tables.PLAYERS, tables.LOADED_GAMES, tables.LAST_UPDATE],
    ids=lambda spec: spec.name,
)
def test_refresh_recovers_from_write_failure(
    small_feeds, warehouse, refreshed_without_a_stop, spec
):
    write_checkpoint(warehouse, date(2025, 9, 30))
    with pytest.raises(InjectedFailure):
        games.refresh_games(small_feeds, inject_write_failure(warehouse, spec), TODAY)
    assert checkpoint(warehouse) == date(2025, 9, 30)
    committed_rows = collect_tables(
        warehouse, (*tables.GAME_TABLES, tables.PLAYERS)
    ).values()
    assert (
        all(committed_rows) if spec == tables.LAST_UPDATE else not any(committed_rows)
    )
    games.refresh_games(small_feeds, warehouse, TODAY)
    assert collect_tables(warehouse) == refreshed_without_a_stop


def test_incomplete_games_are_quarantined_until_complete(feeds_with, warehouse):
    invalid_doc = boxscore(
        9, 101, "soon", None, AAA={"forwards": [skater(None)]}, BBB={}
    )
    feeds = feeds_with(
        boxscore_feed=[*TABLES["boxscore_feed"], invalid_doc],
        story_feed=[story(1, 101)],
    )
    games.backfill_season(feeds, warehouse, SEASON, TODAY)
    expected_reason = (
        "no valid date; missing gameOutcome.lastPeriodType; missing lineup playerId"
    )
    assert_rows_equal(
        games.quarantined_games(warehouse).select("game_id", "status", "reason"),
        [(101, "invalid", expected_reason), (102, "missing", "no story")],
    )
    assert not any(collect_tables(warehouse, tables.GAME_TABLES).values())

    append_table_file(feeds.folder, "story_feed", [story(2, 102)])
    games.retry_quarantined_games(feeds, warehouse)
    assert_rows_equal(games.quarantined_games(warehouse).select("game_id"), [(101,)])
    assert_rows_equal(warehouse.read(tables.GAMES).select("game_id"), [(102,)])


def test_quarantines_all_due_but_incomplete_manifest_games(spark, messy_dir):
    expected_sql = """
        SELECT DISTINCT game_id, box_seq, play_seq, story_seq, coalesce(status, 'missing')
        FROM game_manifest
        LEFT JOIN game_bundles USING (game_id)
        LEFT JOIN current_boxscores USING (game_id)
        WHERE season = '20252026' AND status IS DISTINCT FROM 'complete'
          AND (game_date IS NULL OR game_date < '2026-03-31')"""
    quarantined_df = (
        loads.quarantined_games(spark, messy_dir).filter("reason != ''").drop("reason")
    )
    assert_rows_equal(quarantined_df, fetch_sql_rows(messy_dir, expected_sql))


def test_reload_loads_only_corrected_and_recovered_games(feeds_with, warehouse):
    feeds = feeds_with(play_feed=TABLES["play_feed"][:2])
    run_date = TODAY + timedelta(days=5)
    games.backfill_season(feeds, warehouse, SEASON, run_date)
    append_table_file(feeds.folder, "play_feed", [make_document(3, game_id=103)])
    append_table_file(
        feeds.folder,
        "story_feed",
        [story(8, 101, [make_goal(10, 2)]), story(9, 102, [make_goal(None, 4)])],
    )

    def reload_games():
        outcomes_df = games.reload_changed_games(
            feeds, warehouse, SEASON, run_date + timedelta(days=5)
        )
        return outcomes_df.filter("status = 'complete'").select("game_id", "change")

    assert_rows_equal(reload_games(), [(101, "corrected"), (103, "recovered")])
    scorers = dict(
        warehouse.read(tables.GOALS).select("goal_id", "player_id").collect()
    )
    assert scorers == {
        "101_10": 2,
        "101_11": 4,
        "101_20": 1,
        "101_21": 1,
        "102_10": 1,
        "102_12": 4,
    }
    assert_rows_equal(games.quarantined_games(warehouse).select("game_id"), [(102,)])
    assert checkpoint(warehouse) == run_date - timedelta(days=2)
    assert reload_games().collect() == []


def test_fill_results_sets_scores_and_goalies_idempotently(small_feeds, warehouse):
    games.backfill_season(small_feeds, warehouse, SEASON, TODAY)
    fill_results(warehouse)
    stored = StoredTables(warehouse)
    assert_rows_equal(
        stored.games.select("game_id", "home_team_abbrev", "home_score", "away_score"),
        [(101, "AAA", 3, 1), (102, "BBB", 1, 1)],
    )
    goalies = {
        "101_10": 6,
        "101_11": 3,
        "101_20": 6,
        "101_21": 6,
        "102_10": None,
        "102_12": None,
    }
    assert dict(stored.goals.select("goal_id", "goalie_id").collect()) == goalies

    fill_results(warehouse)
    assert warehouse.snapshot() == stored.snapshot


def test_totals_apply_each_document_exactly_once_despite_failure(
    spark, small_feeds, warehouse
):
    def collect_scoring_totals():
        return collect_sorted(
            warehouse.read(tables.PLAYER_TOTALS).filter("goals + assists > 0")
        )

    initial_batch = small_feeds.read(STORY_FEED), small_feeds.read(BOXSCORE_FEED)
    totals.apply_documents(warehouse, *initial_batch)
    initial_totals = collect_scoring_totals()
    assert initial_totals == [
        (1, 3, 4, 0),
        (2, 1, 0, 3),
        (3, 0, 0, 2),
        (4, 2, 2, 0),
        (7, 1, 0, 1),
        (8, 0, 0, 1),
    ]

    corrected_stories = [story(8, 101), story(9, 102, [make_goal(10, 4, None, 1)])]
    corrections_df = create_df(spark, corrected_stories, STORY_FEED.schema)
    with pytest.raises(InjectedFailure):
        totals.apply_documents(
            inject_write_failure(warehouse, tables.PLAYER_TOTALS), corrections_df
        )
    assert collect_scoring_totals() == initial_totals
    for batch in [(corrections_df,), initial_batch]:
        totals.apply_documents(warehouse, *batch)
        assert collect_scoring_totals() == [(1, 3, 0, 1), (4, 2, 1, 0)]


def test_parsed_raw_responses_match_source_documents(spark, messy_dir, warehouse):
    feeds = Feeds(spark, messy_dir)
    outcomes_df = ingest_boxscore_json(feeds, warehouse)
    expected_sql = """
        WITH originals AS (
            SELECT DISTINCT ON (ingest_seq) *, json_valid(body) AS whole, list_concat(
                playerByGameStats.awayTeam.forwards, playerByGameStats.awayTeam.defense,
                playerByGameStats.homeTeam.forwards, playerByGameStats.homeTeam.defense) AS skaters
            FROM boxscore_feed JOIN boxscore_json USING (ingest_seq))
        SELECT ingest_seq, game_id,
               CASE WHEN NOT whole THEN 'malformed'
                    WHEN gameDate || homeTeam.abbrev || awayTeam.abbrev IS NULL
                      OR gameOutcome.lastPeriodType IS NULL OR playerByGameStats.homeTeam IS NULL
                      OR playerByGameStats.awayTeam IS NULL THEN 'incomplete' ELSE 'ok' END,
               if(whole, gameDate, NULL), if(whole, len(skaters), NULL),
               if(whole, coalesce(list_sum([s.sog FOR s IN skaters]), 0), NULL)
        FROM originals"""
    assert_rows_equal(outcomes_df, fetch_sql_rows(messy_dir, expected_sql))

    valid_df = outcomes_df.filter("status = 'ok'")
    source_df = (
        feeds.read(BOXSCORE_FEED).distinct().join(valid_df, "ingest_seq", "left_semi")
    )
    assert_rows_equal(
        warehouse.read(tables.PARSED_BOXSCORES).drop("game_id"), source_df.collect()
    )
    rejected_df = warehouse.read(tables.REJECTED_RESPONSES)
    assert (
        rejected_df.filter("body LIKE '{%'").count()
        == outcomes_df.count() - valid_df.count()
        > 0
    )


def test_loads_game_from_latest_accepted_raw_response(feeds_with, warehouse):
    def make_response(seq: int, game_id: int, body: dict | str) -> dict:
        text = body if isinstance(body, str) else json.dumps(body, default=str)
        return make_document(seq, game_id=game_id, body=text)

    first, second, third = TABLES["boxscore_feed"]
    # The HTML error page is synthetic test data.
    payloads = [(101, first), (101, "<html>Busy"), (101, second), (102, first)]
    payloads.append((103, third | {"gameDate": "soon"}))
    raw_responses = [
        make_response(seq, *payload) for seq, payload in enumerate(payloads)
    ]
    feeds = feeds_with(boxscore_feed=[], boxscore_json=raw_responses * 2)
    assert_rows_equal(
        loads.load_raw_boxscores(feeds.spark, feeds.folder),
        [
            (
                101,
                0,
                "loaded",
                date(2025, 10, 1),
                4,
                2,
                4,
                4,
                9,
                1,
                2,
                1122 + 1320 + 930,
            ),
            (102, None, "missing", None, *[0] * 8),
            (103, 4, "invalid", None, *[0] * 8),
        ],
    )
    load_raw_boxscores(feeds, warehouse)
    rejected_df = warehouse.read(tables.REJECTED_RESPONSES).select(
        "ingest_seq", "status"
    )
    assert_rows_equal(
        rejected_df, [(1, "malformed"), (2, "wrong game"), (3, "wrong game")]
    )
    assert_rows_equal(
        games.quarantined_games(warehouse).select("game_id"), [(102,), (103,)]
    )
    assert warehouse.read(tables.LAST_UPDATE).collect() == []


def test_stored_tables_provide_snapshot_isolation(small_feeds, warehouse):
    games.backfill_season(small_feeds, warehouse, SEASON, TODAY)
    stored = StoredTables(warehouse)
    games.refresh_games(small_feeds, warehouse, TODAY)
    assert_rows_equal(
        stored.skater_game_stats.select("game_id").distinct(), [(101,), (102,)]
    )


def test_refresh_skips_no_games_after_backfilling_another_season(
    small_feeds, warehouse
):
    write_checkpoint(warehouse, date(2025, 9, 30))
    games.backfill_season(small_feeds, warehouse, "20242025", TODAY)
    assert checkpoint(warehouse) == date(2025, 9, 30)
    games.backfill_season(small_feeds, warehouse, SEASON, TODAY - timedelta(days=1))
    assert checkpoint(warehouse) == date(2025, 10, 1)
    games.refresh_games(small_feeds, warehouse, TODAY)
    assert_rows_equal(
        warehouse.read(tables.GAMES).select("game_id"), [(101,), (102,), (103,)]
    )


def test_refresh_without_pending_games_requires_no_game_feeds(
    spark, warehouse, tmp_path
):
    append_table_file(tmp_path, "schedule_feed", TABLES["schedule_feed"])
    write_checkpoint(warehouse, TODAY)
    games.refresh_games(
        Feeds(spark, str(tmp_path)), warehouse, TODAY + timedelta(days=3)
    )
    assert checkpoint(warehouse) == TODAY + timedelta(days=2)


def test_daily_refresh_shuffle_volume_is_independent_of_history_size(spark, tmp_path):
    def measure_shuffle(num_games: int) -> int:
        game_ids = range(1000, 1000 + num_games)
        lineup = {"forwards": [skater(1)]}
        history = {
            "boxscore_feed": [
                boxscore(n, n, "2025-01-01", "REG", AAA=lineup, BBB={})
                for n in game_ids
            ],
            "play_feed": [make_document(n, game_id=n) for n in game_ids],
            "story_feed": [story(n, n, [make_goal(1, 1)]) for n in game_ids],
            "game_manifest": [{"game_id": n, "season": SEASON} for n in game_ids],
        }
        league = {name: rows + history.get(name, []) for name, rows in TABLES.items()}
        feeds = Feeds(spark, write_data_folder(tmp_path / f"feeds{num_games}", league))
        warehouse = Warehouse(spark, str(tmp_path / f"warehouse{num_games}"))
        games.backfill_season(feeds, warehouse, SEASON, TODAY)
        return count_shuffled_rows(
            spark, lambda: games.refresh_games(feeds, warehouse, TODAY)
        )

    assert 0 < measure_shuffle(50) == measure_shuffle(500) < 50


def test_upsert_retains_withdrawn_rows_until_purged(feeds_with, warehouse):
    def get_goal_ids() -> set[str]:
        return {
            goal_id
            for (goal_id,) in warehouse.read(tables.GOALS).select("goal_id").collect()
        }

    feeds = feeds_with()
    games.upsert_game_tables(warehouse, *map(feeds.read, GAME_FEEDS))
    initial_goal_ids = get_goal_ids()
    # Remove the first goal and a goalie from game 102. The new story for game 101 is invalid.
    append_table_file(
        feeds.folder,
        "story_feed",
        [story(8, 101, [make_goal(None, 1)]), story(9, 102, [make_goal(12, 1)])],
    )
    lineups = {"BBB": {"forwards": [skater(4)]}, "AAA": {"forwards": [skater(1)]}}
    append_table_file(
        feeds.folder,
        "boxscore_feed",
        [boxscore(9, 102, "2025-10-02", "REG", **lineups)],
    )
    games.upsert_game_tables(warehouse, *map(feeds.read, GAME_FEEDS))
    assert get_goal_ids() == initial_goal_ids
    assert (
        warehouse.read(tables.GOALS).filter("goal_id = '102_12'").first().player_id == 1
    )

    withdrawn_rows = [
        ("goals", "102_10", 102, 1),
        ("goalie_game_stats", "3|102", 102, 0),
    ]
    withdrawn_rows += [
        ("assists", f"{player_id}|102_10", 102, 0) for player_id in (2, 3, 8)
    ]
    assert_rows_equal(purge_withdrawn_rows(feeds, warehouse), withdrawn_rows)
    assert get_goal_ids() == initial_goal_ids - {"102_10"}
    assert purge_withdrawn_rows(feeds, warehouse).collect() == []


def test_prune_feeds_is_idempotent_and_preserves_load_results(
    spark, messy_dir, tmp_path
):
    def build_and_collect(feeds: Feeds, name: str) -> dict:
        warehouse = Warehouse(spark, str(tmp_path / name))
        build_season(feeds, warehouse, SEASON, date(2026, 4, 1), date(2026, 2, 1))
        return collect_tables(warehouse)

    full_feeds = Feeds(spark, messy_dir)
    paths = [str(tmp_path / "live"), str(tmp_path / "archive")]
    prune_feeds(full_feeds, *paths)
    first_run = [collect_sorted(document_list(Feeds(spark, path))) for path in paths]
    prune_feeds(full_feeds, *paths)
    assert [
        collect_sorted(document_list(Feeds(spark, path))) for path in paths
    ] == first_run
    assert build_and_collect(Feeds(spark, paths[0]), "pruned") == build_and_collect(
        full_feeds, "whole"
    )
