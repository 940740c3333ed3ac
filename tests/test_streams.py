"""Test that streams match batch results across arrival orders, batch boundaries and restarts."""

from datetime import date, datetime
from functools import partial
from pathlib import Path
from time import monotonic
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from rinkstats import Feeds
from rinkstats.plans.checkpoints import read_checkpoint, write_checkpoint
from rinkstats.queries import sql
from rinkstats.queries.inputs import read_seed_table
from rinkstats.queries.loads import load_report
from rinkstats.sources import table_schemas as tables
from rinkstats.sources.feed_schemas import STORY_FEED
from rinkstats.sources.json_lines import write_json_lines
from rinkstats.streaming import live, loads, monitors
from rinkstats.streaming.pace import TriggerConfig
from tests import small_league
from tests.comparing import assert_matches_sql, assert_rows_equal, get_checkpoint_folder
from tests.faults import inject_write_failure
from tests.landing import create_df, append_table_file, write_data_folder
from tests.messy_league import generate_messy_league
from tests.small_league import make_goal, story

# SQL statement name -> (stream start function, source feeds, result reader, last table written).
STREAMS = {
    "refresh_stream": (
        partial(loads.refresh_stream, last_day=date(2026, 3, 31)),
        ["schedule_feed"],
        load_report,
        tables.LOADED_GAMES,
    ),
    "stream_player_upserts": (
        loads.stream_player_upserts,
        ["profile_feed"],
        lambda warehouse: warehouse.read(tables.PLAYERS),
        tables.PLAYERS,
    ),
    "stream_play_counters": (
        live.stream_play_counters,
        ["play_feed"],
        live.live_counters,
        tables.LIVE_COUNTERS,
    ),
    "stream_scoring_totals": (
        live.stream_scoring_totals,
        ["story_feed"],
        live.live_scoring,
        tables.PLAYER_TOTALS,
    ),
    "stream_goal_alerts": (
        live.stream_goal_alerts,
        ["story_feed"],
        live.goal_alerts,
        None,
    ),
    "stream_game_bundles": (
        monitors.stream_game_bundles,
        ["boxscore_feed", "play_feed", "story_feed"],
        lambda warehouse: warehouse.read(tables.READY_GAMES),
        tables.READY_GAMES,
    ),
    "stream_fetch_volume": (
        monitors.stream_fetch_volume,
        ["boxscore_feed"],
        lambda warehouse: warehouse.read(tables.FETCH_VOLUME),
        tables.FETCH_VOLUME,
    ),
}


def delete_last_commit(warehouse) -> None:
    """Delete the last checkpoint commit to simulate a crash between a micro-batch write and commit."""
    (commits_dir,) = Path(warehouse.folder).glob("stream_checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_crash_and_replay(
    spark, messy_dir, warehouse, tmp_path, name
):
    start_stream, source_feeds, read_result, last_written_table = STREAMS[name]
    league = generate_messy_league(seed=1)
    initial_documents = {feed: league[feed][0::3] for feed in source_feeds}
    feeds = Feeds(
        spark, write_data_folder(tmp_path / "feeds", league | initial_documents)
    )
    for spec in (tables.PLAYERS, tables.LAST_UPDATE):
        warehouse.upsert(spec, read_seed_table(spark, messy_dir, spec))

    def run_stream(target_warehouse) -> None:
        start_stream(
            feeds, target_warehouse, pace=TriggerConfig(files_per_batch=1)
        ).awaitTermination()

    run_stream(warehouse)
    for feed in source_feeds:
        append_table_file(feeds.folder, feed, league[feed][1::3])
        append_table_file(feeds.folder, feed, league[feed][2::3])
    if last_written_table:
        with pytest.raises(StreamingQueryException, match="cannot write"):
            run_stream(inject_write_failure(warehouse, last_written_table))
    run_stream(warehouse)
    delete_last_commit(warehouse)
    run_stream(warehouse)
    assert_matches_sql(read_result(warehouse), messy_dir, sql.statement(name))


def test_restart_loads_late_arriving_day_without_rewinding_checkpoint(
    spark, warehouse, tmp_path
):
    first_day, _, third_day = small_league.TABLES["schedule_feed"]
    folder = write_data_folder(
        tmp_path / "feeds", small_league.TABLES | {"schedule_feed": [third_day]}
    )
    write_checkpoint(warehouse, date(2025, 9, 30))
    loads.refresh_stream(Feeds(spark, folder), warehouse).awaitTermination()

    # This goal would be loaded if the restart reprocessed the first schedule file.
    append_table_file(folder, "story_feed", [story(9, 103, [make_goal(1, 1)])])
    append_table_file(folder, "schedule_feed", [first_day])
    loads.refresh_stream(Feeds(spark, folder), warehouse).awaitTermination()
    assert_rows_equal(
        warehouse.read(tables.GOALS).select("game_id").distinct(), [(101,)]
    )
    assert_rows_equal(warehouse.read(tables.GAMES).select("game_id"), [(101,), (103,)])
    assert read_checkpoint(warehouse.read(tables.LAST_UPDATE)) == date(2025, 10, 3)


def test_early_arriving_day_is_deferred_until_due(spark, warehouse, tmp_path):
    first_day, second_day, third_day = small_league.TABLES["schedule_feed"]
    league = small_league.TABLES | {"schedule_feed": [first_day, third_day]}
    feeds = Feeds(spark, write_data_folder(tmp_path / "feeds", league))
    write_checkpoint(warehouse, date(2025, 9, 30))
    loads.refresh_stream(feeds, warehouse, date(2025, 10, 2)).awaitTermination()
    assert_rows_equal(
        load_report(warehouse).select("game_id", "last_date"),
        [(101, date(2025, 10, 1))],
    )

    append_table_file(feeds.folder, "schedule_feed", [second_day])
    loads.refresh_stream(feeds, warehouse, date(2025, 10, 3)).awaitTermination()
    expected_rows = [(game_id, date(2025, 10, 3)) for game_id in (101, 102, 103)]
    assert_rows_equal(
        load_report(warehouse).select("game_id", "last_date"), expected_rows
    )


def test_restart_without_new_files_loads_newly_due_days(small_feeds, warehouse):
    write_checkpoint(warehouse, date(2025, 9, 30))
    for day in (1, 2, 3):
        loads.refresh_stream(
            small_feeds, warehouse, date(2025, 10, day)
        ).awaitTermination()
        expected_rows = [(101 + i, date(2025, 10, day)) for i in range(day)]
        assert_rows_equal(
            load_report(warehouse).select("game_id", "last_date"), expected_rows
        )


def test_running_stream_loads_previous_day_after_midnight(
    small_feeds, warehouse, monkeypatch
):
    clock = Mock()
    clock.now.return_value = datetime(2025, 10, 2)
    monkeypatch.setattr(loads, "datetime", clock)
    write_checkpoint(warehouse, date(2025, 9, 30))
    query = loads.refresh_stream(
        small_feeds, warehouse, pace=TriggerConfig(interval="1 second")
    )
    try:
        for day in (1, 2):
            clock.now.return_value, deadline = (
                datetime(2025, 10, day + 1),
                monotonic() + 120,
            )
            while read_checkpoint(warehouse.read(tables.LAST_UPDATE)) != date(
                2025, 10, day
            ):
                assert not query.awaitTermination(1) and monotonic() < deadline
    finally:
        query.stop()
    assert_rows_equal(warehouse.read(tables.GAMES).select("game_id"), [(101,), (102,)])


def test_micro_batches_leave_no_intermediate_results(spark, small_feeds, warehouse):
    write_checkpoint(warehouse, date(2025, 9, 30))
    checkpoint_dir = get_checkpoint_folder(spark)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    for start_stream in (
        loads.refresh_stream,
        loads.stream_player_upserts,
        live.stream_scoring_totals,
    ):
        start_stream(small_feeds, warehouse).awaitTermination()
    assert set(checkpoint_dir.glob("rdd-*")) <= existing_checkpoints
    assert not list(Path(warehouse.folder).glob("stream_checkpoints/*/state"))


def test_profiles_with_missing_names_are_quarantined(spark, warehouse, tmp_path):
    valid_doc = small_league.make_document(
        1, player_id=7, **small_league.names("Gil", "Gray")
    )
    invalid_doc = small_league.make_document(
        2, player_id=7, **small_league.names("Gil", None)
    )
    folder = write_data_folder(
        tmp_path / "feeds", {"profile_feed": [valid_doc, invalid_doc, invalid_doc]}
    )
    loads.stream_player_upserts(Feeds(spark, folder), warehouse).awaitTermination()
    assert_rows_equal(warehouse.read(tables.PLAYERS).select("last_name"), [("Gray",)])
    rejected_df = warehouse.read(tables.REJECTED_DOCUMENTS).select(
        "ingest_seq", "reason"
    )
    assert_rows_equal(rejected_df, [(2, "missing lastName.default")])


def test_running_stream_ingests_new_json_lines_files(spark, warehouse, tmp_path):
    feeds = Feeds(spark, str(tmp_path / "feeds"), "json")

    def append_story(document: dict) -> None:
        write_json_lines(
            create_df(spark, [document], STORY_FEED.schema), feeds.path(STORY_FEED.name)
        )

    append_story(story(1, 101, [make_goal(10, 1)]))
    query = live.stream_goal_alerts(
        feeds, warehouse, TriggerConfig(interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        append_story(
            story(2, 101, [make_goal(10, 1), make_goal(10, 2), make_goal(11, 1)])
        )
        query.processAllAvailable()
    finally:
        query.stop()
    alerts_df = live.goal_alerts(warehouse).select("goal_id", "player_id")
    assert_rows_equal(alerts_df, [("101_10", 1), ("101_10", 2), ("101_11", 1)])
