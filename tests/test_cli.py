"""Tests for the CLI, run in the shared test SparkSession."""

import csv
from pathlib import Path

import pytest

from rinkstats.cli import main
from rinkstats.commands import JOBS, REPORTS
from tests.small_league import SEASON, TODAY


@pytest.fixture(scope="module")
def run(small_feeds, tmp_path_factory):
    """Runs a command on the small league, in a warehouse that build-season has filled."""
    warehouse_dir = str(tmp_path_factory.mktemp("cli"))
    options = [
        "--feeds",
        small_feeds.folder,
        "--warehouse",
        warehouse_dir,
        "--season",
        SEASON,
    ]
    options += ["--today", TODAY.isoformat(), "--since", "2025-10-02"]

    def run_command(*args: str) -> int:
        return main([*args, *options])

    assert run_command("build-season") == 0
    assert run_command("stream", "goal-alerts", "--files-per-batch", "1") == 0
    return run_command


@pytest.mark.parametrize("job", [job for job in JOBS if job != "build-season"])
def test_every_job_runs(run, job):
    assert run(job) == 0


@pytest.mark.parametrize("report", REPORTS)
def test_every_report_runs(run, capsys, report):
    assert run("report", report) == 0
    assert capsys.readouterr().out.startswith("+-")


def test_report_exports_to_csv(run, tmp_path):
    run(
        "report",
        "player_summary",
        "--csv",
        str(tmp_path),
        "--power-play",
        "even strength",
    )
    (csv_path,) = tmp_path.glob("*.csv")
    top_row = next(csv.DictReader(csv_path.read_text().splitlines()))
    assert (top_row["last_name"], top_row["goals"], top_row["power_play_goals"]) == (
        "Ames",
        "4",
        "1",
    )


def test_player_lookup_and_sql_query_print_results(run, capsys):
    run("player", "7")
    assert "Gray" in capsys.readouterr().out
    run(
        "sql",
        "SELECT team_name FROM teams JOIN games ON team_abbrev = home_team_abbrev",
    )
    assert "Beta" in capsys.readouterr().out


def test_prune_feeds_writes_readable_feeds(run, tmp_path):
    assert run("prune-feeds", str(tmp_path / "live"), str(tmp_path / "archive")) == 0
    assert main(["report", "player_summary", "--feeds", str(tmp_path / "live")]) == 0


def test_superseded_paths_are_listed_but_not_deleted(run, capsys):
    run("superseded")
    superseded_paths = capsys.readouterr().out.split()
    assert superseded_paths
    assert all(Path(path).exists() for path in superseded_paths)


def test_imported_table_is_queryable(spark, season_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    source_path = f"{season_dir}/last_update.parquet"
    assert main(["import-table", "last_update", source_path, *warehouse_args]) == 0
    main(["sql", "SELECT * FROM last_update", *warehouse_args])
    assert "game_update" in capsys.readouterr().out


def test_usage_errors_print_message_and_return_nonzero_exit_code(
    small_feeds, tmp_path, capsys
):
    assert main(["load-teams", "--feeds", small_feeds.folder]) == 2
    assert "needs --warehouse" in capsys.readouterr().err
    assert (
        main(["refresh", "--feeds", small_feeds.folder, "--warehouse", str(tmp_path)])
        == 2
    )
    assert "run a backfill first" in capsys.readouterr().err
