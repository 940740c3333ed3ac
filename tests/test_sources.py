"""Tests for JSON Lines feeds, manifests and CSV exports. All malformed inputs are synthetic."""

import csv
import gzip
import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from rinkstats import Feeds
from rinkstats.sources.csv_export import export_csv, read_csv_export
from rinkstats.sources.feed_schemas import DOCUMENT_FEEDS, SCHEDULE_FEED
from rinkstats.sources.folders import UnmanagedFolderError
from rinkstats.sources.json_lines import (
    malformed_lines,
    read_json_lines,
    write_json_lines,
)
from rinkstats.sources.manifests import (
    MANIFEST_SCHEMA,
    deduplicate_manifest,
    read_manifests,
    write_manifests,
)
from tests.comparing import assert_rows_equal
from tests.landing import create_df

VALID_JSON_LINE = (
    '{"ingest_seq": 1, "fetched_at": "2025-10-01T08:00:00", "league_id": 1, '
    '"sched_date": "2025-10-01", "games": [{"id": 7, "venue": "Barn"}], "weather": "cold"}'
)


@pytest.mark.parametrize("feed", DOCUMENT_FEEDS, ids=lambda feed: feed.name)
def test_json_lines_round_trip_preserves_documents(spark, messy_dir, tmp_path, feed):
    documents_df = Feeds(spark, messy_dir).read(feed)
    json_feeds = Feeds(spark, str(tmp_path), "json")
    write_json_lines(documents_df, json_feeds.path(feed.name))
    assert_rows_equal(json_feeds.read(feed), documents_df.collect())
    assert malformed_lines(spark, feed, json_feeds.path(feed.name)).collect() == []


def create_schedule_df(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS ingest_seq",
        "timestamp_ntz'2025-10-01 08:00:00.000001' AS fetched_at",
        "id AS league_id",
        "date'2025-10-01' AS sched_date",
        "transform(sequence(1, 15), n -> struct(100 * id + n AS id)) AS games",
    )


def test_json_lines_are_gzip_compressed_by_default(spark, tmp_path):
    write_json_lines(create_schedule_df(spark, 1000), str(tmp_path))
    (file,) = tmp_path.glob("part-*")
    text = gzip.decompress(file.read_bytes())
    assert [json.loads(line)["ingest_seq"] for line in text.splitlines()] == list(
        range(1000)
    )
    assert file.stat().st_size < len(text) / 4


@pytest.mark.parametrize(
    ("compression", "suffix"), [("gzip", ".json.gz"), ("none", ".json")]
)
def test_single_partition_is_split_into_files_for_parallel_reads(
    spark, tmp_path, compression, suffix
):
    schedule_df = create_schedule_df(spark, 250)
    write_json_lines(schedule_df, str(tmp_path), compression, lines_per_file=100)
    actual_df = read_json_lines(spark, SCHEDULE_FEED, str(tmp_path))
    assert len(list(tmp_path.glob(f"part-*{suffix}"))) == 3
    assert actual_df.rdd.getNumPartitions() > 1
    assert_rows_equal(actual_df, schedule_df.collect())


def test_undeclared_fields_and_blank_lines_are_ignored(spark, tmp_path):
    (tmp_path / "day.jsonl").write_text(f"{VALID_JSON_LINE}\n\n")
    assert_rows_equal(
        read_json_lines(spark, SCHEDULE_FEED, str(tmp_path)).select("games.id"),
        [([7],)],
    )
    assert malformed_lines(spark, SCHEDULE_FEED, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "line",
    [
        *[
            VALID_JSON_LINE[:-20],
            VALID_JSON_LINE.replace("7", '"seven"'),
            "<html>",
            '{"error": "busy"}',
        ],
        *[VALID_JSON_LINE * 2, f"{VALID_JSON_LINE} <html>", f"[{VALID_JSON_LINE}]"],
    ],
)
def test_malformed_line_is_reported_regardless_of_column_pruning(spark, tmp_path, line):
    feeds = Feeds(spark, str(tmp_path), "json")
    folder = Path(feeds.path(SCHEDULE_FEED.name))
    folder.mkdir()
    (folder / "day.jsonl").write_text(f"{VALID_JSON_LINE}\n{line}\n")
    error_pattern = f"malformed line of schedule_feed in .*day.jsonl: {re.escape(line)}"
    with pytest.raises(Exception, match=error_pattern):
        feeds.read(SCHEDULE_FEED).count()
    stream_writer = (
        feeds.stream(SCHEDULE_FEED, 1).select("league_id").writeStream.format("noop")
    )
    with pytest.raises(Exception, match=error_pattern):
        stream_writer.trigger(availableNow=True).start().awaitTermination()
    (malformed_row,) = malformed_lines(spark, SCHEDULE_FEED, str(folder)).collect()
    assert (Path(malformed_row.file).name, malformed_row.line) == ("day.jsonl", line)


def test_manifests_are_json_arrays_of_bounded_length(spark, tmp_path):
    entries = [(2**62 + 1, "0607")] * 400 + [(n, "20252026") for n in range(800)]
    entries += [(-1, ""), (1, "2025/26 %")]
    write_manifests(
        create_df(spark, entries, MANIFEST_SCHEMA), str(tmp_path), ids_per_file=100
    )
    arrays = [json.loads(file.read_text()) for file in tmp_path.glob("season=*/part-*")]
    assert max(map(len, arrays)) <= 100
    assert_rows_equal(read_manifests(spark, str(tmp_path)), entries)


def test_empty_manifest_folder_returns_no_rows(spark, tmp_path):
    assert read_manifests(spark, str(tmp_path)).collect() == []


def test_manifest_can_span_multiple_lines_and_files(spark, tmp_path):
    season_dir = tmp_path / "season=20252026"
    season_dir.mkdir()
    for name, text in {"a": "[\n  1,\n  2, 1\n]\n", "b": "[2]", "c": "[]"}.items():
        (season_dir / f"{name}.json").write_text(text)
    deduplicated_df = deduplicate_manifest(read_manifests(spark, str(tmp_path)))
    assert_rows_equal(deduplicated_df, [("20252026", 1, 2), ("20252026", 2, 2)])


@pytest.mark.parametrize(
    "text", ["[1, 2", '["1"]', '{"ids": [1]}', "[1, null]", "[1]\n[2]"]
)
def test_malformed_manifest_raises_on_read(spark, tmp_path, text):
    (tmp_path / "season=1").mkdir()
    (tmp_path / "season=1" / "ids.json").write_text(text)
    with pytest.raises(Exception, match="ids.json is not one JSON array of game ids"):
        read_manifests(spark, str(tmp_path)).collect()


def test_csv_export_preserves_special_characters_and_row_order(
    spark, as_if_large, tmp_path
):
    names = [
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        " pad ",
        " ",
        "é",
        "#1",
        "null",
        "\ttab",
    ]
    names += ["x\ny", "x\r\ny", "x\ry", "end\r", "\n", "\0", "", None]
    rows = [(name, number, name) for number, name in enumerate(names)]
    sorted_df = create_df(spark, rows, "first string, number int, last string").orderBy(
        "number"
    )
    export_csv(sorted_df, str(tmp_path))

    csv_rows = []
    for file in sorted(tmp_path.glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == sorted_df.columns
        csv_rows += records
    assert csv_rows == [
        [name or "", str(number), name or ""] for name, number, _ in rows
    ]
    assert_rows_equal(
        read_csv_export(spark, str(tmp_path), sorted_df.schema),
        [(name or None, number, name or None) for name, number, _ in rows],
    )


def test_csv_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    folder = str(tmp_path)
    export_csv(spark.range(5), folder)
    export_csv(spark.range(7, 9), folder)
    failing_df = spark.range(3).filter(
        assert_true(col("id") < 2, "out of ink").isNull()
    )
    with pytest.raises(Exception, match="out of ink"):
        export_csv(failing_df, folder)
    assert_rows_equal(read_csv_export(spark, folder, "id long"), [(7,), (8,)])
    readers = [
        csv.DictReader(f.read_text().splitlines())
        for f in sorted(tmp_path.rglob("*.csv"))
    ]
    assert [row["id"] for reader in readers for row in reader] == ["7", "8"]
    assert (tmp_path / "_SUCCESS").exists()


def test_csv_export_rejects_unmanaged_folder(spark, tmp_path):
    (tmp_path / "part-of-my-thesis.csv").write_text("mine")
    with pytest.raises(UnmanagedFolderError):
        export_csv(spark.range(5), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["part-of-my-thesis.csv"]
