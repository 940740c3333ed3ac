"""Tests for WARC round trips and the raw archive format. All pages are synthetic."""

import io
import struct
from collections import defaultdict
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path

import pytest
import zstandard

from rinkstats.llm import queries
from rinkstats.llm.warc import read_archives, write_archives
from tests.comparing import assert_rows_equal
from tests.landing import create_df
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    encode_utf8,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def build_expected_rows(pages: list[tuple]) -> list[tuple]:
    page_ids_by_html, rows = defaultdict(set), []
    for page_id, _, html in pages:
        page_ids_by_html[html].add(page_id)
    for page_id, _, html in pages:
        payload = encode_utf8(html)
        max_id = max(page_ids_by_html[html] - {None}, default=None)
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        rows.append((page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref))
    return rows


def test_round_trips_sample_pages(spark, corpus_dir):
    pages = read_sample_table(corpus_dir, "pages", "page_id", "url", "html")
    assert_rows_equal(
        queries.warc_round_trip(spark, corpus_dir), build_expected_rows(pages)
    )


@pytest.mark.parametrize("count", [0, 1, None], ids=["empty", "one null page", "all"])
def test_round_trips_edge_case_pages_and_revisits(spark, tmp_path, count):
    pages = [(page_id, None, html) for page_id, html in make_edge_case_rows()]
    pages += [
        (n, "http://example.org/é \r\nWARC-Type: x", "é" * 500) for n in (None, 1, 3, 3)
    ]
    pages += [(n, "", "x" * 999) for n in (200, 201)] + [
        (202, "u", "\r\n\r\nWARC/1.1\r\n\r\n")
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, pages[:count], PAGES_SCHEMA), "payload", "digest", "original"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows_equal(
        queries.warc_round_trip(spark, str(tmp_path)),
        build_expected_rows(pages[:count]),
    )


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory) -> Path:
    boilerplate = generate_text(0, 150)
    pages = [
        (n, f"http://example.org/{n}", f"<p>{generate_text(n, 30)}</p>{boilerplate}")
        for n in range(400)
    ]
    archive_dir = tmp_path_factory.mktemp("archives") / "crawl"
    crawl_time = datetime(2026, 1, 2, tzinfo=UTC)
    write_archives(
        create_df(spark, pages, PAGES_SCHEMA).coalesce(1),
        str(archive_dir),
        crawl_time,
        archive_bytes=20_000,
    )
    return archive_dir


def test_records_decompress_independently_with_embedded_dictionary(spark, archived):
    records = read_archives(spark, str(archived)).collect()
    assert len(records) == 400 and len({record.archive for record in records}) > 2
    for record in records[::25]:
        content = (archived / Path(record.archive).name).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        remaining_frames = content[record.offset :]
        assert (
            zstandard.get_frame_parameters(remaining_frames).dict_id
            == dictionary.dict_id()
            != 0
        )

        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        raw_record = decompressor.decompress(remaining_frames)
        assert raw_record.startswith(b"WARC/1.1\r\n") and raw_record.endswith(
            record.payload + b"\r\n\r\n"
        )
        assert b"WARC-Date: 2026-01-02T00:00:00Z\r\n" in raw_record
        assert (
            len(remaining_frames) - len(decompressor.unused_data)
            < len(zstandard.compress(raw_record)) / 2
        )

        raw_archive = (
            zstandard.ZstdDecompressor(dictionary)
            .stream_reader(io.BytesIO(content))
            .readall()
        )
        assert raw_archive.count(b"WARC/1.1") == sum(
            r.archive == record.archive for r in records
        )


def test_read_fails_on_truncated_archive(spark, archived, tmp_path):
    archive_path = next(archived.glob("*.warc.zst"))
    (tmp_path / archive_path.name).write_bytes(archive_path.read_bytes()[:-30])
    with pytest.raises(Exception, match="ends inside the frame"):
        read_archives(spark, str(tmp_path)).collect()
