"""Read and write web pages as WARC 1.1 archives compressed with a Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary. Each record is a separate frame,
which allows random access by offset, while the dictionary compresses content shared across pages.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkstats.llm.batches import Batches, slices
from rinkstats.operators.joins import broadcast_if_small
from rinkstats.session import scratch, stage
from rinkstats.sources import folders

EXTENSION = ".warc.zst"
RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, refers_to string, "
    "page_id bigint, url string, payload_digest string, payload binary"
)

# Constants defined by the WARC standard, its Zstandard extension and the Zstandard format.
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC = 0x184D2A50
_FRAME_HEADER_FORMAT = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_NO_URL = "about:blank"

_DICTIONARY_BYTES = 110 << 10
# The Zstandard trainer does not benefit from longer samples and fails with fewer samples.
_SAMPLE_BYTES = 32 << 10
_MIN_SAMPLES = 16
_READ_BYTES = 16 << 10
_RECORDS_PER_BATCH = 256
# Renames are I/O-bound, and a large crawl produces many archives.
_MAX_CONCURRENT_RENAMES = 32


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 16 << 20,
    dictionary_samples: int = 1000,
    level: int = 3,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a
    response and the others are revisits that refer to it. The dictionary is trained on a uniform
    sample of at most ``dictionary_samples`` records. Each archive is buffered in memory until it
    reaches ``archive_bytes``. Spark commits the files, so task retries leave no duplicates.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and invalid
    URL characters are percent-encoded. Null ids sort first, and all rows tied for the largest id
    are responses; duplicate rows produce duplicate records. Empty input produces no archive. Other
    columns are ignored. Invalid UTF-8 is preserved in payloads and replaced with U+FFFD in URLs.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce("html", lit("")).cast("binary")
    url = make_valid_utf8("url").alias("url")
    captures = pages.select(
        "page_id", url, payload.alias("payload"), sha1(payload).alias("digest")
    )
    dictionary = _train_dictionary(captures, date, dictionary_samples, level)
    pack = partial(
        _pack_archives,
        date=date,
        dictionary=dictionary,
        level=level,
        size=archive_bytes,
    )
    with scratch(spark):
        archives = _with_originals(captures, min_revisit_bytes).mapInArrow(
            pack, "archive binary"
        )
        writer = archives.select(col("archive").cast("string")).write
        writer.options(maxRecordsPerFile=1, compression="none", lineSep="\n").text(
            output_dir
        )
    part_paths = folders.glob_paths(spark, f"{output_dir}/part-*.txt")
    archive_paths = [path.removesuffix(".txt") + EXTENSION for path in part_paths]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(partial(folders.rename, spark), part_paths, archive_paths))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archives in ``input_dir`` into a DataFrame with schema ``RECORD_SCHEMA``.

    ``offset`` is the start of the record's frame. Only responses have a ``payload``; a revisit's
    ``refers_to`` is the ``record_id`` of a response. A corrupt or truncated archive fails the read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(input_dir)
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def unpack(batches: Batches) -> Batches:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                frames = _iter_frames(memoryview(content.as_buffer()))
                records = (
                    {"archive": path, "offset": offset, **_parse_record(raw)}
                    for offset, raw in frames
                )
                while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    return files.select("path", "content").mapInArrow(unpack, RECORD_SCHEMA)


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` struct (``page_id``, ``url``) linking each revisit to its response."""
    originals = stage(
        captures.where(octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    # URLs can be long, so estimate the broadcast size as an equivalent number of narrow rows.
    estimated_rows = originals.selectExpr(
        "sum(2 + coalesce(octet_length(original.url), 0) / 32)"
    ).first()[0]
    joined = captures.join(
        broadcast_if_small(originals, estimated_rows or 0), "digest", "left"
    )
    return joined.withColumn(
        "original", expr("if(original.page_id <=> page_id, NULL, original)")
    )


def _train_dictionary(
    captures: DataFrame, date: str, max_samples: int, level: int
) -> bytes:
    fraction = min(1.0, max_samples / max(captures.count(), 1))
    sample = captures.sample(fraction, seed=0).withColumns(
        {name: substring(name, 1, _SAMPLE_BYTES) for name in ("url", "payload")}
    )
    records = [
        _serialize_record(date, **row)
        for row in sample.limit(max_samples).toArrow().to_pylist()
    ]
    if not records:
        return b""
    records *= -(-_MIN_SAMPLES // len(records))
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, records, k=1024, d=8, level=level
    )
    return dictionary.as_bytes()


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_PUNCTUATION) if url else _NO_URL


def _record_id(digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None = None,
) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = block % len(payload) + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(digest, **original)
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _pack_archives(
    batches: Batches, date: str, dictionary: bytes, level: int, size: int
) -> Batches:
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    frames, buffered_bytes = [], 0
    for batch in slices(batches, "payload"):
        for capture in batch.to_pylist():
            # Copy the result to release its buffer, which is allocated at the worst-case size.
            frames.append(
                bytearray(compressor.compress(_serialize_record(date, **capture)))
            )
            buffered_bytes += len(frames[-1])
            if buffered_bytes >= size:
                yield _build_archive(dictionary, frames)
                frames, buffered_bytes = [], 0
    if frames:
        yield _build_archive(dictionary, frames)


def _build_archive(dictionary: bytes, frames: Iterable[bytes]) -> pa.RecordBatch:
    compressed_dict = zstandard.compress(dictionary)
    header = (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    # Spark's text writer appends a newline, which becomes this skippable frame's one-byte payload.
    trailer = struct.pack(_FRAME_HEADER_FORMAT, _SKIPPABLE_MAGIC, 1)
    return pa.record_batch({"archive": [b"".join([header, *frames, trailer])]})


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, offset)
        if magic & ~0xF == _SKIPPABLE_MAGIC:
            offset += struct.calcsize(_FRAME_HEADER_FORMAT) + size
            if magic == _DICTIONARY_MAGIC:
                dictionary = bytes(archive[offset - size : offset])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        start = offset
        decoder = decompressor.decompressobj()
        parts = []
        while not decoder.eof:
            if not (chunk := archive[offset : offset + _READ_BYTES]):
                raise ValueError(f"the archive ends inside the frame at {start}")
            parts.append(decoder.decompress(chunk))
            offset += len(chunk) - len(decoder.unused_data)
        yield start, b"".join(parts)


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    length = int(fields["content-length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("a frame does not hold exactly one WARC record")
    is_response = fields["warc-type"] == "response"
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": body[:length].partition(_BLANK_LINE)[2] if is_response else None,
    }
