"""Exact removal of repeated passages, through a suffix array that is sorted bucket by bucket.

A *window* is the first ``min_bytes`` of a suffix, and its *anchor* is the least hash among its
substrings of a quarter of that length. Equal windows have equal anchors, so each anchor's bucket
can be sorted on its own. Neighbouring windows mostly share their anchor, so they travel together
as one *piece* of text.

1. Anchors alone are shuffled. One that occurs once has no repeat, and its piece is not sent.
2. The other pieces are shuffled by anchor and their suffixes sorted, deep-shallow. Of equal
   windows in the suffix array, all but the earliest are repeats.
3. The repeats go back to their documents as byte ranges.

Tasks reduce copies of an anchor or piece to one before each shuffle, and an anchor with too many
windows, such as that of a common line in ever new surroundings, is divided by window hash.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from rinkstats.llm.arrays import (
    SpanHashes,
    TextBuffer,
    lists,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    expand_ranges,
    find_run_offsets,
)
from rinkstats.llm.batches import Batches, columns, slices
from rinkstats.llm.documents import pack_doc_columns, unpack_doc_columns
from rinkstats.llm.spans import remove_spans, merge_spans
from rinkstats.llm.suffix_sort import WORD_BYTES, suffix_ranks
from rinkstats.llm.workspace import workspace
from rinkstats.operators.joins import broadcast_if_small, never_broadcast
from rinkstats.session import stage

# The text whose anchors one task counts, and the pieces that a task sorts at a time.
_COUNTED_BYTES = 32 << 20
_SORTED_BYTES = 1 << 20
# Periodic text keeps its anchor for ever, so it is cut after about this many windows.
_MAX_PIECE_WINDOWS = 1024

_ANCHOR_LIST_SCHEMA = (
    "task bigint, anchor array<bigint>, key array<bigint>, windows array<int>"
)
# A document is known by its `rank`, which orders it, and its `key`, a hash of id and text.
_RANGE_COLUMNS = ["rank", "key", "start", "end"]
_RANGE_SCHEMA = ", ".join(f"{name} bigint" for name in _RANGE_COLUMNS)
# `chosen` has a byte per window that says whether the window belongs to this bucket.
_PIECE_SCHEMA = f"bucket bigint, {_RANGE_SCHEMA}, bytes binary, chosen binary"
_PIECE_ORDER = ["bucket", "rank", "key", "start"]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    as_text: bool = False,
    bucket_windows: int = 250_000,
) -> DataFrame:
    """Remove every byte that lies in a string of ``min_bytes`` which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one. Strings
    may overlap, never cross documents, and are judged on the input. Each row gains ``spans``, the
    maximal removed byte ranges, and ``kept``, the remaining bytes; with ``as_text`` they replace
    ``text`` instead, less any character that a span cuts through. Other columns pass through, and
    those with the name of an output are replaced. ``bucket_windows`` only affects the plan.

    Null, empty and short texts are left as they are. Rows with the same id and text are one
    document and get the same result. Different texts under one id are ordered by a hash, and rows
    without an id come last.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    keyed = docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("rank"),
        xxhash64("doc_id", "text").alias("key"),
        "text",
        pack_doc_columns(docs),
    )
    with workspace(docs.sparkSession) as keep:
        anchors = keep(
            _find_repeated_anchors(
                keyed.select("key", "text"), min_bytes, bucket_windows
            )
        )
    # Both joins take all columns of `keyed`, so that they read one and the same shuffle.
    repeats = (
        keyed.join(never_broadcast(anchors), "key")
        .mapInArrow(partial(_extract_candidate_pieces, length=min_bytes), _PIECE_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions(*_PIECE_ORDER)
        .mapInArrow(partial(_find_repeats, length=min_bytes), _RANGE_SCHEMA)
        .groupBy("key")
        .agg(
            collect_list(struct("rank", struct("start", "end").alias("span"))).alias(
                "all"
            )
        )
    )
    marked = keyed.join(never_broadcast(repeats), "key", "left").select(
        *unpack_doc_columns(docs.drop("spans")),
        expr("filter(all, found -> found.rank = rank).span AS spans"),
    )
    return remove_spans(marked, "text" if as_text else "kept", as_text)


class _Segments(NamedTuple):
    """Runs of ``windows`` with one ``anchor``, from the byte ``start`` of the text in ``row``."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def _segment_by_anchor(texts: TextBuffer, length: int) -> _Segments:
    count = len(texts.data) - length + 1
    if count <= 0:
        return _Segments(*np.empty((4, 0), np.int64))
    hashes = least = SpanHashes(texts.data).sliding(length // 4)
    while len(least) > count:
        step = min(len(hashes) - len(least) + 1, len(least) - count)
        least = np.minimum(least[:-step], least[step:])

    edges = np.union1d(find_run_offsets(least), texts.offsets[texts.offsets < count])
    # A run has equal windows only if its anchor slides out and a twin takes over. Cutting there
    # makes that anchor count as repeated.
    twins = (
        np.flatnonzero((hashes[: count - 1] == least[:-1]) & (least[:-1] == least[1:]))
        + 1
    )
    run_start = edges[np.searchsorted(edges, twins) - 1]
    stretches = find_run_offsets(run_start, (twins - run_start) // _MAX_PIECE_WINDOWS)
    edges = np.union1d(edges, twins[stretches[:-1]])

    row = np.searchsorted(texts.offsets, edges[:-1], "right") - 1
    windows = np.minimum(edges[1:], texts.offsets[row + 1] - length + 1) - edges[:-1]
    starts = edges[:-1][windows > 0]
    row = row[windows > 0]
    windows = windows[windows > 0]
    return _Segments(
        mix64(least[starts]).view(np.int64), row, starts - texts.offsets[row], windows
    )


def _find_repeated_anchors(
    texts: DataFrame, length: int, bucket_windows: int
) -> DataFrame:
    """Per document ``key``, its ``anchors`` that occur again and the ``parts`` of their buckets."""
    size = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    tasks = max(
        size // _COUNTED_BYTES + 1, texts.sparkSession.sparkContext.defaultParallelism
    )
    # Where an anchor is sent depends on its batch, so a retried task must form the same batches.
    repeated = stage(
        texts.sortWithinPartitions("key")
        .mapInArrow(
            partial(_partition_anchors, length=length, tasks=tasks), _ANCHOR_LIST_SCHEMA
        )
        .repartitionById(tasks, col("task").cast("int"))
        .mapInArrow(
            partial(_count_anchors, bucket_windows=bucket_windows),
            "key bigint, anchor bigint, parts bigint",
        )
    )
    crowded = (
        repeated.filter("parts > 1")
        .groupBy("anchor")
        .agg(F.max("parts").alias("parts"))
    )
    return (
        repeated.drop("parts")
        .join(broadcast_if_small(crowded, crowded.count()), "anchor", "left")
        .groupBy("key")
        .agg(
            expr("collect_set(struct(anchor, coalesce(parts, 1) AS parts)) AS anchors")
        )
    )


def _partition_anchors(batches: Batches, length: int, tasks: int) -> Batches:
    """Send each distinct anchor of a batch to the task that counts it.

    Anchors that repeat within the batch need no count to be known as repeated. Their occurrences
    are spread over all tasks, marked by having no windows.
    """
    for batch in batches:
        found = []
        for part in slices([batch], "text"):
            anchor, row, _, windows = _segment_by_anchor(
                TextBuffer.of(part["text"]), length
            )
            found.append(np.stack([anchor, part["key"].to_numpy()[row], windows]))
        found = np.concatenate(found, axis=1)
        anchor, key, windows = found[:, np.argsort(found[0])]
        offsets = find_run_offsets(anchor)
        firsts, copies = offsets[:-1], np.diff(offsets)
        known = np.flatnonzero(np.repeat(copies > 1, copies))
        sent = np.concatenate([firsts, known])
        task = np.concatenate([anchor[firsts], key[known]]) % tasks
        weight = np.concatenate(
            [np.diff(sizes_to_offsets(windows)[offsets]), np.zeros_like(known)]
        )
        order = np.lexsort([key[sent], task])
        cuts = find_run_offsets(task[order])
        values = anchor[sent[order]], key[sent[order]], weight[order].astype(np.int32)
        yield pa.record_batch(
            [task[order[cuts[:-1]]], *(lists(column, cuts) for column in values)],
            names=["task", "anchor", "key", "windows"],
        )


def _count_anchors(batches: Batches, bucket_windows: int) -> Batches:
    if not (received := list(batches)):
        return
    listed = pa.Table.from_batches(received).drop_columns("task")
    anchor, key, windows = (
        pc.list_flatten(column).to_numpy() for column in listed.columns
    )
    code = pa.array(anchor).dictionary_encode().indices.to_numpy()
    parts = np.ceil(np.bincount(code, windows) / bucket_windows).astype(np.int64)[code]
    repeated = (np.bincount(code)[code] > 1) | (windows == 0) | (parts > 1)
    yield pa.record_batch({"key": key, "anchor": anchor, "parts": parts}).filter(
        repeated
    )


def _extract_candidate_pieces(batches: Batches, length: int) -> Batches:
    """The pieces with a repeated anchor. Later copies within a batch go on as bare ranges."""
    for batch in batches:
        pieces = pa.concat_batches(
            [_split_into_pieces(part, length) for part in slices([batch], "text")]
        )
        firsts, copies = _split_duplicate_pieces(
            pieces.sort_by([(n, "ascending") for n in _PIECE_ORDER])
        )
        crowded = firsts["parts"].to_numpy() > 1
        yield firsts.filter(~crowded).drop_columns("parts")
        for part in slices([firsts.filter(crowded)], "bytes"):
            yield _subpartition_buckets(part, length)
        nothing = pa.nulls(len(copies), pa.binary())
        yield _build_piece_batch(copies["key"], copies, nothing, nothing)


def _build_piece_batch(
    bucket, located: pa.RecordBatch, text: pa.Array, chosen: pa.Array
) -> pa.RecordBatch:
    places = {name: located[name] for name in _RANGE_COLUMNS}
    return pa.record_batch(
        {"bucket": bucket, **places, "bytes": text, "chosen": chosen}
    )


def _split_into_pieces(docs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    texts = TextBuffer.of(docs["text"])
    segments = _segment_by_anchor(texts, length)
    anchors, parts = docs["anchors"].flatten().flatten()
    parts = parts.take(pc.index_in(segments.anchor, anchors))
    repeated = parts.is_valid().to_numpy(zero_copy_only=False)
    anchor, row, start, windows = (column[repeated] for column in segments)
    sizes = windows + length - 1
    rank, key = columns(docs, "rank", "key")
    return _build_piece_batch(
        anchor,
        pa.record_batch(
            [rank[row], key[row], start, start + sizes], names=_RANGE_COLUMNS
        ),
        TextBuffer(
            texts.data[expand_ranges(texts.offsets[row] + start, sizes)],
            sizes_to_offsets(sizes),
        ).to_arrow(),
        TextBuffer(
            np.ones(windows.sum(), np.uint8), sizes_to_offsets(windows)
        ).to_arrow(),
    ).append_column("parts", parts.drop_null())


def _split_duplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Of sorted pieces, the first with each text in a bucket, and those that repeat one."""
    pieces = pieces.take(find_run_offsets(*columns(pieces, *_PIECE_ORDER))[:-1])
    bucket = sizes_to_segment_ids(
        np.diff(find_run_offsets(pieces["bucket"].to_numpy()))
    )
    text = pieces["bytes"].dictionary_encode().indices.to_numpy()
    first = np.zeros(len(pieces), bool)
    first[np.unique(bucket << 32 | text, return_index=True)[1]] = True
    return pieces.filter(first), pieces.filter(~first)


def _subpartition_buckets(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Copy each piece to those parts of its bucket to which one of its windows hashes."""
    texts = TextBuffer.of(pieces["bytes"])
    windows = texts.sizes - length + 1
    piece = sizes_to_segment_ids(windows)
    starts = expand_ranges(texts.offsets[:-1], windows)
    hashes = SpanHashes(texts.data).of(starts, starts + length).view(np.int64)
    part = hashes % pieces["parts"].to_numpy()[piece]
    source, own_part = np.divmod(np.unique(piece << 32 | part), 1 << 32)
    copies = pieces.take(source)
    sizes = windows[source]
    chosen = part[expand_ranges(sizes_to_offsets(windows)[source], sizes)] == np.repeat(
        own_part, sizes
    )
    chosen = TextBuffer(chosen.view(np.uint8), sizes_to_offsets(sizes)).to_arrow()
    return _build_piece_batch(
        copies["bucket"].to_numpy() + own_part, copies, copies["bytes"], chosen
    )


def _find_repeats(batches: Batches, length: int) -> Batches:
    """Sort the arriving pieces a portion at a time and return the ranges that are repeats.

    Within a bucket, pieces arrive in corpus order. So of a bucket that goes on in the next portion,
    only the pieces that hold a first occurrence have to be carried over.
    """
    portion, due = [], _SORTED_BYTES
    for part in slices(batches, "bytes"):
        yield part.filter(part["bytes"].is_null()).select(_RANGE_COLUMNS)
        portion.append(part.filter(part["bytes"].is_valid()))
        due -= portion[-1].nbytes
        if due <= 0:
            repeats, carried = _find_repeats_in_chunk(
                pa.concat_batches(portion), length
            )
            yield repeats
            portion = [carried]
            due = max(_SORTED_BYTES, carried.nbytes)
    if portion:
        yield _find_repeats_in_chunk(pa.concat_batches(portion), length)[0]


def _find_repeats_in_chunk(
    pieces: pa.RecordBatch, length: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    if not len(pieces):
        return pieces.select(_RANGE_COLUMNS), pieces
    pieces, copies = _split_duplicate_pieces(pieces)
    texts = TextBuffer.of(pieces["bytes"])
    chosen = TextBuffer.of(pieces["chosen"])
    starts = expand_ranges(texts.offsets[:-1], chosen.sizes)[chosen.data.view(bool)]
    piece = sizes_to_segment_ids(chosen.sizes)[chosen.data.view(bool)]
    bucket, rank, key, start = columns(pieces, *_PIECE_ORDER)

    places = suffix_ranks(
        texts.data, starts, np.diff(find_run_offsets(bucket[piece])), length
    )
    earliest = np.full(len(starts), len(texts.data))
    np.minimum.at(earliest, places, starts)
    later = starts > earliest[places]

    in_text = starts[later] + (start - texts.offsets[:-1])[piece[later]]
    source, *span = merge_spans(piece[later], in_text, in_text + length)
    copies = copies.select(_RANGE_COLUMNS)
    repeats = pa.record_batch([rank[source], key[source], *span], schema=copies.schema)
    carried = np.unique(piece[~later & (bucket[piece] == bucket[-1])])
    return pa.concat_batches([copies, repeats]), pieces.take(carried)
