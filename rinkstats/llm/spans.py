"""Utilities for merging byte spans and removing them from texts."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rinkstats.llm.arrays import TextBuffer, lists, sizes_to_segment_ids
from rinkstats.llm.batches import with_arrow_columns

# Offsets into the UTF-8 bytes of a text; the end is exclusive.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row, and sort them by row and start."""
    starts = np.sort(row_ids << 32 | starts)
    ends = np.sort(row_ids << 32 | ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the row index, start and end of each span in a column."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return (
        sizes_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy()),
        starts,
        ends,
    )


def build_span_lists(
    num_rows: int, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build a list column from flat spans, which must be sorted by ``row_ids``."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return lists(spans, np.searchsorted(row_ids, np.arange(num_rows + 1)))


def remove_spans(docs: DataFrame, output_col: str, as_text: bool) -> DataFrame:
    """Merge each row's ``spans``, remove them from its ``text`` and store the rest in ``output_col``.

    By default the output is binary and holds the exact remaining bytes. With ``as_text`` it is a
    string: characters partially covered by a span are dropped, as is any other invalid UTF-8 in a
    text that has spans. Null texts stay null, and null spans are treated as an empty list.
    """
    output_schema = (
        f"spans {SPANS_TYPE}, {output_col} {'string' if as_text else 'binary'}"
    )
    return with_arrow_columns(
        docs,
        ["text", "spans"],
        partial(_remove_spans_batch, as_text=as_text),
        output_schema,
    )


def _remove_spans_batch(
    column: pa.Array, spans: pa.ListArray, as_text: bool
) -> tuple[pa.Array, pa.Array]:
    merged = build_span_lists(len(column), *merge_spans(*flatten_spans(spans)))
    texts = column.cast(pa.binary()).to_pylist()
    sizes = TextBuffer.of(column).sizes
    for row in np.flatnonzero(merged.value_lengths()):
        boundaries = [
            0,
            *(offset for span in merged[row].as_py() for offset in span.values()),
            sizes[row],
        ]
        parts = [
            texts[row][start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        if as_text:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        texts[row] = b"".join(parts)
    return merged, pa.array(texts, pa.binary()).view(
        pa.string() if as_text else pa.binary()
    )
