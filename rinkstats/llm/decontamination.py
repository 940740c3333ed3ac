"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set, so documents are scanned without a
shuffle. Each sliding window of words is hashed and looked up, and hits are verified by exact match.
"""

import math
import string
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    translate,
    xxhash64,
)

from rinkstats.llm.arrays import (
    ALPHANUMERIC,
    SpanHashes,
    WordSpans,
    lists,
    sizes_to_offsets,
    sizes_to_segment_ids,
    expand_ranges,
    find_run_offsets,
)
from rinkstats.llm.batches import broadcast_with_code, with_arrow_columns
from rinkstats.llm.documents import pack_doc_columns, unpack_doc_columns
from rinkstats.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    flatten_spans,
    merge_spans,
    build_span_lists,
)
from rinkstats.session import materialize, stage

WINDOW_WORDS = 10
# Size limit for the window text and item ids in a single broadcast.
MAX_SET_BYTES = 64 << 20

# Regex equivalent of the byte-level ALPHANUMERIC tokenization, for lowercased strings.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_set_bytes: int = MAX_SET_BYTES,
) -> DataFrame:
    """Flag the words in each ``text`` that are covered by a matching benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    ``benchmark`` row (``item_id``, ``text``) yields sliding windows of ``window_words`` words, or a
    single window if it is shorter. The output adds ``n_words``, ``n_hit``, the byte ``spans`` of
    consecutive matched words, and the matched ``item_ids`` as sorted strings. Existing columns with
    these names are replaced; others pass through. If the benchmark windows exceed
    ``max_set_bytes``, matching is split into multiple scans with the same result.

    Null or empty text has no words. Document rows are checked independently, regardless of id.
    Benchmark rows that share an id count as one item. Items with a null id still flag words but are
    omitted from ``item_ids``.
    """
    windows_df = stage(_build_benchmark_windows(benchmark, window_words))
    row_bytes = octet_length("window") + octet_length(array_join("item_ids", ","))
    num_scans = max(
        1, math.ceil((windows_df.agg(F.sum(row_bytes)).first()[0] or 0) / max_set_bytes)
    )
    annotated_df = docs.withColumns(
        {"spans": array().cast(SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for scan in range(num_scans):
        scan_windows = windows_df.filter(
            pmod(xxhash64("window"), lit(num_scans)) == scan
        ).toArrow()
        match_fn = partial(
            _match_windows,
            broadcast_with_code(docs.sparkSession, _WindowSet(scan_windows)),
        )
        input_df = materialize(annotated_df) if scan else annotated_df
        annotated_df = with_arrow_columns(
            input_df, ["text", "spans", "item_ids"], match_fn, _CONTAMINATION_SCHEMA
        )
    return annotated_df


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop contaminated rows (``remove="documents"``) or remove only the matches (``"spans"``).

    All input columns are preserved, regardless of name. See :func:`find_contamination` for how
    edge cases such as nulls and duplicate ids are handled.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans': {remove!r}")
    annotated_df = find_contamination(
        docs.select("text", pack_doc_columns(docs)), benchmark, window_words
    )
    clean_df = (
        annotated_df.filter("n_hit = 0")
        if remove == "documents"
        else remove_spans(annotated_df, "text", True)
    )
    return clean_df.select(unpack_doc_columns(docs))


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct ``window`` of space-joined words and the ``item_ids`` containing it."""
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return (
        benchmark.select(
            "item_id",
            regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0).alias("words"),
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {width} + 1, 1))) AS first",
        )
        .groupBy(expr(f"array_join(slice(words, first, {width}), ' ')").alias("window"))
        .agg(collect_set(col("item_id").cast("string")).alias("item_ids"))
    )


class _WindowSet:
    """A chained hash table of benchmark windows, stored in arrays for vectorized lookups."""

    def __init__(self, windows: pa.Table):
        words = WordSpans.of(windows["window"].combine_chunks(), ALPHANUMERIC)
        hashes = SpanHashes(words.hashes()).of(words.offsets[:-1], words.offsets[1:])
        order = np.argsort(hashes)
        bits = len(hashes).bit_length() + 2
        self.hashes = hashes[order]
        self.shift = 64 - bits
        self.widths = np.unique(words.counts)
        self.texts = windows["window"].combine_chunks().cast(pa.binary()).take(order)
        self.item_ids = windows["item_ids"].combine_chunks().take(order)
        bucket_sizes = np.bincount(self._chain(hashes), minlength=1 << bits)
        self.chains = sizes_to_offsets(bucket_sizes).astype(np.int32)

    def occurrences(self, words: WordSpans) -> np.ndarray:
        """Return the start word, exclusive end word and window indices of each verified match."""
        span_hashes = SpanHashes(words.hashes())
        candidates = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            starts = expand_ranges(
                words.offsets[:-1], np.maximum(words.counts - width + 1, 0)
            )
            probe_idx, window_idx = self._probe(span_hashes.of(starts, starts + width))
            candidates.append(
                np.stack([starts[probe_idx], starts[probe_idx] + width, window_idx])
            )
        starts, ends, window_idx = hits = np.concatenate(candidates, axis=1)
        hit_words = words.to_arrow().take(expand_ranges(starts, ends - starts))
        hit_texts = pc.binary_join(
            lists(hit_words, sizes_to_offsets(ends - starts)), b" "
        )
        return hits[
            :,
            pc.equal(hit_texts, self.texts.take(window_idx)).to_numpy(
                zero_copy_only=False
            ),
        ]

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = self._chain(hashes)
        bucket_sizes = self.chains[buckets + 1] - self.chains[buckets]
        probe_idx = sizes_to_segment_ids(bucket_sizes)
        window_idx = expand_ranges(self.chains[buckets], bucket_sizes)
        is_match = self.hashes[window_idx] == hashes[probe_idx]
        return probe_idx[is_match], window_idx[is_match]

    def _chain(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self.shift).view(np.int64)


def _match_windows(
    windows: Broadcast, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> tuple:
    """Merge matches from one window set into the ``spans`` and ``item_ids`` from previous scans."""
    words = WordSpans.of(texts, ALPHANUMERIC)
    text_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    starts, ends, window_idx = windows.value.occurrences(words)
    rows = np.searchsorted(words.offsets, starts, "right") - 1

    ids_by_row = item_ids.to_pylist()
    hit_rows, hit_windows = np.divmod(np.unique(rows << 32 | window_idx), 1 << 32)
    for run_start, run_end in pairwise(find_run_offsets(hit_rows)):
        matched_ids = (
            windows.value.item_ids.take(hit_windows[run_start:run_end])
            .flatten()
            .unique()
        )
        ids_by_row[hit_rows[run_start]] = sorted(
            {*ids_by_row[hit_rows[run_start]], *matched_ids.to_pylist()}
        )

    prev_rows, prev_starts, prev_ends = flatten_spans(spans)
    rows, starts, ends = merge_spans(
        np.append(rows, prev_rows),
        np.append(
            starts, np.searchsorted(words.starts, text_offsets[prev_rows] + prev_starts)
        ),
        np.append(
            ends, np.searchsorted(words.starts, text_offsets[prev_rows] + prev_ends)
        ),
    )
    n_hit = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    byte_spans = (
        words.starts[starts] - text_offsets[rows],
        words.ends[ends - 1] - text_offsets[rows],
    )
    return (
        words.counts,
        n_hit,
        build_span_lists(len(texts), rows, *byte_spans),
        ids_by_row,
    )
