"""Test the array helpers against plain Python implementations."""

import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rinkstats.llm import memo
from rinkstats.llm.arrays import ALPHANUMERIC, NON_SPACE, WordSpans
from rinkstats.llm.batches import slices, rebatch_by_key
from rinkstats.llm.spans import merge_spans
from tests.llm.corpora import encode_utf8

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB1é漢 \t\n_,\0", max_size=12), max_size=8
)


@settings(deadline=None, database=None)
@given(
    TEXTS_STRATEGY,
    st.sampled_from([(NON_SPACE, rb"\S+"), (ALPHANUMERIC, rb"[a-z0-9\x80-\xff]+")]),
)
def test_word_spans_respect_text_boundaries_and_hash_by_content(texts, split_rule):
    alphabet, pattern = split_rule
    words = WordSpans.of(pa.array(["cut off", *texts], pa.string())[1:], alphabet)
    actual = words.to_arrow().to_pylist()
    expected = [re.findall(pattern, encode_utf8(text).lower()) for text in texts]
    assert [actual[start:end] for start, end in pairwise(words.offsets)] == expected
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 300))
def test_rebatch_by_key_keeps_groups_intact_for_any_slice_size(keys, slice_size):
    batch = pa.record_batch(
        [sorted(keys), ["x"] * len(keys)], pa.schema({"k": "i8", "t": "utf8"})
    )
    groups = [
        rows["k"][start:end].to_pylist()
        for rows, offsets in rebatch_by_key(slices([batch], "t", slice_size), "k")
        for start, end in pairwise(offsets)
    ]
    assert groups == [list(group) for _, group in groupby(sorted(keys))]


def test_merges_overlapping_and_adjacent_spans_within_row():
    spans = np.array([(1, 0, 2), (0, 5, 9), (0, 0, 3), (0, 6, 7), (0, 3, 4)])
    assert np.column_stack(merge_spans(*spans.T)).tolist() == [
        [0, 0, 4],
        [0, 5, 9],
        [1, 0, 2],
    ]


def test_memo_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(memo, "MAX_ENTRIES", 3)
    cache = memo.MemoCache(len)
    assert [cache["x" * n] for n in range(100)] == list(range(100))
    assert 0 < len(cache) <= 3
