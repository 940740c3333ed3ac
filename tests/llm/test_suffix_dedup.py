"""Tests for suffix sorting and substring deduplication against brute-force references."""

import random
import re
from bisect import bisect_left
from hashlib import sha256

import numpy as np
import pytest

from rinkstats.llm import queries, suffix_dedup
from rinkstats.llm.suffix_dedup import remove_duplicate_substrings
from rinkstats.llm.suffix_sort import suffix_ranks
from tests.comparing import assert_rows_equal, plan
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    encode_utf8,
    with_conflicting_columns,
)


def compute_expected_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return the id, removed spans and remaining bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = encode_utf8(text)
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept_bytes = (
            None
            if text is None
            else bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed)
        )
        results[doc_id, text] = (
            doc_id,
            [m.span() for m in re.finditer(b"\1+", removal_mask)],
            kept_bytes,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    actual = remove_duplicate_substrings(
        create_documents_df(spark, rows), length, **options
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.spans)), row.kept) for row in actual]
    assert sorted(actual, key=repr) == sorted(
        compute_expected_dedup(rows, length), key=repr
    )


@pytest.mark.parametrize("depth", [8, 29, 100])
@pytest.mark.parametrize("noise", [0.0, 0.01, 0.5])
def test_suffix_ranks_match_sorted_positions(depth, noise):
    rng = np.random.default_rng(depth)
    data = np.tile(rng.integers(0, 256, 37, dtype=np.uint8), 100)
    noise_mask = rng.random(len(data)) < noise
    data[noise_mask] = rng.integers(0, 256, noise_mask.sum())
    starts = rng.permutation(3000)
    sizes = np.array([1, 2500, 499])
    keys = [
        (b, bytes(data[s : s + depth]))
        for b, s in zip(np.repeat([0, 1, 2], sizes), starts)
    ]
    sorted_keys = sorted(keys)
    expected = [bisect_left(sorted_keys, key) for key in keys]
    assert suffix_ranks(data, starts, sizes, depth).tolist() == expected


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            len(encode_utf8(text)),
            len(encode_utf8(text)) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            corpus, compute_expected_dedup(corpus, 100)
        )
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, corpus_dir), expected)


def test_edge_case_rows_and_minimum_length_boundary(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    boundary_texts = [
        passage,
        f"<{passage[:99]}>",
        f"[{passage}]",
        passage[:50],
        passage[50:],
        "q" * 101,
    ]
    assert_matches_brute_force(
        spark, make_edge_case_rows() + list(enumerate(boundary_texts, start=200)), 100
    )


@pytest.mark.parametrize("length", [8, 13, 40])
def test_periodic_texts_over_binary_alphabet(spark, length):
    rng = random.Random(length)

    def generate_periodic_text() -> str:
        return "".join(rng.choices("ab", k=rng.randint(1, 30))) * rng.randint(1, 6)

    rows = [
        (n, "".join(generate_periodic_text() for _ in range(rng.randint(0, 5))))
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, length)


def test_skewed_buckets_are_split_and_sorted_in_batches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "_SORTED_BYTES", 1)
    monkeypatch.setattr(suffix_dedup, "_COUNTED_BYTES", 100_000)
    passage = generate_text(0, 60)
    line = generate_text(1, 10)
    rows = [
        (n, f"{generate_text(n, 9)} {passage} {generate_text(-n, 12)}")
        for n in range(10, 400)
    ]
    rows += [
        (n, f"{generate_text(n, 15)}\n{line}\n{generate_text(n % 7, 15)}")
        for n in range(400, 900)
    ]
    rows += [(n, replace_random_words(passage, n, n % 3)) for n in range(900, 1100)]
    assert_matches_brute_force(spark, rows, 100, bucket_windows=3000)


def test_as_text_drops_partial_characters_and_preserves_other_columns(spark):
    rows = [(1, "é12345678ü"), (2, "xĩ12345678öy"), (3, None)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "spans", "key", "rank", "all", "anchors"
    )
    result = remove_duplicate_substrings(docs, 8, as_text=True)
    assert result.columns == [*docs.drop("text", "spans").columns, "spans", "text"]
    expected = [(1, "é12345678ü", "mine"), (2, "xy", "mine"), (3, None, "mine")]
    assert_rows_equal(result.select("doc_id", "text", "key"), expected)


def test_texts_are_shuffled_once(spark, corpus_dir):
    result = queries.suffix_array_dedup(spark, corpus_dir)
    result.collect()
    assert "ReusedExchange" in plan(result)


def test_empty_input(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []
