"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rinkstats.llm import queries
from rinkstats.llm.minhash import MinHashConfig, Shingles
from rinkstats.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    find_component_min_ids,
    make_edge_case_rows,
    generate_text,
    encode_utf8,
    with_conflicting_columns,
)


def compute_expected_duplicates(
    rows: list[tuple], width: int, threshold: str
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = tuple(encode_utf8(text).lower().split())
        return {
            words[i : i + width] for i in range(max(len(words) - width + 1, 1)) if words
        }

    def is_similar(a: set, b: set) -> bool:
        similar_size = 0 < min(len(a), len(b)) >= 0.5 * max(len(a), len(b))
        return similar_size and Fraction(
            len(a & b), len(a) + len(b) - len(a & b)
        ) >= Fraction(threshold)

    shingle_sets = [build_shingles(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    labeled = zip(ids, shingle_sets, find_component_min_ids(ids, edges))
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in labeled
    ]


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    assert_rows_equal(
        queries.minhash_near_dedup(spark, corpus_dir),
        compute_expected_duplicates(corpus, 3, "0.85"),
    )


def test_edge_cases_transitive_chains_and_threshold_boundary(spark):
    words = generate_text(9, 400).split()
    # Sharing 17 of 20 shingles is exactly the 85% threshold; 16 is below it.
    boundary_texts = [" ".join(words[:22]), " ".join(words[:19]), " ".join(words[4:22])]
    chain = [" ".join(words[start : start + 100]) for start in range(100, 300, 5)]
    rows = make_edge_case_rows() + list(
        enumerate(boundary_texts + chain[::-1], start=200)
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "node", "digest", "kept", "buckets"
    )
    assert_rows_equal(
        find_near_duplicate_groups(docs, MinHashConfig(3, 0.85)),
        compute_expected_duplicates(rows, 3, "0.85"),
    )


def test_finds_all_duplicates_in_skewed_buckets_spanning_blocks(spark, as_if_large):
    base = generate_text(0, 100)
    variants = [replace_random_words(base, n, 3) for n in range(120)]
    texts = [
        *variants,
        *(
            replace_random_words(text, -n, 2)
            for n, text in enumerate(variants, start=1)
        ),
    ]
    texts += [replace_random_words(base, n, 1) for n in range(500, 560)] + [base] * 50
    rows = list(enumerate(texts))
    # Short LSH bands put nearly all texts into the same few buckets.
    result = find_near_duplicate_groups(
        create_documents_df(spark, rows), MinHashConfig(3, 0.85, band_rows=1), 30_000
    )
    assert_rows_equal(result, compute_expected_duplicates(rows, 3, "0.85"))


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_miss_probability_is_within_configured_bound(threshold):
    minhash = MinHashConfig(threshold=threshold, miss_probability=1e-3)
    miss_probability = (1 - threshold**minhash.band_rows) ** minhash.bands
    for batch, min_matches in enumerate(minhash.least_matches, start=1):
        n = batch * minhash.batch_size
        miss_probability += sum(
            math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
            for m in range(min_matches)
        )
    assert miss_probability <= 1e-3


def test_signatures_prune_only_dissimilar_candidates():
    base = generate_text(0, 300)
    minhash = MinHashConfig(3, 0.85)
    texts = [
        base,
        *(replace_random_words(base, n, 5 if n <= 50 else 35) for n in range(1, 101)),
    ]
    batches = minhash.test_signatures(Shingles(pa.array(texts), 3))
    assert minhash.survivors(batches, 0, np.arange(1, 101)).tolist() == list(
        range(1, 51)
    )


def test_shingles_with_colliding_hashes_are_counted_separately():
    # A Thue-Morse word and its complement collide under every polynomial hash modulo 2**64.
    words = [
        "".join(alphabet[n.bit_count() % 2] for n in range(2048))
        for alphabet in ("ab", "ba")
    ]
    shingles = Shingles(pa.array([" ".join(words)]), 1)
    assert len(set(shingles.hashes)) == 1
    assert shingles.set_sizes() == [2]


def test_batch_without_words_has_empty_shingle_sets():
    assert Shingles(pa.array([None, "", " "]), 3).set_sizes() == [0, 0, 0]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    expected = [
        (2, replace_random_words(text, 1, 1)),
        (5, other_text),
        (6, None),
        (7, ""),
        (None, generate_text(2, 9)),
    ]
    rows = [*expected, (3, text), (None, text), (5, other_text), (6, None)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "identity", "count", "leads"
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
