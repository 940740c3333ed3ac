"""Test benchmark decontamination against a plain Python n-gram index."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from rinkstats.llm import queries
from rinkstats.llm.arrays import ALPHANUMERIC, SpanHashes, WordSpans
from rinkstats.llm.decontamination import _WindowSet, decontaminate, find_contamination
from tests.comparing import assert_rows_equal, plan
from tests.landing import create_df
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    encode_utf8,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def compute_expected_contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each document's id, word count, matched word count and matched benchmark item ids."""

    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_utf8(text).lower())
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    results, sizes = [], set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def test_sample_corpus_matches_reference_without_shuffle(spark, corpus_dir, corpus):
    items = read_sample_table(corpus_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in compute_expected_contamination(
            corpus, items
        )
    ]
    result = queries.benchmark_decontamination(spark, corpus_dir)
    assert_rows_equal(result, expected)
    assert any(row[-1] for row in expected)
    assert "Exchange" not in plan(result)


@pytest.mark.parametrize("max_set_bytes", [1000, 1 << 20])
def test_edge_cases_match_reference_with_single_or_multiple_scans(spark, max_set_bytes):
    excerpt = " ".join(generate_text(1, 60_000).split()[30_000:30_025])
    items = [
        (10, excerpt.replace("ka", "KA").replace(" ", ", ")),
        (9, excerpt),
        (9, "two words"),
    ]
    items += [
        (1, None),
        (2, "?!"),
        (None, generate_text(2, 40)),
        (3, "la la la"),
        (4, "漢字かな"),
    ]
    items += [(5, "éè"), (6, "x two"), (7, "WORDS")]
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "spans", "item_ids", "n_hit", "window"
    )
    result = find_contamination(
        docs, create_df(spark, items, ITEMS_SCHEMA), max_set_bytes=max_set_bytes
    )
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids"),
        compute_expected_contamination(rows, items),
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        SpanHashes, "of", lambda _, starts, ends: np.zeros(len(starts), np.uint64)
    )
    windows = _WindowSet(pa.table({"window": ["b c"], "item_ids": [["1"]]}))
    match_starts, match_ends, _ = windows.occurrences(
        WordSpans.of(pa.array(["a b c d"]), ALPHANUMERIC)
    )
    assert (match_starts.tolist(), match_ends.tolist()) == ([1], [3])


@pytest.mark.parametrize(
    ("remove", "left"), [("documents", []), ("spans", [(1, "Só: ! End")])]
)
def test_removes_contaminated_documents_or_spans(spark, remove, left):
    clean_rows = [(2, "who won the"), (3, None)]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "Só: Who won, the cup! End"), *clean_rows]),
        "n_hit",
    )
    result = decontaminate(
        docs, create_df(spark, [(1, "who won the cup")], ITEMS_SCHEMA), remove
    )
    assert result.columns == docs.columns
    assert_rows_equal(
        result, [(*row, "mine", "mine", "mine") for row in left + clean_rows]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(
            create_documents_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert_rows_equal(
        decontaminate(
            create_documents_df(spark, [(1, "a")]), create_df(spark, [], ITEMS_SCHEMA)
        ),
        [(1, "a")],
    )
