"""Tests for context-tree weighting (against its recursive definition) and the unigram baseline."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from rinkstats.llm import count_models, queries
from rinkstats.llm.context_tree import fit_context_tree
from rinkstats.llm.count_models import score_documents
from rinkstats.llm.unigram_model import fit_unigrams
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    encode_utf8,
    with_conflicting_columns,
)


def compute_expected_unigram_rows(
    rows: list[tuple], train_rows: list[tuple]
) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*encode_utf8(text).lower().split(), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total, results = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((c + 1) / (total + len(counts) + 1)) for c in token_counts
        )
        results.append(
            (doc_id, len(token_counts), sum(c > 0 for c in token_counts), total, score)
        )
    return results


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (prefix, (context, bit)) for each bit of the text.

    The prefix holds the earlier bits of the same byte. The context holds the preceding bytes,
    most recent first.
    """
    padded = b"\xff" * depth + encode_utf8(text) + b"\xff"
    for offset in range(depth, len(padded)):
        bits = f"{padded[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], (
                padded[offset - depth : offset][::-1],
                int(bits[bit_index]),
            )


def compute_weighted_probability(
    events: list[tuple[bytes, int]], level: int = 0
) -> Fraction:
    """Return the exact weighted probability of a bit sequence using the sequential KT estimator."""
    estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        if level < len(context):
            children[context[level]].append((context, bit))
    if not children:
        return estimate
    return (
        estimate
        + math.prod(
            compute_weighted_probability(child, level + 1)
            for child in children.values()
        )
    ) / 2


def test_scores_sample_corpus(spark, corpus_dir, corpus):
    held_out = {n: zlib.crc32(str(n).encode()) % 7 == 2 for n, _ in corpus}
    expected = compute_expected_unigram_rows(
        corpus, [row for row in corpus if not held_out[row[0]]]
    )
    result = queries.context_tree_scores(spark, corpus_dir)
    baseline = result.drop("score", "bits_per_byte")
    assert_rows_equal(baseline, [(n, held_out[n], *rest) for n, *rest in expected])
    assert (
        1.5
        < result.filter("held_out").selectExpr("median(bits_per_byte)").first()[0]
        < 3
    )


@pytest.mark.parametrize("depth", [2, 3, 6])
def test_scores_match_conditional_bit_probabilities_of_trained_tree(spark, depth):
    train_rows = list(
        enumerate(["abababab abab", "abcabcab", "bbbbé", "", None, "ab", "ab"])
    )
    rows = list(enumerate(["abab", "abcé", "ZZ", "", None, "bbbbbb"]))
    trees = defaultdict(list)
    for _, text in train_rows:
        for prefix, event in iter_bit_contexts(text, depth):
            trees[prefix].append(event)

    def score(text: str | None) -> float:
        steps = iter_bit_contexts(text, depth)
        return sum(
            math.log10(
                compute_weighted_probability([*trees[p], e])
                / compute_weighted_probability(trees[p])
            )
            for p, e in steps
        )

    model = fit_context_tree(create_documents_df(spark, train_rows), depth)
    scored = score_documents(create_documents_df(spark, rows), model)
    assert_rows_equal(
        scored.select("doc_id", "score"), [(n, score(text)) for n, text in rows]
    )


def test_fluent_text_needs_fewer_bits_than_shuffled_text(spark):
    model = fit_context_tree(
        create_documents_df(spark, [(n, generate_text(n, 200)) for n in range(100)])
    )
    fluent_text = generate_text(1000, 200)
    rows = [
        (0, fluent_text),
        (1, "".join(random.Random(0).sample(fluent_text, len(fluent_text)))),
    ]
    bits_per_byte = dict(
        score_documents(create_documents_df(spark, rows), model).drop("score").collect()
    )
    assert bits_per_byte[0] < 2 < 4 < bits_per_byte[1]


def test_edge_case_scores_are_independent_of_blocks_shards_and_replicas(
    spark, as_if_large, monkeypatch
):
    rows = [row for row in make_edge_case_rows() if row[0] != 101]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "block", "cell"
    )
    train_rows = rows[::2]

    def fit_and_score(shards: int):
        train_df = create_documents_df(spark, train_rows)
        models = fit_unigrams(train_df, shards), fit_context_tree(
            train_df, shards=shards
        )
        return score_documents(docs, *models)

    baseline = fit_and_score(1)
    assert_rows_equal(
        baseline.drop("score", "bits_per_byte"),
        compute_expected_unigram_rows(rows, train_rows),
    )
    monkeypatch.setattr(count_models, "BLOCK_BYTES", 100)
    monkeypatch.setattr(count_models, "_BLOCKS_PER_COPY", 4)
    assert_rows_equal(fit_and_score(5), baseline.collect())


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    models = fit_unigrams(empty_df), fit_context_tree(empty_df)
    assert score_documents(empty_df, *models).collect() == []
    scored = score_documents(create_documents_df(spark, [(1, "a b")]), *models)
    assert_rows_equal(scored, [(1, 3, 0, 0, 0.0, 32 * math.log10(0.5), 8.0)])
