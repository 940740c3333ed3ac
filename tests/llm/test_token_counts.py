"""Tests for count-only Viterbi against the Unigram model of the tokenizers library."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from rinkstats.llm import queries, token_counts
from rinkstats.llm.token_counts import SPACE, UnigramVocabulary, count_tokens
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def compute_reference_token_counts(
    vocabulary: UnigramVocabulary, rows: list[tuple]
) -> list[tuple]:
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [(piece, 0.0) for piece in special_tokens] + list(
        vocabulary.scores.items()
    )
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [(doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows]


@pytest.fixture(scope="module")
def public() -> UnigramVocabulary:
    return UnigramVocabulary.from_sentencepiece(
        queries.tokenizer_file(queries.PIECES_FILE)
    )


def test_sample_corpus_matches_reference_tokenizer(spark, corpus_dir, corpus, public):
    expected = compute_reference_token_counts(public, corpus)
    assert_rows_equal(
        queries.unigram_token_counts(spark, corpus_dir).drop("n_bytes"), expected
    )


def test_edge_case_rows(spark, public):
    rows = [
        *make_edge_case_rows(),
        (200, f"{SPACE}a{SPACE}{SPACE}b"),
        (201, " "),
        (202, "\U0010fffd" * 3),
    ]
    result = count_tokens(
        with_conflicting_columns(create_documents_df(spark, rows), "n_tokens"), public
    )
    assert_rows_equal(
        result.select("doc_id", "n_tokens"),
        compute_reference_token_counts(public, rows),
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters(spark, byte_fallback):
    rng = random.Random(1)
    pieces = {"".join(rng.choices("abcé", k=rng.randint(2, 5))) for _ in range(60)}
    # Scores are proportional to length, so all segmentations into known pieces tie.
    scores = {piece: -1.0 * len(piece) for piece in sorted(pieces | {"a", "b", SPACE})}
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    rows = [(n, "".join(rng.choices("aaabbbcé漢 ", k=n % 40))) for n in range(600)]
    result = count_tokens(create_documents_df(spark, rows), vocabulary)
    assert_rows_equal(
        result.drop("text"), compute_reference_token_counts(vocabulary, rows)
    )


def test_long_word_does_not_allocate_per_position_state(public):
    word = generate_text(0, 10_000).replace(" ", "") + "\U0010fffd"
    counter = token_counts._TokenCounter(public)
    tracemalloc.start()
    try:
        (count,) = counter.count(pa.array([word]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [(1, count)] == compute_reference_token_counts(public, [(1, word)])
    assert peak_bytes < 20 * len(word)


def test_empty_input(spark, public):
    assert count_tokens(create_documents_df(spark, []), public).collect() == []
