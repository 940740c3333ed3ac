"""Test byte-level BPE against tiktoken and verify encode/decode round trips."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from rinkstats.llm import bpe_merging, byte_bpe, queries
from rinkstats.llm.perfect_hash import PerfectHash
from tests.comparing import assert_rows_equal
from tests.landing import create_df
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    encode_utf8,
    with_conflicting_columns,
)


def load(name: str = queries.RANKS_FILE) -> tuple[dict, tiktoken.Encoding]:
    ranks = byte_bpe.read_ranks(queries.tokenizer_file(name))
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return ranks, tiktoken.Encoding(name, **options)


def in_two_steps(docs, ranks):
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)


def test_sample_corpus_matches_tiktoken(spark, corpus_dir, corpus):
    _, reference = load()
    expected = []
    for doc_id, text in corpus:
        token_ids = reference.encode_ordinary(text)
        digests = [
            sha256(encode_utf8(part)).hexdigest()
            for part in (" ".join(map(str, token_ids)), text)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows_equal(queries.byte_bpe_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@pytest.mark.parametrize("round_trip", [in_two_steps, byte_bpe.round_trip])
def test_round_trip_handles_edge_cases_and_random_characters(spark, name, round_trip):
    (ranks, reference), rng = load(name), random.Random(0)
    alphabet = [
        *map(chr, [*range(0x500), *range(0x2000, 0x2070), 0x3000, 0xFEFF]),
        *" 's\n" * 99,
    ]
    rows = make_edge_case_rows() + [
        (doc_id, "".join(rng.choices(alphabet, k=200))) for doc_id in range(200, 400)
    ]
    rows.append((400, "z" * 20_000))
    docs = with_conflicting_columns(create_documents_df(spark, rows), "ids", "decoded")
    assert_rows_equal(
        round_trip(docs, ranks).select("doc_id", "ids", "decoded", "doc"),
        [
            (doc_id, reference.encode_ordinary(text or ""), encode_utf8(text), "mine")
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1024])
def test_long_pre_token_ids_are_independent_of_chunk_size(monkeypatch, chunk_bytes):
    monkeypatch.setattr(bpe_merging, "_CHUNK_BYTES", chunk_bytes)
    (ranks, reference), rng = load(), random.Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=3000))
        for alphabet in ("a", "01", "-=.", "漢字かな")
    ]
    texts += [
        "-" * 2500,
        "\n" * 2049,
        "x" + "ab" * 1500,
        generate_text(0, 600).replace(" ", ""),
    ]
    actual = byte_bpe._Encoder(ranks, byte_bpe.SPLIT_PATTERN).encode(pa.array(texts))
    assert actual.to_pylist() == [reference.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("seed", range(4))
def test_shuffled_ranks_match_tiktoken_across_pre_token_lengths(monkeypatch, seed):
    monkeypatch.setattr(bpe_merging, "_TOGETHER_BYTES", 512)
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40 * seed)}
    )
    rng.shuffle(multibyte_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte]) for byte in range(256)] + multibyte_tokens
        )
    }
    reference = tiktoken.Encoding(
        "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in range(140)
        for alphabet in ("a", "abc")
    ]
    rng.shuffle(texts)
    actual = byte_bpe._Encoder(ranks, ".+").encode(pa.array(texts))
    assert actual.to_pylist() == [reference.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("widths", [(), (32,)], ids=["alone", "together"])
def test_last_byte_can_change_all_preceding_tokens(monkeypatch, widths):
    monkeypatch.setattr(bpe_merging, "_WIDTHS", widths)
    monkeypatch.setattr(bpe_merging, "_CHUNK_BYTES", 5)
    word = bytes(range(ord("a"), ord("z") + 1))
    # Later pairs have lower ranks, so merges proceed from right to left.
    pairs = [word[i : i + 2] for i in reversed(range(len(word) - 1))]
    tokens = [bytes([byte]) for byte in range(256)] + pairs
    encoder = byte_bpe._Encoder(
        {token: rank for rank, token in enumerate(tokens)}, ".+"
    )
    even_length_ids, odd_length_ids = encoder.encode(
        pa.array([word.decode(), word[:-1].decode()])
    ).to_pylist()
    assert [tokens[rank] for rank in even_length_ids] == pairs[::-2]
    assert [tokens[rank] for rank in odd_length_ids] == [b"a", *pairs[-2::-2]]


def test_unknown_ids_decode_to_null(spark):
    ranks, _ = load()
    lead_byte_id = ranks["é".encode()[:1]]
    expected = [
        (None, b""),
        ([], b""),
        ([lead_byte_id], b"\xc3"),
        ([0, 10**6], None),
        ([-1], None),
    ]
    expected.append(([0, None], None))
    ids_df = create_df(spark, [row[:1] for row in expected], "ids array<int>")
    assert_rows_equal(byte_bpe.decode(ids_df, ranks), expected)


@pytest.mark.parametrize("size", [1, 2, 7, 5000])
def test_perfect_hash_is_minimal(size):
    hashes = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    assert sorted(PerfectHash(hashes).slots(hashes)) == list(range(size))


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.encode(create_documents_df(spark, []), {b"a": 0})


@pytest.mark.parametrize("round_trip", [in_two_steps, byte_bpe.round_trip])
def test_round_trip_handles_empty_table_and_null_or_empty_text(spark, round_trip):
    ranks, _ = load()
    for rows in ([], [(1, None), (2, "")]):
        result = round_trip(create_documents_df(spark, rows), ranks)
        assert_rows_equal(result, [(*row, [], b"") for row in rows])
