"""Test handling of invalid UTF-8, which Spark allows in strings. The corrupt texts are synthetic."""

import pytest

from rinkstats.llm import byte_bpe, queries, warc
from rinkstats.llm.suffix_dedup import remove_duplicate_substrings
from rinkstats.llm.token_counts import SPACE, UnigramVocabulary, count_tokens
from tests.comparing import assert_rows_equal
from tests.landing import create_df

INVALID_UTF8 = b"caf\xe9 au \xff lait"
REPAIRED_UTF8 = INVALID_UTF8.decode(errors="replace").encode()


@pytest.fixture
def docs(spark):
    binary_df = create_df(
        spark, [(1, INVALID_UTF8), (2, REPAIRED_UTF8)], "doc_id bigint, text binary"
    )
    return binary_df.selectExpr("doc_id", "string(text) AS text")


def test_bpe_encodes_invalid_bytes_as_replacement_characters(docs):
    ranks = byte_bpe.read_ranks(queries.tokenizer_file(queries.RANKS_FILE))
    result = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert_rows_equal(
        result.select("doc_id", "decoded"), [(1, REPAIRED_UTF8), (2, REPAIRED_UTF8)]
    )


def test_count_tokens_treats_invalid_bytes_as_replacement_characters(docs):
    result = count_tokens(docs, UnigramVocabulary({SPACE: -1.0}, byte_fallback=True))
    assert_rows_equal(
        result.drop("text"), [(1, len(REPAIRED_UTF8) + 1), (2, len(REPAIRED_UTF8) + 1)]
    )


def test_substring_dedup_preserves_invalid_bytes_in_text_without_duplicates(docs):
    result = remove_duplicate_substrings(docs, as_text=True).selectExpr(
        "doc_id", "binary(text)"
    )
    assert_rows_equal(result, [(1, INVALID_UTF8), (2, REPAIRED_UTF8)])


def test_warc_payload_preserves_invalid_bytes(spark, docs, tmp_path):
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(
        docs.selectExpr("doc_id page_id", "text url", "text html"), archive_dir
    )
    url = "caf%EF%BF%BD%20au%20%EF%BF%BD%20lait"
    records = warc.read_archives(spark, archive_dir).select("page_id", "url", "payload")
    assert_rows_equal(records, [(1, url, INVALID_UTF8), (2, url, REPAIRED_UTF8)])
