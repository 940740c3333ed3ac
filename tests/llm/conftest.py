"""Fixtures for the sample corpus."""

import pytest

from tests.llm.corpora import read_sample_table


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the path to 1,000 documents that include duplicates, shared passages and benchmark text."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[tuple]:
    return read_sample_table(corpus_dir, "documents", "doc_id", "text")
