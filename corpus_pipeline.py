"""Filter, deduplicate and tokenize raw documents for language model training.

Each stage consumes the full output of the previous stage. Its result is written as Parquet to the
shared directory and read back, so losing an executor only recomputes part of one stage. All stages
except the last preserve their input columns. See each operator for how it handles edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, size, when

from rinkstats.llm import byte_bpe
from rinkstats.llm.decontamination import decontaminate
from rinkstats.llm.documents import pack_doc_columns, unpack_doc_columns
from rinkstats.llm.minhash import MinHashConfig
from rinkstats.llm.near_dedup import drop_near_duplicates
from rinkstats.llm.queries import (
    RANKS_FILE,
    read_table,
    train_severity_model,
    tokenizer_file,
)
from rinkstats.llm.suffix_dedup import remove_duplicate_substrings
from rinkstats.llm.toxicity import drop_toxic
from rinkstats.llm.workspace import workspace
from rinkstats.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Keep all if there are no labels."""
    return drop_toxic(docs, train_severity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of duplicates or near-duplicates (80% similar on 5-word shingles).

    Documents without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and update ``n_chars``.

    Documents that become empty are dropped. Documents without duplicate substrings pass through
    unchanged, even if their text is null or empty.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", pack_doc_columns(docs)),
        min_bytes=100,
        as_text=True,
    )
    is_unchanged = size("spans") == 0
    n_chars = when(is_unchanged, col("doc.n_chars")).otherwise(length("text"))
    return deduped_df.filter(is_unchanged | (col("text") != "")).select(
        unpack_doc_columns(docs, n_chars=n_chars)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), remove="documents"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, ``n_tokens`` and a ``lossless`` flag for the encode/decode round trip.

    Null or empty text yields no tokens. Existing columns with these names are replaced.
    """
    ranks = byte_bpe.read_ranks(tokenizer_file(RANKS_FILE))
    return byte_bpe.round_trip(
        docs.select("text", pack_doc_columns(docs)), ranks
    ).select(
        *unpack_doc_columns(docs.drop("ids", "n_tokens", "lossless")),
        "ids",
        expr("bigint(size(ids)) AS n_tokens"),
        expr("decoded = binary(nvl(text, '')) AS lossless"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``stages`` in order, deleting each intermediate result once the next one is written."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage_fn) = stages
    with workspace(spark) as materialize:
        return materialize(
            stage_fn(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
