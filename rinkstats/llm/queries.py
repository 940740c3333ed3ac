"""Entry points that run each corpus operator on a data directory and summarize each input row.

Where an operator's output is as large as the corpus, the result contains a digest of it instead.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, octet_length, sha2, size

from rinkstats.llm import byte_bpe, warc
from rinkstats.llm.context_tree import fit_context_tree
from rinkstats.llm.count_models import score_documents
from rinkstats.llm.decontamination import find_contamination
from rinkstats.llm.documents import text_bytes
from rinkstats.llm.minhash import MinHashConfig
from rinkstats.llm.near_dedup import find_near_duplicate_groups
from rinkstats.llm.nn_descent import NNDescentConfig, find_near_duplicate_vectors
from rinkstats.llm.sharding import assign_shards
from rinkstats.llm.suffix_dedup import remove_duplicate_substrings
from rinkstats.llm.token_counts import UnigramVocabulary, count_tokens
from rinkstats.llm.toxicity import SeverityModel, fit_severity, score_severity
from rinkstats.llm.unigram_model import fit_unigrams
from rinkstats.operators.joins import lookup_join
from rinkstats.session import stage, new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def train_severity_model(docs: DataFrame, data_dir: str) -> SeverityModel:
    """Train a severity model (harmless, mild, severe) from the binary labels in ``data_dir``."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_severity(
        docs, labels.selectExpr("doc_id", "toxic AS grade"), split_top_grade=2
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and return per-document statistics."""
    n_bytes = octet_length(text_bytes()).cast("bigint")
    deduped_text = coalesce("kept", lit(b""))
    return remove_duplicate_substrings(
        _read_texts(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length(deduped_text)).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(deduped_text, 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark and the items matched."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_texts(spark, data_dir), benchmark, window_words=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(tokenizer_file(RANKS_FILE, tokenizer_dir))
    return byte_bpe.round_trip(_read_texts(spark, data_dir), ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens in each document's best segmentation under a public SentencePiece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(PIECES_FILE, tokenizer_dir)
    )
    return count_tokens(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens", octet_length(text_bytes()).cast("bigint").alias("n_bytes")
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, split by language, source and length.

    Shards are balanced by bytes, so adding a ninth would not preserve existing assignments and
    ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(docs, ["lang", "source", "n_chars"], shards=8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 2) and whether it is classified as toxic."""
    docs = _read_texts(spark, data_dir)
    return score_severity(docs, train_severity_model(docs, data_dir)).drop("text")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with Jaccard similarity >= 0.85 on three-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), MinHashConfig(shingle_words=3, threshold=0.85)
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate group at cosine similarity >= 0.95."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, NNDescentConfig(threshold=0.95))


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, read them back and summarize each page.

    A revisit record reports the payload size and digest of the response it refers to.
    """
    folder = folder or new_scratch_path(spark, "warc")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=1000
    )
    records = stage(
        warc.read_archives(spark, folder).selectExpr(
            "page_id",
            "record_type",
            "nvl(refers_to, record_id) AS response_id",
            "struct(page_id, bigint(length(payload)) AS bytes, sha1(payload) AS digest) AS own",
        )
    )
    responses = (
        records.filter("record_type = 'response'")
        .select("response_id", "own")
        .distinct()
    )
    return lookup_join(records.drop("own"), responses, ["response_id"]).selectExpr(
        "page_id",
        "own.bytes AS payload_bytes",
        "own.digest AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', own.page_id, NULL) AS refers_to",
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-tree weighting and a unigram baseline.

    One seventh of the documents, selected by id hash, is held out from training. Documents with a
    null id are never held out.
    """
    is_held_out = expr("crc32(string(doc_id)) % 7 <=> 2")
    docs = _read_texts(spark, data_dir)
    train_docs = docs.filter(~is_held_out)
    models = fit_unigrams(train_docs), fit_context_tree(train_docs, lower_case=True)
    scores = score_documents(docs, *models)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])
