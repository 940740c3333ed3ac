"""Tests that k-d tree shards are balanced and match a recursive reference implementation."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from rinkstats.llm import queries
from rinkstats.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_rows_equal
from tests.landing import create_df
from tests.llm.corpora import (
    DOCS_SCHEMA,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    encode_utf8,
    with_conflicting_columns,
)


def count_shard_bytes(rows: list) -> Counter:
    """Return total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_shards_sample_corpus(spark, corpus_dir, corpus):
    result = queries.kd_tree_shards(spark, corpus_dir)
    expected = [
        (n, len(encode_utf8(t)) + 1, zlib.crc32(encode_utf8(t)), "bytes", None)
        for n, t in corpus
    ]
    assert_rows_equal(result.drop("shard", "slot"), expected)
    rows, texts = result.collect(), dict(corpus)
    sizes = count_shard_bytes(rows)
    assert sorted(sizes) == list(range(8))
    assert all(
        size == pytest.approx(sizes.total() / 8, rel=0.08) for size in sizes.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_splits_at_weighted_median_of_widest_dimension(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (n, generate_text(n, rng.randint(3, 60)), rng.random(), rng.gauss())
        for n in range(400)
    ]

    def get_width(cell: list, axis: int) -> float:
        return max(row[axis] for row in cell) - min(row[axis] for row in cell)

    def split(cell: list, first_shard: int, n_shards: int) -> list[tuple]:
        if n_shards == 1:
            return [(row[0], first_shard) for row in cell]
        axis = max(
            (2, 3), key=lambda axis: get_width(cell, axis) / get_width(rows, axis)
        )
        cell, n_left = sorted(cell, key=lambda row: row[axis]), n_shards // 2
        prefix_sums = [0, *accumulate(len(encode_utf8(row[1])) + 1 for row in cell)]
        pivot = min(
            range(len(prefix_sums)),
            key=lambda i: abs(prefix_sums[i] - prefix_sums[-1] * n_left / n_shards),
        )
        return split(cell[:pivot], first_shard, n_left) + split(
            cell[pivot:], first_shard + n_left, n_shards - n_left
        )

    target_bytes = sum(len(encode_utf8(row[1])) + 1 for row in rows) // 5 + 1
    docs = create_df(spark, rows, f"{DOCS_SCHEMA}, x double, y double")
    assignment = assign_shards(docs, ["x", "y"], target_bytes)
    assert_rows_equal(assignment.select("doc_id", "shard"), split(rows, 0, 5))


def test_shards_are_balanced_with_single_source_and_many_duplicates(spark):
    rows = [(n, generate_text(n if n % 2 else 0, 20)) for n in range(600)]
    docs = create_documents_df(spark, rows).withColumn("source", lit("only"))
    sizes = count_shard_bytes(assign_shards(docs, ["source"], shards=4).collect())
    assert all(
        sizes[shard] == pytest.approx(sizes.total() / 4, rel=0.02) for shard in range(4)
    )


def test_edge_case_rows_are_written_to_assigned_shards(spark, tmp_path):
    rows = make_edge_case_rows()
    edge_case_scores = expr(
        "CASE doc_id % 3 WHEN 0 THEN double('nan') WHEN 1 THEN doc_id END"
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "shard", "slot", "size", "digest"
    )
    docs = docs.withColumns(
        {"score": edge_case_scores, "lang": lit(None).cast("string")}
    )
    assignment = assign_shards(docs, ["lang", "score", "size"], shards=2)
    assert count_shard_bytes(assignment.collect()).total() == sum(
        len(encode_utf8(t)) + 1 for _, t in rows
    )

    write_shards(docs, assignment, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        written_df.select("doc_id", "text", "slot"), [(*row, "mine") for row in rows]
    )
    for shard_dir in tmp_path.glob("shards/shard=*"):
        (file,) = shard_dir.glob("*.parquet")
        ordered_rows = assignment.filter(shard_dir.name).orderBy("slot").collect()
        assert pq.ParquetFile(file).read()["doc_id"].to_pylist() == [
            row.doc_id for row in ordered_rows
        ]


def test_empty_input(spark):
    assert (
        assign_shards(create_documents_df(spark, []), ["doc_id"], shards=2).collect()
        == []
    )
