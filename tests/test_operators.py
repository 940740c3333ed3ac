"""Tests for deduplication, upserts, joins and range-partitioned windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, spark_partition_id

from rinkstats.operators.joins import IdSet, lookup_join, lookup_within_document
from rinkstats.operators.ordered import OrderedGroups, with_row_number
from rinkstats.operators.upsert import get_latest_records, upsert_replace, upsert_update
from tests.comparing import assert_rows_equal, plan
from tests.landing import create_df


def test_get_latest_records_returns_entire_latest_row(spark):
    rows = [
        (1, 1, 9, "old"),
        (1, 2, 0, "old"),
        (1, 2, 1, None),
        (1, 2, 1, None),
        (None, 1, 0, "x"),
    ]
    versions_df = create_df(spark, rows, "id int, seq int, entry int, v string")
    latest_df = get_latest_records(versions_df, ["id"], ["seq", "entry"])
    assert_rows_equal(latest_df, [(1, 2, 1, None), (None, 1, 0, "x")])


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (upsert_replace, [(1, "a", 10), (2, None, None), (3, "c", None)]),
        (upsert_update, [(1, "a", 10), (2, None, 20), (3, "c", None)]),
    ],
)
def test_upsert_modes_differ_on_omitted_columns(spark, merge, expected):
    target_df = create_df(
        spark, [(1, "a", 10), (2, "b", 20)], "id int, name string, size int"
    )
    source_df = create_df(spark, [(None, 2), ("c", 3)], "name string, id int")
    assert_rows_equal(merge(target_df, source_df, ["id"]), expected)


def test_lookup_within_document_matches_left_join(spark):
    df = create_df(
        spark,
        [(1, 1), (1, 1), (1, 2), (1, None), (2, 1), (3, 1)],
        "game int, player int",
    )
    lookup_df = create_df(
        spark,
        [(1, 1, "a"), (2, 1, None), (4, 1, "b")],
        "game int, player int, v string",
    )
    expected = df.join(lookup_df, ["game", "player"], "left").collect()
    assert_rows_equal(lookup_within_document(df, lookup_df, "game", "player"), expected)


def test_lookup_join_uses_skew_join_with_aggregated_lookup(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(60_000).groupBy(expr("id DIV 2 AS key")).count()
    joined_df = lookup_join(skewed_df, lookup_df, ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize("broadcast_limit", [1000, 4])
def test_id_set_is_exact_above_and_below_broadcast_limit(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("rinkstats.operators.joins.MAX_BROADCAST_ROWS", broadcast_limit)
    target_ids = [-900, -3, 0, 1, 17, 18, 400, 999]
    id_set = IdSet.of(
        create_df(spark, [(n,) for n in [*target_ids, 17, None]], "id long")
    )
    candidates_df = id_set.prefilter(spark.range(-2000, 2000), "id")
    assert (candidates_df.count() > len(target_ids)) == (
        broadcast_limit < len(target_ids)
    )
    assert_rows_equal(id_set.finish(candidates_df), [(n,) for n in target_ids])


@pytest.mark.parametrize("size", [0, 1, 11, 600])
def test_ordered_groups_match_native_windows(spark, as_if_large, size):
    # With 11 rows a partition is smaller than the lookback; with 600, one group spans partitions.
    rng = random.Random(size)
    data = [
        (rng.choice([1, 1, 1, 1, 2, 3, None]), n, rng.randint(-5, 9))
        for n in range(size)
    ]
    df = create_df(spark, rng.sample(data, size), "key int, position int, value int")

    def build_lookback_columns(window):
        return {
            "third_last": lag("value", 3).over(window),
            "recent": F.sum("value").over(window.rowsBetween(-3, 0)),
        }

    groups = OrderedGroups.of(df, ["key"], ["position"])
    result = groups.with_lookback(3, build_lookback_columns).with_running_sums(
        total=col("recent")
    )
    native_window = Window.partitionBy("key").orderBy("position")
    expected_df = df.withColumns(build_lookback_columns(native_window)).withColumn(
        "total", F.sum("recent").over(native_window)
    )
    assert_rows_equal(result.rows, expected_df.collect())


def test_single_group_is_balanced_across_all_partitions(spark, as_if_large):
    groups = OrderedGroups.of(
        spark.range(8000).withColumn("key", lit(1)), ["key"], ["id"]
    )
    sizes = [
        size
        for _, size in groups.sliced.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 8
    assert max(sizes) < 1500


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(500).selectExpr("-id AS value")
    assert_rows_equal(
        with_row_number(df, ["value"], "place"), [(-n, 500 - n) for n in range(500)]
    )
