"""Tests that operators return the same results when shuffle output is lost mid-read."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from rinkstats.llm import queries
from tests.comparing import assert_rows_equal


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister one map output from the latest shuffles whenever a stage is partially complete.

    This simulates executor loss: some tasks have already read the original output, while others
    read the recomputed output. Yields the set of stage ids observed to be retried.
    """
    sc = spark.sparkContext
    stop_event = Event()
    retried_stage_ids = set()
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = sc.statusTracker()
    output_tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()

    def inject_failures() -> None:
        affected_shuffle_ids = set()
        while not stop_event.wait(0.02):
            for stage in filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            ):
                if stage.currentAttemptId:
                    retried_stage_ids.add(stage.stageId)
                elif (
                    0 < stage.numCompletedTasks < stage.numTasks - sc.defaultParallelism
                ):
                    shuffle_ids = sorted(
                        map(
                            int,
                            output_tracker.shuffleStatuses()
                            .keys()
                            .mkString(" ")
                            .split(),
                        )
                    )
                    for shuffle_id in set(shuffle_ids[-2:]) - affected_shuffle_ids:
                        affected_shuffle_ids.add(shuffle_id)
                        # Spark may have cleaned up a finished shuffle in the meantime.
                        with suppress(Py4JJavaError):
                            output_tracker.unregisterMapOutput(shuffle_id, 0, server_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
    future.result()


@pytest.fixture(scope="module")
def divided_dir(spark, corpus_dir, tmp_path_factory) -> str:
    """Write each sample table as multiple files, adding a near-duplicate of every embedding."""
    data_dir = tmp_path_factory.mktemp("divided")
    for name in ("documents", "labels", "pages", "embeddings"):
        df = queries.read_table(spark, corpus_dir, name)
        if name == "embeddings":
            perturbed = expr(
                "transform(embedding, (x, n) -> float(x * (1 + n % 2 / 100)))"
            )
            near_duplicates = df.withColumns(
                {"vec_id": expr("~vec_id"), "embedding": perturbed}
            )
            df = df.union(near_duplicates)
        df.repartition(4).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.suffix_array_dedup,
        queries.kd_tree_shards,
        queries.minhash_near_dedup,
        queries.embedding_near_dedup,
        queries.warc_round_trip,
        queries.context_tree_scores,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, divided_dir, settings, query
):
    expected = [tuple(row) for row in query(spark, divided_dir).collect()]
    settings(
        {
            "spark.sql.shuffle.partitions": str(
                2 * spark.sparkContext.defaultParallelism + 1
            ),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    with losing_shuffle_output(spark) as retried_stage_ids:
        assert_rows_equal(query(spark, divided_dir), expected)
    if not retried_stage_ids:
        pytest.skip("every stage ended before its input could be taken away")
