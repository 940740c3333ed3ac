"""Helpers for comparing DataFrames with each other and with DuckDB results."""

import math
import uuid
from collections.abc import Callable
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import duckdb
from pyspark.sql import DataFrame, SparkSession

from rinkstats.queries.sql import prepend_ctes
from rinkstats.session import get_shared_folder
from tests.landing import SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@cache
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a SELECT in DuckDB and return its rows. The library's statements are available as CTEs."""
    return duck(data_dir).sql(prepend_ctes(query)).fetchall()


def plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_hash_aggregate_groups(df: DataFrame) -> int:
    """Return the total number of groups across all hash aggregates. Collect ``df`` first."""

    def count_groups(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_groups(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_groups(node.plan())
        children = node.children()
        is_hash_aggregate = node.nodeName().endswith("HashAggregate")
        num_groups = (
            node.metrics().apply("numOutputRows").value() if is_hash_aggregate else 0
        )
        return num_groups + sum(
            count_groups(children.apply(i)) for i in range(children.size())
        )

    return count_groups(df._jdf.queryExecution().executedPlan())


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples sorted by their non-float values, so rounding cannot affect the order."""
    return sorted(
        map(tuple, rows), key=lambda r: repr([v for v in r if not isinstance(v, float)])
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that ``df`` has the expected rows in any order, comparing floats to nine digits."""
    actual = collect_sorted(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the column names, types and rows of a standalone DuckDB query."""
    expected = duck(data_dir).sql(sql)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows_equal(df, expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write records across its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages may already have been evicted from Spark's status store.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in retained_stage_ids
    )


def get_checkpoint_folder(spark: SparkSession) -> Path:
    """Return this session's own checkpoint directory within the shared folder."""
    get_shared_folder(spark)
    return Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
