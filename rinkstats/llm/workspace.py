"""Limit the disk usage of a multi-step job to roughly that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rinkstats.session import scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`scratch` context in which Spark deletes shuffle files after each action.

    Shuffle files otherwise remain until the next garbage collection. Every step is staged in the
    shared directory, so they are not needed to recover from executor loss.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch(spark) as keep:
            yield keep
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
