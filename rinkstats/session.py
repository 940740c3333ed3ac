"""SparkSession defaults and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rinkstats.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Folders to clean up when the innermost `scratch` block exits.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load compiles more classes than the default codegen cache holds, so a stream would
    # recompile them all for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only if the deployment has not set a value.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A row can hold hundreds of plays, so the default of 4096 takes hundreds of megabytes per task.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every AQE re-plan sends listeners a plan description, which is verbose by default.
    "spark.sql.ui.explainMode": "simple",
    # Streaming state holds every game and goal, which would not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("rinkstats")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    A local session falls back to a temporary folder. The setting is required on a cluster, since
    files on a node's local disk are not visible to other nodes and are lost if that node fails.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rinkstats-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/rinkstats/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _scratch_folders.get([]).append(
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed


def stage(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but via Parquet, so downstream plans get accurate size statistics.

    A checkpoint inherits its plan's size estimate. In an iterative self-join, that estimate is
    squared on every iteration, until the arithmetic alone stalls query planning.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    _scratch_folders.get([]).append(folder)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the files that :func:`materialize` and :func:`stage` wrote in the block.

    Yields a variant of :func:`stage` for results that must outlive the block.
    """
    outer_context = copy_context()
    created_folders = []
    token = _scratch_folders.set(created_folders)
    try:
        yield partial(outer_context.run, stage)
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            folders.remove(spark, folder)


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{ddl}>>)) LIMIT 0")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently; once all finish, raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    for future in futures:
        future.result()
