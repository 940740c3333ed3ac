"""Tests for the shared checkpoint and staging folder, and for concurrent Spark actions."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from rinkstats.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    run_concurrently,
    scratch,
    get_shared_folder,
    stage,
)
from tests.comparing import get_checkpoint_folder


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    mock_getter = spark.sparkContext.getCheckpointDir
    mock_getter.return_value = None
    spark.sparkContext.setCheckpointDir.side_effect = partial(
        setattr, mock_getter, "return_value"
    )
    return spark


def test_cluster_uses_configured_shared_folder():
    spark = make_mock_session("yarn", "hdfs:///shared")
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_raises_without_configured_shared_folder(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_mock_session(master, None))


def test_local_session_falls_back_to_temporary_folder():
    assert Path(get_shared_folder(make_mock_session("local[4]", None))).is_dir()


def test_stage_writes_to_shared_folder(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files
    assert all(urlparse(get_shared_folder(spark)).path in file for file in files)


def test_scratch_cleans_up_only_its_own_unretained_data(spark):
    existing_df = stage(spark.range(3))
    checkpoint_dir = get_checkpoint_folder(spark)
    initial_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    with scratch(spark) as keep:
        run_concurrently(spark, lambda: materialize(existing_df))
        staged_df = stage(existing_df)
        retained_df = keep(materialize(staged_df))
    assert set(checkpoint_dir.glob("rdd-*")) <= initial_checkpoints
    assert not any(
        Path(urlparse(file).path).exists() for file in staged_df.inputFiles()
    )
    assert retained_df.count() == existing_df.count() == 3


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
