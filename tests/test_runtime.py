"""Tests that intermediate results use the configured shared storage, and never local disk on a cluster."""

from unittest.mock import Mock

import pytest

from adhorizon.runtime import (
    run_concurrently,
    materialise,
    get_shared_folder,
    new_work_folder,
)


def mock_session(
    master: str,
    configured_dir: str | None = None,
    active_checkpoint_dir: str | None = None,
) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = configured_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = active_checkpoint_dir
    return spark


@pytest.mark.parametrize("in_use", [None, "file:/elsewhere/1"])
def test_configured_dir_is_used_for_work_folders_and_checkpoints(in_use):
    spark = mock_session("yarn", "hdfs:///shared/", in_use)
    assert new_work_folder(spark, "job").startswith("hdfs:///shared/adhorizon/")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_checkpoint_dir_matching_config_is_not_reset():
    spark = mock_session("yarn", "hdfs:///shared", "hdfs://cluster/shared/1")
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_config_raises(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session(master))


def test_local_session_without_checkpoint_config_uses_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_folder(mock_session("local[2]")).startswith(str(tmp_path))


def test_materialise_writes_to_unique_paths_in_shared_folder(spark):
    (first_path,), (second_path,) = (
        materialise(spark.range(3, numPartitions=1), "numbers").inputFiles()
        for _ in range(2)
    )
    assert first_path.rpartition("/")[0] != second_path.rpartition("/")[0]
    assert get_shared_folder(spark).removeprefix("file:") in first_path


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
