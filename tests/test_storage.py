"""Tests for atomic publishing and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from meterwatch.storage.workspace import unique_folder, shared_folder


def test_publish_is_atomic_and_skips_existing_output(spark, folder):
    def write_then_fail(staging_dir):
        spark.range(3).write.parquet(staging_dir.path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        (folder / "table").publish(write_then_fail)
    assert folder.names() == []
    assert (folder / "table").write_table(spark.range(5)).count() == 5
    assert (folder / "table").write_table(spark.range(9)).count() == 5


def test_unique_folder_is_under_configured_checkpoint_dir(spark):
    work_dir = Path(unique_folder(spark, "work").path.removeprefix("file:"))
    assert work_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
