"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterwatch.storage.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.meterwatch.outputDir"

Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> Folder:
    """This application's part of ``spark.checkpoint.dir``. Only a single-machine session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(SHARED_FOLDER_SETTING, None) or _local_folder(sc.master)
        )
    return Folder(spark, sc.getCheckpointDir())


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="meterwatch-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def unique_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named subfolder of the shared folder."""
    return shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, name: str) -> Folder:
    """Return a query's output folder: ``name`` under ``spark.meterwatch.outputDir`` if set, else a unique folder."""
    root = spark.conf.get(OUTPUT_FOLDER_SETTING, None)
    folder = unique_folder(spark, name) if root is None else Folder(spark, root) / name
    if folder.exists():
        raise FileExistsError(folder.path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as Parquet in a temporary folder, which is deleted on exit.

    A checkpoint, by contrast, does not support column pruning and persists at least until the next garbage collection.
    """
    folder = unique_folder(spark, "scratch").create()

    def materialize_as_parquet(df: DataFrame) -> DataFrame:
        table_folder = folder / uuid.uuid4().hex
        df.write.parquet(table_folder.path)
        return table_folder.read_table(df.schema)

    try:
        yield materialize_as_parquet
    finally:
        folder._file_system.delete(folder._location, True)
