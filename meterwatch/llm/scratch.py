"""Intermediate tables in shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

import copy
import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.session import unless_set
from meterwatch.storage.workspace import unique_folder, materialize

MAX_BUCKETS = 100_000

# Shuffle files are not needed once a table is written, and small Arrow batches limit Python worker memory.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
# Rows can be megabytes wide, so Parquet must check the row group size frequently.
ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}
NO_COMPRESSION_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


@contextmanager
def small_footprint(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``WRITE_CONF`` without overriding settings the user has configured."""
    with ExitStack() as stack:
        for name, value in WRITE_CONF.items():
            stack.enter_context(unless_set(spark, name, value))
        yield


class ScratchTable:
    """A DataFrame that is computed once and written to its own new directory.

    Set ``packed`` if the rows contain already compressed bytes. With ``buckets``, the table is bucketed by its ``key``
    column, so that Spark can join or cogroup against it without shuffling the table itself.
    """

    def __init__(
        self,
        rows: DataFrame,
        label: str,
        packed: bool = False,
        buckets: int | None = None,
    ):
        spark = rows.sparkSession
        self._path = unique_folder(spark, label).path
        self.buckets = buckets
        writer = rows.write.format("parquet").options(
            **ROW_GROUP_OPTIONS, **(NO_COMPRESSION_OPTIONS if packed else {})
        )
        with small_footprint(spark):
            if buckets:
                table_name = f"scratch_{uuid.uuid4().hex}"
                writer.bucketBy(buckets, "key").saveAsTable(table_name, path=self._path)
                self.rows = spark.table(table_name)
                spark.sql(f"DROP TABLE {table_name}")
            else:
                writer.save(self._path)
                self.rows = spark.read.schema(rows.schema).parquet(self._path)

    def where(self, condition: Column) -> ScratchTable:
        """Return a view of this table filtered by ``condition``."""
        view = copy.copy(self)
        view.rows = self.rows.where(condition)
        return view

    def totals(self, *columns: str) -> list[int]:
        """Return the row count, followed by the sum of each given column."""
        return [
            total or 0
            for total in self.rows.agg(F.count("*"), *map(F.sum, columns)).first()
        ]

    def discard(self) -> None:
        """Delete this table's directory. Its rows can no longer be read afterwards."""
        spark = self.rows.sparkSession
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with an aggregate that has one row per ``key``, allowing Spark to split skewed keys.

    AQE cannot split a skewed join that shares its stage with the aggregation, so the aggregate is materialised first.
    """
    return rows.join(materialize(agg_df), key, how)


def choose_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the number of partitions needed to stay within ``partition_size``, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / partition_size)
    )
