"""Group size statistics, and distributed row numbering for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from meterwatch.operators.joins import with_join_hint, size_in_bytes
from meterwatch.storage.workspace import materialize

BLOCK_ROWS_SETTING = "spark.meterwatch.blockRows"
DEFAULT_BLOCK_ROWS = 1 << 16

# Size allowance for the numeric fields in one row of group statistics, excluding the key.
STATISTICS_BYTES = 400

# Minimum rows that justify a separate task, and target rows per task once all cores are in use.
FEWEST_TASK_ROWS, USUAL_TASK_ROWS = 5_000, 100_000

# Maximum number of blocks a row is replicated to in one explode; larger fan-outs are distributed across tasks.
COPIES_PER_STEP = 1024


def get_block_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def block_index(seq: Column, block_rows: int) -> Column:
    """Return the zero-based block index for the one-based row number ``seq``."""
    return F.call_function("div", seq - 1, F.lit(block_rows))


@dataclass(frozen=True)
class GroupSizes:
    """A ``table`` of row counts per group (``group_rows``) and its totals. These remain upper bounds after filtering.

    A group is long if it exceeds ``block_rows``, the maximum number of rows a task may process at once. If
    ``only_long`` is set, all groups are known to be long, so the scan and join for short groups are skipped.
    """

    table: DataFrame
    keys: tuple[str, ...]
    block_rows: int
    total_rows: int
    longest: int
    long_groups: int
    blocks: int
    key_bytes: int
    only_long: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> GroupSizes:
        """Count the rows per group. Partial aggregation before the shuffle prevents hot keys from causing skew."""
        counts_df = materialize(df.groupBy(*keys).agg(F.count("*").alias("group_rows")))
        return cls._totalled(counts_df, keys, get_block_rows(df.sparkSession))

    def where(self, condition: Column) -> GroupSizes:
        """Return the sizes of the groups that match ``condition``."""
        return self._totalled(self.table.where(condition), self.keys, self.block_rows)

    @classmethod
    def _totalled(
        cls, counts_df: DataFrame, keys: Sequence[str], block_rows: int
    ) -> GroupSizes:
        size = F.col("group_rows")
        totals = counts_df.agg(
            F.sum(size),
            F.max(size),
            F.count_if(size > block_rows),
            F.sum(F.ceil(size / block_rows)),
            F.max(size_in_bytes(*keys)),
        )
        return cls(
            counts_df,
            tuple(keys),
            block_rows,
            *(total or 0 for total in totals.first()),
        )

    @property
    def shuffle_keys(self) -> tuple[str, ...]:
        """Columns that identify a block. A constant ``block`` is omitted: Catalyst would fold it and add a shuffle."""
        return (*self.keys, "block") if self.long_groups else self.keys

    def tasks(self, copies: int = 1) -> int:
        """Return the number of tasks to distribute the blocks over when each row is processed ``copies`` times.

        Adaptive query execution sizes partitions by bytes, but block processing is CPU-heavy and coarse-grained. Small
        inputs therefore still use all cores, and large inputs get enough waves of tasks to keep each task small.
        """
        spark = self.table.sparkSession
        row_count = self.total_rows * copies
        cores = spark.sparkContext.defaultParallelism
        waves = row_count // (cores * USUAL_TASK_ROWS) + 1
        return min(row_count // FEWEST_TASK_ROWS + 1, cores * waves)

    def short_rows(self, df: DataFrame) -> DataFrame:
        if self.only_long:
            return df.where(F.lit(False))
        return self._match_long(df, "left_anti") if self.long_groups else df

    def long_rows(self, df: DataFrame) -> DataFrame:
        return df if self.only_long else self._match_long(df, "left_semi")

    def _match_long(self, df: DataFrame, how: str) -> DataFrame:
        long_keys_df = self.table.where(F.col("group_rows") > self.block_rows).select(
            *self.keys
        )
        lookup_df = with_join_hint(
            long_keys_df, known_bytes=self.long_groups * self.key_bytes
        )
        return df.join(lookup_df, list(self.keys), how).select(df.columns)

    def statistics_bytes(self, row_count: int) -> int:
        """Return an upper bound on the size of ``row_count`` rows of statistics."""
        return row_count * (self.key_bytes + STATISTICS_BYTES)

    def lookup(self) -> DataFrame:
        """Return ``table`` hinted as the small side of a join."""
        return with_join_hint(
            self.table, known_bytes=self.statistics_bytes(self.blocks)
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a per-group DataFrame once per block, for a salted join on ``shuffle_keys``."""
        if not self.long_groups:
            return df
        last_block = block_index(F.col("group_rows"), self.block_rows)
        range_starts = F.explode(
            F.sequence(F.lit(0), last_block, F.lit(COPIES_PER_STEP))
        )
        ranges_df = df.join(self.lookup(), list(self.keys)).withColumn(
            "start", range_starts
        )
        if self.longest > COPIES_PER_STEP * self.block_rows:
            ranges_df = ranges_df.repartition(self.tasks(), *self.keys, "start")
        blocks = F.explode(
            F.sequence(
                "start", F.least(F.col("start") + COPIES_PER_STEP - 1, last_block)
            )
        )
        return ranges_df.select(*df.columns, blocks.alias("block"))

    def fan_out(self, name: str, values: Sequence) -> GroupSizes:
        counts_df = self.table.withColumn(name, F.explode(F.lit(list(values))))
        totals = {
            field: getattr(self, field) * len(values)
            for field in ("total_rows", "long_groups", "blocks")
        }
        return replace(self, table=counts_df, keys=(*self.keys, name), **totals)

    def number_long(
        self, df: DataFrame, order: Sequence[str], output_column: str
    ) -> DataFrame:
        """For long groups, add the ``row_number`` as ``output_column`` and the exact group size as ``group_rows``.

        Rows are sorted globally, and each partition is offset by the group's rows in earlier partitions. ``order``
        must be unique within a group, so that positions are deterministic across task retries.
        """
        keys = self.keys
        sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        position_columns = {
            "partition": F.spark_partition_id(),
            "position": F.monotonically_increasing_id(),
        }
        indexed_df = materialize(sorted_df.withColumns(position_columns))

        window = Window.partitionBy(*keys).orderBy("partition")
        stats_df = indexed_df.groupBy(*keys, "partition").agg(
            F.count("*").alias("rows"), F.max("position").alias("last")
        )
        offsets_df = stats_df.select(
            *keys,
            "partition",
            (F.sum("rows").over(window) - F.col("last")).alias("shift"),
            F.sum("rows").over(unbounded_window(window)).alias("group_rows"),
        )
        max_offset_rows = self.long_groups + indexed_df.rdd.getNumPartitions()
        joined_df = indexed_df.join(
            with_join_hint(
                offsets_df, known_bytes=self.statistics_bytes(max_offset_rows)
            ),
            [*keys, "partition"],
        )
        return joined_df.select(
            *df.columns,
            (F.col("position") + F.col("shift")).alias(output_column),
            "group_rows",
        )


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend an ordered window's frame to the whole partition. Rows are aggregated in order, with no extra sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
