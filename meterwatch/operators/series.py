"""Multiple time series in one DataFrame, partitioned into blocks of bounded size.

A window or grouped function partitioned by series would send the largest meter to a single task. To avoid that skew,
the unit of work is the block, a range of consecutive rows. Cumulative state is propagated through one aggregate row
per block. If every series fits in one block, the plans use plain window functions and skip those extra steps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterwatch.operators.joins import partitioned_merge_join, can_broadcast
from meterwatch.operators.ordering import GroupSizes, block_index, unbounded_window
from meterwatch.storage.workspace import materialize


@dataclass(frozen=True)
class Series:
    """Time series ``rows`` with the keys of ``sizes``, an ascending ``block`` index, and the ``order`` columns."""

    rows: DataFrame
    sizes: GroupSizes
    order: tuple[str, ...] = ("seq",)

    @classmethod
    def in_order(cls, df: DataFrame, sizes: GroupSizes, order: Sequence[str]) -> Series:
        """Split a keyed DataFrame into blocks by ``order``, which must be unique within each key."""
        blocked_df = sizes.short_rows(df).withColumn("block", first_block())
        if sizes.long_groups:
            long_df = sizes.number_long(sizes.long_rows(df), order, "place")
            block = block_index(F.col("place"), sizes.block_rows)
            blocked_df = blocked_df.unionByName(
                long_df.select(*df.columns, block.alias("block"))
            )
        return cls(blocked_df, sizes, tuple(order))

    @property
    def keys(self) -> tuple[str, ...]:
        return self.sizes.keys

    @property
    def block_rows(self) -> int:
        return self.sizes.block_rows

    @property
    def is_split(self) -> bool:
        """Whether any series may span multiple blocks."""
        return self.sizes.long_groups > 0

    @property
    def block_keys(self) -> list[str]:
        return [*self.keys, "block"]

    @property
    def window(self) -> WindowSpec:
        """Window partitioned by series and block, sorted by the ``order`` columns."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    def with_rows(self, df: DataFrame) -> Series:
        return replace(self, rows=df)

    def where(self, condition: Column | str) -> Series:
        return self.with_rows(self.rows.where(condition))

    def with_columns(self, **columns: Column) -> Series:
        return self.with_rows(self.rows.withColumns(columns))

    def drop(self, *names: str) -> Series:
        return self.with_rows(self.rows.drop(*names))

    def keep(self, *columns: Column | str) -> Series:
        """Select ``columns`` along with the key, block and order columns."""
        return self.with_rows(self.rows.select(*self.block_keys, *self.order, *columns))

    def materialize(self) -> Series:
        return self.with_rows(materialize(self.rows))

    def per_series(self, **aggregates: Column) -> DataFrame:
        return self.rows.groupBy(*self.keys).agg(
            *(column.alias(name) for name, column in aggregates.items())
        )

    def sorted_rows(self) -> DataFrame:
        """Sort scored rows for writing, so that each series is ordered when part files are read in name order.

        Scoring leaves each block in a single partition, so only multi-block series need a shuffle.
        """
        sort_cols = (*self.keys, *self.order)
        short_df = self.sizes.short_rows(self.rows).sortWithinPartitions(*sort_cols)
        return (
            short_df.unionByName(self.sizes.long_rows(self.rows).orderBy(*sort_cols))
            if self.is_split
            else short_df
        )

    def fan_out(self, name: str, values: Sequence) -> Series:
        """Replicate each series once per value, storing the value in the new key column ``name``."""
        exploded_df = self.rows.withColumn(name, F.explode(F.lit(list(values))))
        return replace(self, rows=exploded_df, sizes=self.sizes.fan_out(name, values))

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join a per-series DataFrame to these series' keys so that it can be passed to ``attach``."""
        return materialize(df.join(self.sizes.lookup(), list(self.keys), "left_semi"))

    def attach(self, stats_df: DataFrame, how: str = "inner") -> Series:
        """Join numeric columns from a DataFrame with at most one row for each of these series, or each of their blocks.

        If it is too large to broadcast, the shuffle uses the partitioning that block-level operations need, so later
        joins and block-level operations avoid another shuffle.
        """
        sizes = self.sizes
        join_keys = list(self.sizes.shuffle_keys)
        lookup_df = stats_df if "block" in stats_df.columns else sizes.spread(stats_df)
        if can_broadcast(lookup_df.sparkSession, sizes.statistics_bytes(sizes.blocks)):
            return self.with_rows(
                self.rows.join(F.broadcast(lookup_df), join_keys, how)
            )
        return self.with_rows(
            partitioned_merge_join(self.rows, lookup_df, join_keys, sizes.tasks(), how)
        )

    def with_running_sum(
        self, name: str, value: Column, total: str | None = None
    ) -> Series:
        """Add the inclusive running sum of ``value`` as ``name`` and, optionally, the series total as ``total``."""
        running_sum = F.sum(value).over(
            self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        if self.is_split:
            series = self._with_other_blocks(F.sum, value)
            series_total = F.col("all_blocks")
            running_sum = running_sum + F.zeroifnull("earlier_blocks")
        else:
            series = self
            series_total = F.sum(value).over(unbounded_window(self.window))
        columns = (
            {name: running_sum, total: series_total} if total else {name: running_sum}
        )
        return series.with_columns(**columns).drop("earlier_blocks", "all_blocks")

    def with_earlier_max(self, name: str, value: Column) -> Series:
        """Add the maximum ``value`` over the series' preceding rows. For an increasing column, this equals ``lag``."""
        prev_max = F.max(value).over(
            self.window.rowsBetween(Window.unboundedPreceding, -1)
        )
        if not self.is_split:
            return self.with_columns(**{name: prev_max})
        series = self._with_other_blocks(F.max, value)
        return series.with_columns(
            **{name: F.greatest(prev_max, "earlier_blocks")}
        ).drop("earlier_blocks", "all_blocks")

    def _with_other_blocks(
        self, agg_func: Callable[[Column | str], Column], value: Column
    ) -> Series:
        materialized = self.materialize()
        window = Window.partitionBy(*self.keys).orderBy("block")
        block_stats_df = materialized.rows.groupBy(self.block_keys).agg(
            agg_func(value).alias("own")
        )
        preceding = (
            agg_func("own")
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("earlier_blocks")
        )
        overall = agg_func("own").over(unbounded_window(window)).alias("all_blocks")
        return materialized.attach(
            block_stats_df.select(*self.block_keys, preceding, overall)
        )

    def with_margins(self, before: int, after: int) -> Series:
        """Extend each block with overlap rows within ``before`` preceding and ``after`` following ``seq`` positions."""
        if not self.is_split:
            return self
        return self.with_columns(
            block=explode_to_overlapping_blocks(
                before, after, F.lit(self.sizes.longest), self.block_rows
            )
        )

    def without_margins(self) -> Series:
        return (
            self.where(F.col("block") == block_index(F.col("seq"), self.block_rows))
            if self.is_split
            else self
        )


def first_block() -> Column:
    return F.lit(0).cast("bigint")


def explode_to_overlapping_blocks(
    before: int | Column, after: int | Column, last_seq: Column, block_rows: int
) -> Column:
    """Explode a row into its own block and every block whose overlap includes it."""
    seq = F.col("seq")
    seq_bounds = (F.greatest(seq - after, F.lit(1)), F.least(seq + before, last_seq))
    return F.explode(
        F.sequence(*(block_index(bound, block_rows) for bound in seq_bounds))
    )
