"""Partition unordered readings into ordered series and apply rolling window computations."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwatch.functions.clock import micros_between
from meterwatch.operators.ordering import GroupSizes
from meterwatch.operators.series import (
    Series,
    explode_to_overlapping_blocks,
    first_block,
)
from meterwatch.storage.workspace import materialize


@dataclass(frozen=True)
class Readings:
    """Valid, unordered readings with non-null ``keys``, a ``ts`` and a finite ``kw``.

    ``tie_break`` orders readings with the same keys and timestamp. Rows that also match on ``tie_break`` are
    deduplicated unless ``repeats_stay`` is set. Providing ``sizes`` avoids recounting the rows.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    tie_break: tuple[str, ...] = ()
    repeats_stay: bool = False
    sizes: GroupSizes | None = None

    def with_rows(self, df: DataFrame) -> Readings:
        return replace(self, rows=df, sizes=None)

    def where(self, condition: Column | str) -> Readings:
        return self.with_rows(self.rows.where(condition))

    def counted(self) -> Readings:
        """Return these readings with ``sizes`` populated."""
        return (
            self
            if self.sizes
            else replace(self, sizes=GroupSizes.of(self.rows, self.keys))
        )

    def split_by_length(
        self, most_rows: int | None = None
    ) -> tuple[Readings, Readings | None]:
        """Split into series that fit in one block with at most ``most_rows`` rows, and the rest (None if empty)."""
        sizes = self.counted().sizes
        limit = min(sizes.block_rows, most_rows or sizes.block_rows)
        if sizes.longest <= limit:
            return replace(self, sizes=sizes), None
        is_long = F.col("group_rows") > limit
        short_sizes = sizes.where(~is_long)
        long_sizes = replace(sizes.where(is_long), only_long=limit == sizes.block_rows)

        def select_subset(how: str, subset_sizes: GroupSizes) -> Readings:
            df = self.rows.join(long_sizes.lookup(), list(self.keys), how)
            return replace(self, rows=df.select(self.rows.columns), sizes=subset_sizes)

        return select_subset("left_anti", short_sizes), select_subset(
            "left_semi", long_sizes
        )


@dataclass(frozen=True)
class RollingStep:
    """Adds columns to a block sorted by ``seq``, looking up to ``before`` rows back and ``after`` rows ahead."""

    compute: Callable[[pa.Table], Mapping[str, np.ndarray]]
    columns: Mapping[str, str]
    before: int | Column = 0
    after: int | Column = 0

    def only(self, *names: str, suffix: str = "") -> RollingStep:
        """Return a step that outputs only ``names``, with an optional ``suffix`` to avoid column name collisions."""
        compute = self.compute

        def compute_selected(block: pa.Table) -> dict[str, np.ndarray]:
            return {
                name + suffix: values
                for name, values in compute(block).items()
                if name in names
            }

        return replace(
            self,
            compute=compute_selected,
            columns={name + suffix: self.columns[name] for name in names},
        )


def partition_series(
    readings: Readings, before: int | Column = 0, after: int | Column = 0
) -> Series:
    """Sort each series and add a one-based ``seq`` and ``gap_us``, the time since the previous reading.

    Each block includes overlap margins of ``before`` and ``after`` readings. A series that fits in one block is
    shuffled once; only longer series require a global sort.
    """
    keys = readings.keys
    order = ("ts", *readings.tie_break)
    sizes = readings.counted().sizes
    df = sizes.short_rows(readings.rows).withColumns(
        {"seq": F.lit(None).cast("bigint"), "block": first_block()}
    )
    if sizes.long_groups:
        blocks = explode_to_overlapping_blocks(
            F.greatest(F.lit(before), F.lit(1)),
            after,
            F.col("group_rows"),
            sizes.block_rows,
        )
        df = df.unionByName(
            _number_long_series(readings, sizes, order)
            .withColumn("block", blocks)
            .drop("group_rows")
        )

    df = df.repartition(sizes.tasks(), *sizes.shuffle_keys)
    window = Window.partitionBy(*keys, "block").orderBy(*order)
    if not readings.repeats_stay:
        dedup_key = F.struct(*order)
        df = df.withColumn(
            "is_copy", dedup_key.eqNullSafe(F.lag(dedup_key).over(window))
        )
        df = df.where(~F.col("is_copy")).drop("is_copy")
    df = df.withColumns(
        {
            "seq": F.coalesce("seq", F.row_number().over(window)),
            "gap_us": micros_between(F.lag("ts").over(window), F.col("ts")),
        }
    )
    return Series(df, sizes)


def _number_long_series(
    readings: Readings, sizes: GroupSizes, order: tuple[str, ...]
) -> DataFrame:
    # Range partitioning sends equal rows to one partition, so deduplicate or add a unique ID first to avoid skew.
    df = sizes.long_rows(readings.rows)
    if not readings.repeats_stay:
        return sizes.number_long(df.distinct(), order, "seq")
    indexed_df = materialize(df.withColumn("copy", F.monotonically_increasing_id()))
    return sizes.number_long(indexed_df, (*order, "copy"), "seq").drop("copy")


def ordered_series(readings: Readings) -> Series:
    """Return one row per reading, with ``seq`` and ``gap_us`` added."""
    return partition_series(readings).without_margins()


def split_into_blocks(readings: Readings, *steps: RollingStep) -> Series:
    """Split each series into blocks with enough overlap for all ``steps``."""
    before = F.greatest(F.lit(0), *(F.lit(step.before) for step in steps))
    after = F.greatest(F.lit(0), *(F.lit(step.after) for step in steps))
    return partition_series(readings, before, after)


def apply_rolling_steps(series: Series, *steps: RollingStep) -> Series:
    """Apply ``steps`` in order to each block in a single Python UDF call, then drop the overlap margins."""
    block_rows = series.block_rows
    computations = [(step.compute, list(step.columns)) for step in steps]

    def process_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("seq")
        for compute, names in computations:
            with np.errstate(all="ignore"):
                results = compute(block)
            for name in names:
                block = block.append_column(
                    name, pa.array(results[name], from_pandas=True)
                )
        block_offset = block["block"][0].as_py() * block_rows
        start, end = (
            block["seq"]
            .to_numpy()
            .searchsorted([block_offset, block_offset + block_rows], "right")
        )
        return block[start:end]

    new_columns_ddl = ", ".join(
        f"{name} {data_type}"
        for step in steps
        for name, data_type in step.columns.items()
    )
    schema = StructType([*series.rows.schema, *StructType.fromDDL(new_columns_ddl)])
    return series.with_rows(
        series.rows.groupBy(series.block_keys).applyInArrow(process_block, schema)
    )


def compute_rolling_columns(readings: Readings, *steps: RollingStep) -> Series:
    """Return one row per reading, with the output columns of ``steps`` added."""
    return apply_rolling_steps(split_into_blocks(readings, *steps), *steps)
