"""Robust z-scores over time-based windows, or row-based windows too large for overlapping blocks.

A time window can hold any number of readings, so no fixed block overlap covers it. Exact medians for long series are
therefore computed in tiles. A tile is the readings of one block whose windows start in the same earlier block. The
blocks between those two boundary blocks (the core) are shared by all of the tile's windows. Trimming equally many of
the core's smallest and largest values leaves the medians unchanged, so a task needs only the boundary blocks and the
core's middle values (the band). The band is located with a histogram of blocks by rank bucket (tier). With a block
size of a few times the square root of the series length, that histogram is smaller than the series, and no task holds
more than about six blocks.
"""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwatch.functions.clock import epoch_micros
from meterwatch.functions.rolling import median_since
from meterwatch.operators.joins import cogroup
from meterwatch.operators.ordering import GroupSizes, block_index, unbounded_window
from meterwatch.operators.readings import (
    Readings,
    RollingStep,
    ordered_series,
    compute_rolling_columns,
)
from meterwatch.operators.runs import with_long_persistence_flag
from meterwatch.operators.series import Series
from meterwatch.operators.zscore import SCORE_COLUMNS, robust_z, score_block
from meterwatch.parameters import ZScoreParams
from meterwatch.storage.workspace import materialize

TILE_KEYS = ["opening_block", "closing_block"]


def score_by_time_window(
    readings: Readings, span: timedelta, params: ZScoreParams = ZScoreParams()
) -> DataFrame:
    """Add the score columns to each reading, using a window of itself and prior readings less than ``span`` older."""
    sizes = GroupSizes.of(readings.rows, readings.keys)

    def score_series(series: pa.Table) -> dict[str, np.ndarray]:
        ts = series["ts"].to_numpy()
        starts = ts.searchsorted(ts - np.timedelta64(span), "right")
        return score_block(
            series,
            partial(median_since, starts=starts, min_values=params.min_values),
            params,
        )

    scored = compute_rolling_columns(
        readings.with_rows(sizes.short_rows(readings.rows)),
        RollingStep(score_series, SCORE_COLUMNS),
    ).rows
    if sizes.long_groups:
        long_series = ordered_series(readings.with_rows(sizes.long_rows(readings.rows)))
        param_cols = {
            name: F.lit(getattr(params, name))
            for name in ("min_values", "z_thresh", "min_consecutive")
        }
        window_cols = dict(
            clock=epoch_micros(F.col("ts")),
            tick=F.col("gap_us"),
            span=F.lit(span // timedelta.resolution),
        )
        scored = scored.unionByName(
            score_in_tiles(
                long_series.with_columns(**param_cols, **window_cols)
            ).select(scored.columns)
        )
    return scored.drop("block")


def score_in_tiles(series: Series) -> DataFrame:
    """Add the score columns to long series, for windows of any length.

    Rows need an increasing ``clock`` and a ``tick``, its difference from the previous row. Each row's window covers
    the rows less than ``span`` earlier by ``clock``. ``span``, ``min_values``, ``z_thresh`` and ``min_consecutive``
    may differ by series.
    """
    block_rows = max(series.block_rows, 4 * math.isqrt(series.sizes.longest))
    df = series.rows.withColumn("block", block_index(F.col("seq"), block_rows))
    series = Series(materialize(df), replace(series.sizes, block_rows=block_rows))
    tiles = materialize(_build_tiles(series))
    residual = F.col("kw") - F.col("median")
    for name, value in (("median", F.col("kw")), ("mad", F.abs(residual))):
        series = _with_median(series, tiles, value, name).materialize()
    z = robust_z(residual, F.col("mad"))
    scored = series.with_columns(
        robust_z=z,
        is_point_anom=F.coalesce(F.abs(z) >= F.col("z_thresh"), F.lit(False)),
    )
    point_anomalies = with_long_persistence_flag(
        scored.where("is_point_anom"), F.col("min_consecutive")
    )
    return point_anomalies.rows.unionByName(
        scored.rows.where("not is_point_anom").withColumn("is_anom", F.lit(False))
    )


def _build_tiles(series: Series) -> DataFrame:
    """Pair each block with the blocks in which its windows start, giving fewer than two tiles per block on average."""
    keys = series.keys
    blocks = series.rows.groupBy(*series.block_keys, "span")
    block_bounds = blocks.agg(
        F.min("clock").alias("first"), F.max("clock").alias("last")
    )
    block_ends = block_bounds.select(*keys, F.col("last").alias("clock"))
    cutoff = F.explode(
        F.array(F.col("first") - F.col("span"), F.col("last") - F.col("span"))
    )
    cutoffs = block_bounds.select(
        *keys, F.col("block").alias("closing_block"), cutoff.alias("clock")
    )
    n_ended_blocks = F.count_if(F.col("closing_block").isNull()).over(
        Window.partitionBy(*keys).orderBy("clock")
    )
    return (
        cutoffs.unionByName(block_ends, allowMissingColumns=True)
        .withColumn("ended", n_ended_blocks)
        .where(F.col("closing_block").isNotNull())
        .groupBy(*keys, "closing_block")
        .agg(F.sequence(F.min("ended"), F.max("ended")).alias("openings"))
        .select(*keys, F.explode("openings").alias("opening_block"), "closing_block")
    )


def _with_median(
    series: Series, tiles: DataFrame, value: Column, output_col: str
) -> Series:
    """Add ``output_col``, the rolling median of ``value`` over each row's window, ignoring nulls."""
    tile_keys = [*series.keys, *TILE_KEYS]
    columns = series.rows.columns
    value_series = series.with_columns(value=value)
    boundary_blocks = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array(*TILE_KEYS)))
    )
    boundary_rows = value_series.rows.join(
        boundary_blocks.hint("merge"), series.block_keys
    )

    def compute_medians(boundary: pa.Table, band_bins: pa.Table) -> pa.Table:
        boundary = boundary.sort_by("seq")
        clock = boundary["clock"].to_numpy()
        values = boundary["value"].to_numpy()
        cutoffs = clock - boundary["span"][0].as_py()
        min_values = boundary["min_values"][0].as_py()
        in_closing_block = pc.equal(
            boundary["block"], boundary["closing_block"]
        ).to_numpy()
        n_opening_rows = pc.sum(
            pc.equal(boundary["block"], boundary["opening_block"])
        ).as_py()
        starts = clock.searchsorted(cutoffs, "right")
        in_tile = in_closing_block & (starts < n_opening_rows)
        if boundary["tick"][0].is_valid:
            in_tile &= cutoffs >= clock[0] - boundary["tick"][0].as_py()

        band = np.sort(pc.list_flatten(band_bins["values"]).to_numpy())
        if band_bins.num_rows:
            band = band[pc.max(band_bins["skip"]).as_py() :][
                : band_bins["band_rows"][0].as_py()
            ]
            min_values = max(
                min_values - (band_bins["core_rows"][0].as_py() - len(band)), 1
            )
        insert_idx = np.full(len(band), n_opening_rows)
        starts = np.minimum(starts, n_opening_rows - 1)
        medians = median_since(
            np.insert(values, insert_idx, band),
            np.insert(starts, insert_idx, starts[n_opening_rows - 1]),
            min_values,
        )
        medians = np.delete(medians, insert_idx + np.arange(len(band)))
        return (
            boundary.select(columns)
            .append_column(output_col, pa.array(medians, from_pandas=True))
            .filter(in_tile)
        )

    cogrouped = cogroup(
        boundary_rows,
        _build_bands(value_series, tiles),
        tile_keys,
        series.sizes.tasks(copies=4),
    )
    return series.with_rows(
        cogrouped.applyInArrow(
            compute_medians, StructType([*series.rows.schema]).add(output_col, "double")
        )
    )


def _build_bands(series: Series, tiles: DataFrame) -> DataFrame:
    """Return the arrays of core ``values`` that cover each tile's band.

    To extract the band, flatten and sort the values, drop the first ``skip`` and take the next ``band_rows``.
    """
    keys = list(series.keys)
    tiles_with_core = tiles.where(F.col("closing_block") - F.col("opening_block") > 1)
    values = (
        series.attach(tiles_with_core.select(keys).distinct(), "left_semi")
        .where(F.col("value").isNotNull())
        .keep("value")
    )
    ranked = series.sizes.number_long(values.rows, ("value", "seq"), "rank")
    bins = materialize(
        ranked.groupBy(
            *keys, "block", block_index(F.col("rank"), series.block_rows).alias("tier")
        ).agg(F.collect_list("value").alias("values"))
    )

    tier_window = Window.partitionBy(*keys, *TILE_KEYS).orderBy("tier")
    running_count = F.sum("rows").over(tier_window)
    core_rows = F.sum("rows").over(unbounded_window(tier_window))
    n_trimmed = F.greatest(F.floor(core_rows / 2) - series.block_rows - 1, F.lit(0))
    band_tiers = (
        _core_histograms(tiles_with_core, bins, series.sizes)
        .withColumn("core_rows", core_rows)
        .withColumns(
            {
                "skip": n_trimmed - (running_count - F.col("rows")),
                "band_rows": core_rows - 2 * n_trimmed,
            }
        )
        .where(
            (F.col("skip") < F.col("rows")) & (F.col("skip") + F.col("band_rows") > 0)
        )
    )
    core_blocks = F.explode(
        F.sequence(F.col("opening_block") + 1, F.col("closing_block") - 1)
    )
    band_bins = band_tiers.withColumn("block", core_blocks).hint("merge")
    return bins.join(band_bins, [*keys, "block", "tier"]).select(
        *keys, *TILE_KEYS, "skip", "band_rows", "core_rows", "values"
    )


def _core_histograms(tiles: DataFrame, bins: DataFrame, sizes: GroupSizes) -> DataFrame:
    """Count each tile's core ``rows`` per tier, as the difference of the tier's running counts at the core's ends."""
    keys = sizes.keys
    max_tiers = bins.groupBy(*keys).agg(F.max("tier").alias("last_tier"))
    endpoints = F.array(
        F.struct(F.col("opening_block").alias("block"), F.lit(-1).alias("sign")),
        F.struct((F.col("closing_block") - 1).alias("block"), F.lit(1).alias("sign")),
    )
    lookups = (
        tiles.join(max_tiers.hint("merge"), list(keys))
        .repartition(sizes.tasks(), *keys, *TILE_KEYS)
        .withColumn("tier", F.explode(F.sequence(F.lit(0), "last_tier")))
        .select(*keys, *TILE_KEYS, "tier", F.inline(endpoints))
    )
    counts = bins.select(*keys, "tier", "block", F.size("values").alias("rows"))
    running_count = F.sum("rows").over(
        Window.partitionBy(*keys, "tier").orderBy("block")
    )
    return (
        lookups.unionByName(counts, allowMissingColumns=True)
        .withColumn("signed", F.col("sign") * running_count)
        .groupBy(*keys, *TILE_KEYS, "tier")
        .agg(F.sum("signed").alias("rows"))
        .where(F.col("rows") > 0)
    )
