"""Series that fit in a single task. Their features are computed on the fly and never materialized or shuffled."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwatch.functions.clock import calendar_features
from meterwatch.operators.joins import cogroup
from meterwatch.operators.readings import Readings, RollingStep, ordered_series
from meterwatch.operators.series import Series
from meterwatch.parameters import FeatureParams


@dataclass(frozen=True)
class ShortSeries:
    """Ordered single-block ``series``, with an optional z-score step that excludes anomalies from training."""

    series: Series
    features: FeatureParams
    screen: RollingStep | None

    @classmethod
    def of(
        cls,
        readings: Readings,
        features: FeatureParams,
        screen: RollingStep | None = None,
    ) -> ShortSeries:
        series = ordered_series(readings)
        if series.is_split:
            raise ValueError(f"a series has more than {series.block_rows} readings")
        return cls(series, features, screen)

    def schema_with(self, extra_ddl: str) -> StructType:
        """Return the schema of the rows that ``apply`` passes to its function, plus the columns in ``extra_ddl``."""
        score_ddl = "robust_z double, z_anom boolean, " if self.screen else ""
        return StructType(
            [
                *self.series.rows.schema,
                *StructType.fromDDL(f"{score_ddl}is_train boolean, {extra_ddl}"),
            ]
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        other_df: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``func(rows, block)`` for each series that has feature rows.

        ``rows`` matches the output of ``training_rows`` minus the features, which ``feature_matrix`` builds from
        ``block``. If ``other_df`` is given, it is cogrouped by series and its rows are passed as a third argument.

        Each series is sent to Python as one row with an array of readings, which is far cheaper than a row per reading.
        """
        series = self.series
        warmup_rows = self.features.rows_before
        score_func = self.screen and self.screen.compute
        keys, columns = series.keys, series.rows.columns

        def process_series(group: pa.Table, *others: pa.Table) -> pa.Table:
            if not group.num_rows or len(group["block"][0]) <= warmup_rows:
                return pa.table({})
            block = pa.Table.from_struct_array(group["block"][0].values).sort_by("seq")
            for key in keys:
                block = block.append_column(
                    key, group[key].take(np.zeros(block.num_rows, int))
                )
            arrays = {name: block[name][warmup_rows:] for name in columns}
            arrays["gap_us"] = pa.chunked_array(
                [pa.nulls(1, pa.int64()), *arrays["gap_us"][1:].chunks]
            )
            z_anom = np.zeros(block.num_rows - warmup_rows, bool)
            with np.errstate(all="ignore"):
                if score_func:
                    scores = score_func(block)
                    arrays["robust_z"] = pa.array(
                        scores["robust_z"][warmup_rows:], from_pandas=True
                    )
                    arrays["z_anom"] = z_anom = scores["is_anom"][warmup_rows:]
                return func(pa.table({**arrays, "is_train": ~z_anom}), block, *others)

        calendar_df = series.rows.withColumns(calendar_features(F.col("ts")))
        collected_df = calendar_df.groupBy(*keys).agg(
            F.collect_list(F.struct(*calendar_df.drop(*keys).columns)).alias("block")
        )
        if other_df is None:
            return collected_df.groupBy(*keys).applyInArrow(
                lambda group: process_series(group), schema
            )
        cogrouped = cogroup(collected_df, other_df, keys, series.sizes.tasks())
        return cogrouped.applyInArrow(
            lambda group, other: process_series(group, other), schema
        )
