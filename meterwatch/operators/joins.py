"""Join and cogroup helpers that do not assume either side is small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from meterwatch.storage.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.meterwatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


def size_in_bytes(*columns: str) -> Column:
    """Estimate the per-row size of ``columns`` from their JSON encoding, regardless of data type."""
    return F.octet_length(F.to_json(F.struct(*columns)))


def can_broadcast(spark: SparkSession, table_bytes: int) -> bool:
    return table_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def with_join_hint(df: DataFrame, known_bytes: int | None = None) -> DataFrame:
    """Add a hint to the small side of a join: broadcast if ``df`` is within the threshold, otherwise sort-merge.

    Unless ``known_bytes`` gives an upper bound, ``df`` is materialized and measured. Catalyst's size estimate is not
    used because it is inaccurate after joins, explodes and Python UDFs. The sort-merge join can spill, and adaptive
    query execution splits its skewed partitions.
    """
    if known_bytes is None:
        df = materialize(df)
        known_bytes = df.agg(F.sum(size_in_bytes("*"))).first()[0] or 0
    return (
        F.broadcast(df)
        if can_broadcast(df.sparkSession, known_bytes)
        else df.hint("merge")
    )


def partitioned_merge_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join into exactly ``num_partitions`` partitions, for reuse by later operations on the same keys."""
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), list(keys), how
    )


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_partitions: int
) -> PandasCogroupedOps:
    """Cogroup both DataFrames by ``keys``. ``right`` is re-aliased to avoid ambiguity if it derives from ``left``."""
    left_groups, right_groups = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (left, right.toDF(*right.columns))
    )
    return left_groups.cogroup(right_groups)
