"""Feature vectors packed for iterative processing. Each shard is one row with a serialized matrix of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwatch.operators.ordering import block_index
from meterwatch.operators.scoring import as_matrix
from meterwatch.storage.workspace import materialize

# Upper bounds on the shards per task and on the partial results combined at each node of a tree aggregation.
SHARDS_PER_TASK = 8
SUM_FAN_IN = 64


def pack_shards(
    vectors_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_features: int,
    num_shards: int,
) -> DataFrame:
    """Pack ``features`` into one ``matrix`` row per ``keys`` and ``shard``, about ``num_shards`` rows in total.

    Rows are sorted by ``order`` first, so shard contents do not depend on the input partitioning.
    """
    group_cols = [*keys, "shard"]
    sort_keys = [(name, "ascending") for name in order]

    def pack(table: pa.Table) -> pa.Table:
        matrix = as_matrix(table.sort_by(sort_keys)["features"], num_features)
        return table.select(group_cols)[:1].append_column(
            "matrix", pa.array([matrix.tobytes()])
        )

    parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_shards, parallelism), -(-num_shards // SHARDS_PER_TASK), 1
    )
    schema = StructType([*vectors_df.select(group_cols).schema]).add("matrix", "binary")
    partition_id = (
        F.pmod(F.col("shard") + F.hash(F.lit(0), *keys), num_partitions)
        .cast("int")
        .alias("task")
    )
    partitioned_df = vectors_df.select(
        partition_id, *group_cols, *order, "features"
    ).repartitionById(num_partitions, "task")
    return materialize(
        partitioned_df.groupBy("task", *group_cols).applyInArrow(pack, schema)
    )


def unpack_shard(
    matrix: pa.BinaryScalar, num_features: int, dtype: type = np.float64
) -> np.ndarray:
    """Deserialize a shard's feature matrix. ``dtype`` must match the type of the packed features."""
    return np.frombuffer(matrix.as_buffer(), dtype).reshape(-1, num_features)


def sum_vectors(
    partials_df: DataFrame, keys: Sequence[str], num_shards: int
) -> DataFrame:
    """Sum ``vector`` element-wise per key. Every ``shard`` index must be less than ``num_shards``.

    Uses a fixed-shape tree aggregation, which bounds the work per task and makes floating-point results deterministic.
    """

    def add_vectors(acc: Column, vector: Column) -> Column:
        return F.zip_with(acc, vector, lambda left, right: left + right)

    while True:
        grouped = partials_df.groupBy(
            *keys, block_index(F.col("shard") + 1, SUM_FAN_IN).alias("parent")
        )
        collected_df = grouped.agg(
            F.sort_array(F.collect_list(F.struct("shard", "vector")))["vector"].alias(
                "vectors"
            )
        )
        total = F.aggregate(
            F.slice("vectors", 2, F.size("vectors")), F.col("vectors")[0], add_vectors
        )
        partials_df = collected_df.select(
            *keys, F.col("parent").alias("shard"), total.alias("vector")
        )
        num_shards = -(-num_shards // SUM_FAN_IN)
        if num_shards <= 1:
            return partials_df.drop("shard")
