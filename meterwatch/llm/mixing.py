"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within each source, a prefix sum of expected copy counts, shifted by a single random offset, assigns each document an
interval. The document is emitted once per integer in that interval. Documents are ordered by size, so the word count
sampled from a source differs from its target by at most about one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterwatch.llm.rows import unwrap_row, wrap_row
from meterwatch.operators.joins import with_join_hint
from meterwatch.storage.workspace import materialize

SIZE_BUCKETS_PER_DOUBLING = 8
UNPLANNED_SLICES = 1024
# Decimal sums are order-independent, so reruns and task retries produce identical copy counts.
EXACT_DECIMAL_TYPE = "decimal(26, 12)"


def source_sizes(docs: DataFrame) -> DataFrame:
    """Return ``n_docs`` and ``source_size`` (total ``size``, nulls as 0) per ``source``, including the null source."""
    return materialize(
        docs.groupBy("source").agg(
            F.count("*").alias("n_docs"),
            F.sum(_non_negative_size()).alias("source_size"),
        )
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code-point order, nulls last."""
    order = F.col("source").asc_nulls_last()
    partitioned_sources = materialize(
        sources.repartitionByRange(order).withColumn("range", F.spark_partition_id())
    )
    partition_sizes = dict(partitioned_sources.groupBy("range").count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    rank = (
        F.lit(offsets)[F.col("range")]
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    return partitioned_sources.withColumn(
        "weight", F.lit(list(map(float, weights)))[rank % len(weights)]
    ).drop("range")


def with_targets(
    sources: DataFrame, fraction: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Add a ``target`` column that allocates ``fraction`` of the total size across sources by ``weight``.

    Each target is capped at ``max_epochs`` times its source's size. The excess is redistributed by weight until no
    target exceeds its cap. A null weight counts as 0.
    """
    sources = materialize(sources)
    weight = F.coalesce("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        aggregates = [
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ]
        total_size, capped_size, uncapped_weight = (
            value or 0 for value in sources.agg(*aggregates).first()
        )
        next_scale = (
            (total_size * fraction - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def with_copy_counts(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add to each row of ``docs`` its source's ``source_size`` and ``target``, and the number of ``copies`` to emit.

    ``copies`` is ``target / source_size`` rounded down or up. ``docs`` must have ``doc_id``, ``source`` and ``size``
    columns, all nullable. Duplicate rows are sampled individually. Sources with no target or no words get zero copies.
    Output columns overwrite input columns with the same names. The prefix sum is computed at three levels (size
    buckets, slices within a bucket, rows within a slice), so no window partition holds much more than the square root
    of a source's row count.
    """
    source_key = F.struct(F.col("source").alias("name"))
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        EXACT_DECIMAL_TYPE
    )
    source_rates = targets.select(
        source_key.alias("key"),
        "source_size",
        "target",
        "n_docs",
        sampling_rate.alias("expected"),
    )
    rows = wrap_row(
        docs,
        key=source_key,
        size=_non_negative_size(),
        lot=F.xxhash64("doc_id", F.lit(seed)),
    )
    rows = rows.join(with_join_hint(source_rates), "key", "left").withColumns(
        {
            "size_class": F.floor(
                F.log2(F.col("size") + 1) * SIZE_BUCKETS_PER_DOUBLING
            ),
            "slice": F.pmod(
                "lot", F.coalesce(F.ceil(F.sqrt("n_docs") / 4), F.lit(UNPLANNED_SLICES))
            ),
        }
    )
    slice_keys = ["key", "size_class", "slice"]
    source_window = Window.partitionBy("key").orderBy("size_class")
    bucket_window = Window.partitionBy("key", "size_class").orderBy("slice")
    random_offset = (F.pmod(F.xxhash64("key", F.lit(seed)), 10**12) / 10**12).cast(
        EXACT_DECIMAL_TYPE
    )
    slice_totals = materialize(
        rows.groupBy(*slice_keys).agg(
            F.sum("expected").cast(EXACT_DECIMAL_TYPE).alias("expected")
        )
    )
    size_buckets = slice_totals.groupBy(*slice_keys[:2]).agg(
        F.sum("expected").cast(EXACT_DECIMAL_TYPE).alias("expected")
    )
    size_buckets = size_buckets.select(
        *slice_keys[:2],
        (_preceding_expected_copies(source_window) + random_offset).alias(
            "class_start"
        ),
    )
    slices = slice_totals.withColumn(
        "slice_start", _preceding_expected_copies(bucket_window)
    ).join(size_buckets, slice_keys[:2])
    slice_offsets = slices.select(
        *slice_keys, (F.col("class_start") + F.col("slice_start")).alias("start")
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(
        "size", "lot", F.xxhash64(F.to_json("row"))
    )
    interval_start = F.col("start") + _preceding_expected_copies(slice_window)
    n_copies = (
        F.floor(interval_start + F.col("expected")) - F.floor(interval_start)
    ).cast("long")
    rows_with_counts = rows.join(with_join_hint(slice_offsets), slice_keys).withColumn(
        "copies", F.coalesce(n_copies, F.lit(0))
    )
    return unwrap_row(rows_with_counts, "source_size", "target", "copies")


def explode_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    sampled_docs = docs.where("copies > 0")
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")


def _preceding_expected_copies(window: WindowSpec) -> Column:
    """Return the exclusive prefix sum of expected copies over ``window``."""
    return (
        F.sum("expected").over(window.rowsBetween(Window.unboundedPreceding, 0))
        - F.col("expected")
    ).cast(EXACT_DECIMAL_TYPE)


def _non_negative_size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))
