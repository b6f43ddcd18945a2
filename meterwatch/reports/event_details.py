"""Detail reports for z-score events: energy impact, surrounding readings and clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.clock import MICROS_PER_MINUTE
from meterwatch.operators.clustering import cluster_rows
from meterwatch.operators.events import label_events, summarise_events
from meterwatch.operators.ordering import block_index
from meterwatch.operators.series import Series


def energy_impact(points: Series) -> DataFrame:
    """Compute each event's energy above and below the rolling median, using one cadence per anomalous reading."""
    residual = F.col("kw") - F.col("median")
    cadence_hours = F.max("cadence_us") / (60 * MICROS_PER_MINUTE)
    direction = (
        F.when(F.min(residual) > 0, "surge")
        .when(F.max(residual) < 0, "drop")
        .otherwise("mixed")
    )
    event_groups = label_events(points).rows.groupBy(*points.keys, "event_id")
    return event_groups.agg(
        F.min("ts").alias("start_time"),
        direction.alias("direction"),
        (F.sum(F.greatest(residual, F.lit(0.0))) * cadence_hours).alias("excess_kwh"),
        (F.sum(F.greatest(-residual, F.lit(0.0))) * cadence_hours).alias(
            "shortfall_kwh"
        ),
    )


def readings_around_events(points: Series, rows: int) -> DataFrame:
    """Return each event's readings plus ``rows`` readings on either side, with ``offset_rows`` and ``phase``.

    Event ranges are exploded into sequence numbers, first by block and then by row. This turns a range join into an
    equi-join whose cost scales with the output size, regardless of event length or spacing.
    """
    points = points.materialize()
    keys = points.keys
    seq = F.col("seq")
    block_size = points.block_rows
    event_groups = label_events(points).rows.groupBy(*keys, "event_id")
    bounds = event_groups.agg(F.min(seq).alias("first"), F.max(seq).alias("last"))
    low = F.greatest(F.col("first") - rows, F.lit(1))
    high = F.col("last") + rows
    blocks = bounds.withColumn(
        "block",
        F.explode(
            F.sequence(block_index(low, block_size), block_index(high, block_size))
        ),
    )
    block_start = F.col("block") * block_size
    positions = F.explode(
        F.sequence(
            F.greatest(low, block_start + 1), F.least(high, block_start + block_size)
        )
    )
    context_keys = (
        blocks.repartition(*points.block_keys)
        .withColumn("seq", positions)
        .drop("block")
    )
    phase = (
        F.when(seq < F.col("first"), "before")
        .when(seq > F.col("last"), "after")
        .otherwise("during")
    )
    context = points.rows.join(context_keys.hint("merge"), [*keys, "seq"])
    return context.withColumns({"offset_rows": seq - F.col("first"), "phase": phase})


def event_kinds(points: Series, clusters: int, seed: int) -> DataFrame:
    """Cluster events by duration, severity and share of high readings, returning each event's features and cluster."""
    high_share = F.avg((F.col("robust_z") > 0).cast("int")).alias("high_share")
    features: dict[str, Column] = {
        "log_duration": F.log1p("duration_minutes"),
        "log_severity": F.log("max_abs_z"),
        "high_share": F.col("high_share"),
    }
    event_keys = [*points.keys, "event_id"]
    events = (
        summarise_events(label_events(points), high_share)
        .withColumns(features)
        .select(*event_keys, *features)
    )
    return cluster_rows(events, event_keys, list(features), clusters, seed)
