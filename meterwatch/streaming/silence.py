"""Detect meters that stop reporting. Time is measured by the feed's ``received_at``, never by the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.clock import timestamp_ntz_lit
from meterwatch.operators.joins import with_join_hint
from meterwatch.operators.ordering import unbounded_window
from meterwatch.storage.keyed_table import KeyedTable
from meterwatch.storage.workspace import materialize
from meterwatch.streaming.job import StreamJob, load_name

PAUSE_COLUMNS = "meter_id bigint, last_heard timestamp_ntz, resumed_at timestamp_ntz, is_silent boolean"


@dataclass(frozen=True)
class SilentMeters(StreamJob):
    """Publishes a reporting gap once it exceeds the ``patience`` timeout, and sets its ``resumed_at`` when it ends.

    The job stores each meter's long gaps, including the unbounded ones before its first row and after its last. These
    are intersected with the gaps in each batch, so out-of-order rows can shorten or retract a published gap.
    """

    patience: timedelta = timedelta(hours=2)

    @property
    def pauses(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "pauses", PAUSE_COLUMNS, ("meter_id", "last_heard")
        )

    def silences(self) -> DataFrame:
        """Return the reporting gaps published so far. ``resumed_at`` is null for ongoing gaps."""
        published_gaps = self.pauses.read().where("is_silent").drop("is_silent")
        return published_gaps.withColumn(
            "resumed_at", F.nullif("resumed_at", timestamp_ntz_lit(datetime.max))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        start = F.col("last_heard")
        end = F.col("resumed_at")
        timeout = F.lit(self.patience)
        min_ts = timestamp_ntz_lit(datetime.min)
        max_ts = timestamp_ntz_lit(datetime.max)
        batch_gaps = materialize(self._pauses_in(batch))
        first_arrivals = with_join_hint(
            batch_gaps.where(start == min_ts).select(
                "meter_id", end.alias("first_sign")
            )
        )
        stored_gaps = self.pauses.read().join(first_arrivals, "meter_id", "left")
        affected = materialize(
            stored_gaps.where((end == max_ts) | (end > F.col("first_sign"))).drop(
                "first_sign"
            )
        )

        combined = affected.unionByName(batch_gaps, allowMissingColumns=True)
        feed_time = timestamp_ntz_lit(
            combined.agg(F.max(start)).first()[0] or datetime.min
        )
        window = Window.partitionBy("meter_id").orderBy(start, end)
        is_stored = F.col("is_silent").isNotNull()
        has_one_source = F.min(is_stored).over(unbounded_window(window)) == F.max(
            is_stored
        ).over(unbounded_window(window))
        max_prev_end = F.coalesce(
            F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)), min_ts
        )
        overlaps = combined.withColumn(
            "resumed_at",
            F.when(has_one_source, end).otherwise(F.least(end, max_prev_end)),
        )
        is_silent = (start > min_ts) & (F.least(end, feed_time) > start + timeout)
        updated = materialize(
            overlaps.where(end > start + timeout).withColumn("is_silent", is_silent)
        )
        self.pauses.merge(
            load_name(batch_id), updated.subtract(affected), affected.subtract(updated)
        )

    def _pauses_in(self, batch: DataFrame) -> DataFrame:
        """Return each meter's gaps longer than the timeout, considering only this batch."""
        # A window the size of the timeout cannot contain a longer gap, so only its first and last arrivals are needed.
        time_window = F.window(
            "received_at", f"{self.patience // timedelta(microseconds=1)} microseconds"
        )
        arrivals = batch.groupBy("meter_id", time_window).agg(
            F.min("received_at").alias("first_heard"),
            F.max("received_at").alias("last_heard"),
        )
        sentinels = (
            arrivals.select("meter_id")
            .distinct()
            .withColumn("last_heard", timestamp_ntz_lit(datetime.min))
        )
        next_arrival = F.lead("first_heard").over(
            Window.partitionBy("meter_id").orderBy("first_heard")
        )
        resumed_at = F.coalesce(next_arrival, timestamp_ntz_lit(datetime.max)).alias(
            "resumed_at"
        )
        gaps = arrivals.unionByName(sentinels, allowMissingColumns=True).select(
            "meter_id", "last_heard", resumed_at
        )
        return gaps.where(
            F.col("resumed_at") > F.col("last_heard") + F.lit(self.patience)
        )
