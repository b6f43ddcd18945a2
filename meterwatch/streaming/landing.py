"""Streaming jobs that require deduplicated readings but do not depend on their order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.cells import is_finite
from meterwatch.functions.clock import quarter_hour
from meterwatch.sources.feed import (
    FEED_COLUMNS,
    ON_TIME,
    classify_route,
    filter_valid_readings,
)
from meterwatch.storage.keyed_table import KeyedTable
from meterwatch.storage.workspace import materialize
from meterwatch.streaming.job import StreamJob, load_name


@dataclass(frozen=True)
class Ingest(StreamJob):
    """Appends on-time readings to ``clean`` and late or blank readings to ``quarantine``, tagged with their route."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*FEED_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        finite_kw = F.when(is_finite(F.col("kw")), F.col("kw"))
        is_on_time = F.col("route") == ON_TIME
        routed = self.first_deliveries(batch, batch_id).withColumns(
            {"route": classify_route(), "kw": finite_kw}
        )
        self.append(
            batch_id,
            clean=routed.where(is_on_time),
            quarantine=routed.where(~is_on_time),
        )


@dataclass(frozen=True)
class QuarterHourPeaks(StreamJob):
    """Maintains each meter's peak and mean per 15-minute slot. Late readings update their slot with no cutoff."""

    @property
    def slots(self) -> KeyedTable:
        schema = "meter_id bigint, slot_start timestamp_ntz, readings bigint, peak_kw double, total_kw double"
        return KeyedTable(
            self.folder / "slots",
            schema,
            ("meter_id", "slot_start"),
            dated_by="slot_start",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_readings(stream, "received_at").rows

    def process(self, batch: DataFrame, batch_id: int) -> None:
        join_keys, kw = list(self.slots.key), F.col("kw")
        agg_inputs = {
            "slot_start": quarter_hour(F.col("ts")),
            "readings": F.lit(1),
            "peak_kw": kw,
            "total_kw": kw,
        }
        batch_slots = materialize(
            self._add_up(self.first_deliveries(batch, batch_id).withColumns(agg_inputs))
        )
        existing_slots = self.slots.read(near=batch_slots).join(
            batch_slots.select(join_keys), join_keys, "left_semi"
        )
        self.slots.merge(
            load_name(batch_id), self._add_up(batch_slots.unionByName(existing_slots))
        )

    def _add_up(self, partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy(*self.slots.key).agg(
            F.sum("readings").alias("readings"),
            F.max("peak_kw").alias("peak_kw"),
            F.sum("total_kw").alias("total_kw"),
        )

    def peaks(self) -> DataFrame:
        return (
            self.slots.read()
            .withColumn("mean_kw", F.col("total_kw") / F.col("readings"))
            .drop("total_kw")
        )
