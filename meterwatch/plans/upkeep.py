"""Incrementally maintained tables. Loads are idempotent and safe to retry after an interruption."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.operators.cadence import with_cadence
from meterwatch.operators.events import (
    EVENT_COLUMNS_DDL,
    assign_event_ids,
    summarise_events,
)
from meterwatch.operators.joins import with_join_hint
from meterwatch.operators.ordering import GroupSizes
from meterwatch.operators.readings import Readings
from meterwatch.operators.series import Series
from meterwatch.operators.zscore import SCORE_COLUMNS, score_readings
from meterwatch.parameters import ZScoreParams
from meterwatch.plans.detectors import ZScoreDetector
from meterwatch.sources.feed import READING_KEY_COLUMNS, filter_valid_readings
from meterwatch.storage.folders import Folder
from meterwatch.storage.keyed_table import KeyedTable, latest_per_key
from meterwatch.storage.workspace import materialize

READING_COLUMNS = "reading_id bigint, meter_id bigint, ts timestamp_ntz, kw double"
HISTORY_COLUMNS = "meter_id bigint, ts timestamp_ntz, kw double, file_id bigint, row_no bigint, uploaded_at timestamp_ntz"
METER_TIME_PARTITIONING = {"bucket_by": "meter_id", "dated_by": "ts"}
NO_GAP = -1

# Target number of points per write task, large enough to avoid small files in each table partition.
POINTS_PER_WRITER = 1_000_000


def event_store(folder: Folder) -> KeyedTable:
    return KeyedTable(
        folder,
        f"meter_id bigint, event_id bigint, {EVENT_COLUMNS_DDL}",
        ("meter_id", "event_id"),
    )


@dataclass(frozen=True)
class ExportHistory:
    """Per-meter history merged from overlapping exports, keeping the latest upload for each meter and timestamp."""

    folder: Folder

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.folder,
            HISTORY_COLUMNS,
            ("file_id", "row_no"),
            period_days=91,
            **METER_TIME_PARTITIONING,
        )

    def merge(self, load_id: str, rows: DataFrame) -> None:
        """Merge readings from a batch of export files, which may be older or newer than those already stored."""
        key_columns = ["meter_id", "ts"]
        version_columns = ["uploaded_at", "file_id"]
        existing = self.table.read(near=rows).join(
            rows.select(key_columns).distinct().hint("merge"), key_columns, "left_semi"
        )
        incoming = rows.select(*existing.columns, F.lit(True).alias("is_new"))
        candidates = materialize(
            incoming.unionByName(existing.withColumn("is_new", F.lit(False)))
        )
        latest = latest_per_key(
            candidates.select(*key_columns, *version_columns),
            key_columns,
            version_columns,
        ).withColumn("wins", F.lit(True))
        resolved = materialize(
            candidates.join(
                latest.hint("merge"), [*key_columns, *version_columns], "left"
            )
        )
        self.table.merge(
            load_id,
            resolved.where("is_new and wins"),
            deletes=resolved.where("not is_new and wins is null"),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("uploaded_at")


@dataclass(frozen=True)
class RevisedReadings:
    """Feed readings with corrections, backfills and withdrawals applied.

    Withdrawn and blank readings are kept as tombstones, so a late-arriving older revision cannot restore them.
    """

    folder: Folder

    @property
    def table(self) -> KeyedTable:
        schema = f"{READING_COLUMNS}, revision_id bigint, issued_at timestamp_ntz, withdrawn boolean"
        return KeyedTable(self.folder, schema, ("reading_id",))

    def add_feed(self, load_id: str, feed: DataFrame) -> None:
        """Insert readings whose ``reading_id`` is not already in the table."""
        existing_ids = self.table.read(near=feed).select("reading_id").hint("merge")
        new_readings = (
            feed.select(*READING_KEY_COLUMNS, "kw")
            .distinct()
            .join(existing_ids, "reading_id", "left_anti")
        )
        self.table.merge(load_id, new_readings.withColumn("withdrawn", F.lit(False)))

    def add_revisions(self, load_id: str, revisions: DataFrame) -> None:
        """Upsert each reading's latest revision, unless a newer one has already been applied."""
        version_columns = ("issued_at", "revision_id")
        revised = self.table.read(near=revisions).where(
            F.col("revision_id").isNotNull()
        )
        applied = revised.select(
            "reading_id", F.struct(*version_columns).alias("applied")
        ).hint("merge")
        latest = latest_per_key(revisions, ["reading_id"], version_columns).join(
            applied, "reading_id", "left"
        )
        self.table.merge(
            load_id,
            latest.where(
                F.col("applied").isNull()
                | (F.struct(*version_columns) > F.col("applied"))
            ),
        )

    def readings(self, *extra_columns: str) -> Readings:
        """Return the current valid readings, excluding withdrawn ones."""
        return filter_valid_readings(
            self.table.read().where(~F.col("withdrawn")), *extra_columns
        )

    def meters_touched(self, load_id: str) -> DataFrame:
        """Return the meters affected by a load, including both the old and new meter of a reassigned reading."""
        load_ids = self.table.loads()
        written = self.table.written_by(load_id).select("reading_id", "meter_id")
        if load_id != load_ids[0]:
            previous_snapshot = self.table.read(
                load_ids[load_ids.index(load_id) - 1]
            ).select(written.columns)
            written = written.union(
                previous_snapshot.join(
                    with_join_hint(written.select("reading_id")),
                    "reading_id",
                    "left_semi",
                )
            )
        return materialize(written.select("meter_id").distinct())


def restate_events(
    events: KeyedTable,
    store: RevisedReadings,
    load_id: str,
    detector: ZScoreDetector = ZScoreDetector(),
) -> None:
    """Recompute stored events for only the meters affected by the given load of ``store``."""
    if load_id in events.loads():
        return
    affected_meters = store.meters_touched(load_id)
    readings = store.readings()
    affected_rows = materialize(
        readings.rows.join(with_join_hint(affected_meters), "meter_id", "left_semi")
    )
    events.replace(
        load_id,
        affected_meters,
        detector.detect(readings.with_rows(affected_rows)).event_table(),
    )


def diff_events(old_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return events that were added, removed or changed in extent. Joins on meter and start time, as IDs are unstable."""
    join_keys = ["meter_id", "start_time"]
    before, after = (
        events.select(*join_keys, F.struct("end_time", "points").alias(side))
        for side, events in (("old", old_events), ("new", new_events))
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    extent_columns = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in ("end_time", "points")
        for side in ("old", "new")
    )
    changes = before.join(after, join_keys, "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changes.select(*join_keys, change_type.alias("change"), *extent_columns)


@dataclass(frozen=True)
class IncrementalScores:
    """Incrementally maintained points and events that match a full recompute after every load."""

    folder: Folder
    params: ZScoreParams = ZScoreParams()

    @property
    def points(self) -> KeyedTable:
        score_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in SCORE_COLUMNS.items()
        )
        schema = f"{READING_COLUMNS}, seq bigint, gap_us bigint, {score_ddl}"
        return KeyedTable(
            self.folder / "points", schema, ("reading_id",), **METER_TIME_PARTITIONING
        )

    @property
    def digests(self) -> KeyedTable:
        """Event inputs per meter and period: each anomalous point, plus counts of normal points by gap with ``seq`` 0."""
        key_columns = ("meter_id", "period", "gap_us", "seq")
        bigint_ddl = ", ".join(f"{name} bigint" for name in (*key_columns, "count"))
        schema = f"{bigint_ddl}, ts timestamp_ntz, kw double, robust_z double"
        return KeyedTable(self.folder / "digests", schema, key_columns)

    @property
    def events(self) -> KeyedTable:
        return event_store(self.folder / "events")

    def load(self, load_id: str, feed: DataFrame) -> None:
        """Ingest new feed rows, with no limit on lateness. A load is complete once its events are written."""
        self.folder.claim(repr(self.params))
        if load_id in self.events.loads():
            return
        readings = filter_valid_readings(feed)
        affected_meters = materialize(
            readings.rows.groupBy("meter_id").agg(F.min("ts").alias("since"))
        )
        if load_id not in self.points.loads():
            self._store(load_id, self._rescored(readings, affected_meters))
        if load_id not in self.digests.loads():
            self._digest(load_id)
        meter_ids = affected_meters.select("meter_id")
        digests = materialize(
            self.digests.read(near=meter_ids).join(meter_ids, "meter_id", "left_semi")
        )
        sizes = GroupSizes.of(digests, ["meter_id"])
        gap_counts = Series(digests.where(F.col("gap_us") != NO_GAP), sizes)
        anomalies = with_cadence(
            Series.in_order(digests.where("seq > 0"), sizes, ["seq"]), gap_counts
        )
        self.events.replace(
            load_id, meter_ids, summarise_events(assign_event_ids(anomalies))
        )

    def _store(self, load_id: str, scored: Series) -> None:
        """Write points directly from the scoring tasks. Scores compress poorly, so shuffling them is expensive."""
        parallelism = self.folder.spark.sparkContext.defaultParallelism
        tasks_per_core = (
            scored.sizes.total_rows // (parallelism * POINTS_PER_WRITER) + 1
        )
        self.points.merge(load_id, scored.rows, tasks=parallelism * tasks_per_core)

    def _digest(self, load_id: str) -> None:
        """Rebuild the digests for each meter and period in which the load wrote points."""
        period = self.points.period("ts")
        is_anom = F.col("is_anom")
        changed_periods = materialize(
            self.points.written_by(load_id)
            .select("meter_id", period.alias("period"))
            .distinct()
        )
        digest_columns = [
            "reading_id",
            "meter_id",
            period.alias("period"),
            F.coalesce("gap_us", F.lit(NO_GAP)).alias("gap_us"),
            F.when(is_anom, F.col("seq")).otherwise(0).alias("seq"),
            *(
                F.when(is_anom, F.col(name)).alias(name)
                for name in ("ts", "kw", "robust_z")
            ),
        ]
        points = self.points.read(near=changed_periods, columns=digest_columns).drop(
            "reading_id"
        )
        grouped = points.join(
            with_join_hint(changed_periods), changed_periods.columns, "left_semi"
        ).groupBy(points.columns)
        self.digests.replace(load_id, changed_periods, grouped.count())

    def _periods_to_rescore(self, affected_meters: DataFrame) -> DataFrame:
        """Return each meter's periods from its earliest new reading onward, plus enough earlier ones for the lookback."""
        grouped = (
            self.digests.read(near=affected_meters)
            .join(affected_meters, "meter_id")
            .groupBy("meter_id", "since", "period")
        )
        rows_before = F.when(
            F.col("period") < self.points.period("since"), F.col("rows")
        ).otherwise(0)
        later_periods_window = (
            Window.partitionBy("meter_id")
            .orderBy(F.desc("period"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        periods = grouped.agg(F.sum("count").alias("rows")).withColumn(
            "found", F.sum(rows_before).over(later_periods_window)
        )
        return periods.where(
            F.zeroifnull("found") <= self.params.rows_before + self.params.rows_after
        )

    def _rescored(self, readings: Readings, affected_meters: DataFrame) -> Series:
        """Return the points that new readings add or may change, rescoring only the history they depend on."""
        if not self.points.loads():
            return score_readings(readings, self.params)
        recent = self.points.read(
            near=self._periods_to_rescore(affected_meters),
            columns=(*READING_KEY_COLUMNS, "kw", "seq"),
        )
        stored = materialize(recent.join(with_join_hint(affected_meters), "meter_id"))
        last_stable_seq = F.max("seq") - self.params.rows_after
        cutoffs = with_join_hint(
            stored.where(F.col("ts") < F.col("since"))
            .groupBy("meter_id")
            .agg(
                last_stable_seq.alias("settled"),
                F.greatest(last_stable_seq - self.params.rows_before, F.lit(0)).alias(
                    "skipped"
                ),
            )
        )
        history = stored.join(cutoffs, "meter_id", "left").where(
            F.col("seq") > F.zeroifnull("skipped")
        )
        rows_to_score = materialize(
            history.select(readings.rows.columns).union(readings.rows)
        )
        scored = score_readings(readings.with_rows(rows_to_score), self.params)
        renumbered = scored.rows.join(cutoffs, "meter_id", "left").withColumn(
            "seq", F.col("seq") + F.zeroifnull("skipped")
        )
        return scored.with_rows(
            renumbered.where(F.col("seq") > F.zeroifnull("settled"))
        )
