"""Tests that incremental jobs are idempotent: restarts and replayed loads must match an uninterrupted run."""

from pathlib import Path

import pandas as pd
import pytest

from meterwatch.parameters import ZScoreParams
from meterwatch.plans.detectors import ZScoreDetector
from meterwatch.plans.upkeep import (
    IncrementalScores,
    RevisedReadings,
    event_store,
    restate_events,
)
from meterwatch.session import create_local_dataframe
from tests.support import (
    assert_same_rows,
    at,
    inject_write_failure,
    make_feed_df,
    make_feed_rows,
    make_readings,
    make_sawtooth_load,
)

REVISION_SCHEMA = (
    "revision_id bigint, reading_id bigint, meter_id bigint, ts timestamp_ntz, kw double, withdrawn boolean, "
    "issued_at timestamp_ntz"
)
SURGE = dict.fromkeys(range(150, 154), 50)


def get_parquet_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder.path).glob("part-*/*/*.parquet")
    }


def test_incremental_scores_match_full_recompute_after_each_load(spark, folder):
    params = ZScoreParams(window_rows=20)
    rows = make_feed_rows(
        make_sawtooth_load(
            400,
            dict.fromkeys([*range(198, 203), *range(300, 307), *range(350, 353)], 50),
        )
    )
    late_normal_reading = (7, 1, at(350.5), 102.0, at(999))
    event_confirming_batch = rows[200:303] + rows[304:]
    late_arriving_batch = [rows[303], late_normal_reading, rows[390]]
    scores = IncrementalScores(folder, params)
    ingested_rows = []
    batches_with_event_counts = [
        (rows[:200], 0),
        (event_confirming_batch, 4),
        ([], 4),
        (late_arriving_batch, 2),
    ]
    for load_no, (batch, expected_event_count) in enumerate(batches_with_event_counts):
        ingested_rows += batch
        with inject_write_failure("events"), pytest.raises(InterruptedError):
            scores.load(f"load-{load_no}", make_feed_df(spark, batch))
        for _ in range(2):
            scores.load(f"load-{load_no}", make_feed_df(spark, batch))
        full_run = ZScoreDetector(params).detect(make_readings(spark, ingested_rows))
        assert_same_rows(
            scores.points.read(),
            full_run.points.rows.select(scores.points.read().columns),
        )
        assert_same_rows(scores.events.read(), full_run.event_table())
        assert scores.events.read().count() == expected_event_count
    assert scores.points.written_by("load-3").count() == 100


def test_small_load_does_not_read_old_points(spark, folder):
    daily_rows = make_feed_rows(
        make_sawtooth_load(200, {**SURGE, 197: 50, 198: 50, 199: 50}),
        times=[at(96 * day) for day in range(200)],
    )
    scores = IncrementalScores(folder, ZScoreParams(window_rows=20))
    scores.load("first", make_feed_df(spark, daily_rows[:199]))
    for path in scores.points.read(
        near=make_feed_df(spark, daily_rows[:100])
    ).inputFiles():
        # Corrupt the file on purpose so that the next load fails if it reads it.
        Path(path.removeprefix("file:")).write_bytes(b"unreadable")
    scores.load("second", make_feed_df(spark, daily_rows[199:]))
    full_run = ZScoreDetector(scores.params).detect(make_readings(spark, daily_rows))
    assert_same_rows(scores.events.read(), full_run.event_table())
    assert scores.events.read().count() == 2


def test_ignores_late_arriving_stale_revisions(spark, folder):
    store = RevisedReadings(folder)
    feed_df = make_feed_df(spark, make_feed_rows([1, 2]))
    newer_revisions = [
        (1, 1_000_000, 1, at(0), 1.0, True, at(20)),
        (2, 1_000_001, 1, at(1), 22.0, False, at(20)),
    ]
    older_revisions = [
        (3, 1_000_000, 1, at(0), 11.0, False, at(10)),
        (4, 1_000_001, 1, at(1), 2.0, True, at(10)),
    ]
    store.add_feed("feed", feed_df)
    store.add_revisions(
        "newer", create_local_dataframe(spark, newer_revisions, REVISION_SCHEMA)
    )
    store.add_revisions(
        "older", create_local_dataframe(spark, older_revisions, REVISION_SCHEMA)
    )
    store.add_feed("feed-again", feed_df)
    assert store.readings("revision_id").rows.collect() == [
        (1_000_001, 1, at(1), 22.0, 2)
    ]


def test_restate_events_rewrites_only_revised_meters(spark, folder):
    store = RevisedReadings(folder / "readings")
    events = event_store(folder / "events")
    store.add_feed(
        "feed",
        make_feed_df(
            spark,
            make_feed_rows(make_sawtooth_load(200, SURGE), 1)
            + make_feed_rows(make_sawtooth_load(200, SURGE), 2),
        ),
    )
    restate_events(events, store, "feed")
    meter_reassignment = (1, 1_000_153, 3, at(153), 153.0, False, at(300))
    store.add_revisions(
        "revisions",
        create_local_dataframe(spark, [meter_reassignment], REVISION_SCHEMA),
    )
    restate_events(events, store, "revisions")
    assert sorted(events.read().select("meter_id", "points").collect()) == [
        (1, 3),
        (2, 4),
    ]
    assert [row.meter_id for row in events.written_by("revisions").collect()] == [1]
