"""Tests for grouping flagged readings into events and clustering those events."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwatch.operators.clustering import cluster_rows
from meterwatch.operators.events import group_events
from meterwatch.operators.readings import ordered_series
from meterwatch.plans.detectors import ZScoreDetector
from meterwatch.queries.common_sql import POINTS, label_events
from meterwatch.queries.reports import cluster_events
from meterwatch.queries.zscore_sql import ZSCORE_EVENTS
from meterwatch.session import create_local_dataframe
from meterwatch.sources.tables import as_readings
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    make_feed_df,
    make_feed_rows,
    make_readings,
    make_sawtooth_load,
)


def detect_positive_events(spark, values, times=None, **settings):
    """Group readings above 0 into events and collect them in event ID order."""
    points = ordered_series(make_readings(spark, make_feed_rows(values, times=times)))
    return (
        group_events(points, F.col("kw") > 0, **settings).orderBy("event_id").collect()
    )


def test_events_merge_at_max_gap_and_split_one_microsecond_above(spark):
    times = [at(0), at(1.5), at(3) + timedelta(microseconds=1)]
    events = detect_positive_events(spark, [1, 3, 5], times, freq_minutes=15)
    assert events == [
        (1, 0, at(0), at(1.5), 2, 3.0, 1.0, 2.0, None, 37.5),
        (1, 1, times[2], times[2], 1, 5.0, 5.0, 5.0, None, 15.0),
    ]


def test_fractional_max_gap_is_applied_exactly(spark):
    assert (
        len(
            detect_positive_events(
                spark,
                [1, 1],
                [at(0), at(0) + timedelta(seconds=246)],
                max_gap_minutes=4.1,
            )
        )
        == 1
    )


def test_unflagged_readings_within_event_only_affect_duration(spark):
    (event,) = detect_positive_events(spark, [4, -9, 2], max_gap_minutes=30)
    assert (event.points, event.min_value, event.duration_minutes) == (2, 2.0, 45.0)


def test_event_can_span_multiple_blocks(spark, any_blocks):
    events = detect_positive_events(spark, [1] * 200 + [0] * 150 + [1, 0, 1, 1])
    assert [(event.event_id, event.points) for event in events] == [
        (0, 200),
        (1, 1),
        (2, 2),
    ]


def test_table_without_key_columns_is_single_series(spark, any_blocks):
    feed_df = make_feed_df(
        spark,
        make_feed_rows(make_sawtooth_load(200, dict.fromkeys(range(150, 154), 50))),
    )
    (event,) = (
        ZScoreDetector()
        .detect(as_readings(feed_df, {}, "ts", "kw"))
        .event_table()
        .collect()
    )
    assert (event.series_id, event.start_time, event.points) == (0, at(150), 4)


def test_returns_no_events_without_flagged_readings(spark):
    assert detect_positive_events(spark, [0, 0]) == []


def test_clusters_are_compact_and_events_are_assigned_to_nearest_centroid(
    spark, medium_tables
):
    events = cluster_events(spark, medium_tables)
    expected_features = connect_duckdb(medium_tables).sql(
        f"""
        SELECT meter_id, event_id, ln(1 + duration_minutes) AS log_duration, ln(max_abs_z) AS log_severity,
               avg((robust_z > 0)::INT) AS high_share
        FROM ({ZSCORE_EVENTS}) JOIN {label_events(POINTS)} USING (meter_id, event_id) GROUP BY ALL"""
    )
    assert_same_rows(
        events.drop("cluster_id", "distance"), expected_features.to_arrow_table()
    )

    events = events.toPandas()
    features = events[["log_duration", "log_severity", "high_share"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(events.cluster_id).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(
        events.distance, distances[np.arange(len(events)), events.cluster_id], atol=1e-9
    )
    assert (distances.argmin(axis=1) == events.cluster_id).mean() >= 0.99
    assert (events.distance**2).sum() <= (scaled_features**2).sum().sum() / 2


@pytest.mark.parametrize(
    "values, clusters",
    [
        ([0.1] * 9, 1),
        ([1.0, 2.0, 2.0, 7.0], 3),
        ([0.0] * 500 + [1e-9, 2e-9, 3e-9, 50.0], 5),
    ],
)
def test_cluster_count_is_min_of_k_and_distinct_vector_count(spark, values, clusters):
    df = create_local_dataframe(spark, enumerate(values), "id int, x double")
    assert {
        row.cluster_id for row in cluster_rows(df, ["id"], ["x"], 5, seed=1).collect()
    } == set(range(clusters))


def test_clusters_do_not_depend_on_partitioning(spark):
    df = create_local_dataframe(
        spark,
        enumerate(np.random.default_rng(2).normal(size=300).tolist()),
        "id int, x double",
    )
    single_partition_df, multi_partition_df = (
        cluster_rows(df.repartition(num_partitions), ["id"], ["x"], 5, seed=1)
        for num_partitions in (1, 7)
    )
    assert_same_rows(single_partition_df, multi_partition_df, tolerance=0)
