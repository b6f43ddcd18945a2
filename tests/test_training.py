"""Tests that verify trained models by recomputing metrics from their weights and checking detection quality."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwatch.functions.network import Network, train_epochs
from meterwatch.operators.clustering import cluster_rows
from meterwatch.operators.features import feature_rows
from meterwatch.operators.joins import BROADCAST_BYTES_SETTING
from meterwatch.operators.scoring import with_per_series_errors
from meterwatch.operators.shards import sum_vectors
from meterwatch.operators.training import train_networks
from meterwatch.parameters import FeatureParams, TrainingParams
from meterwatch.plans.autoencoders import prepare_training_vectors
from meterwatch.plans.detectors import AutoencoderDetector, HybridDetector
from meterwatch.queries.common_sql import events
from meterwatch.queries.features_sql import SCALED_FEATURES, TRAINING_SPLIT
from meterwatch.sources.feed import READING_KEY_COLUMNS, read_fleet
from tests.support import (
    assert_same_rows,
    override_block_size,
    make_daily_load,
    connect_duckdb,
    make_feed_rows,
    get_physical_plan,
    make_readings,
    setting,
)


@pytest.fixture(scope="module")
def vectors(medium_tables):
    """Return the standardised vectors and their split roles, computed in DuckDB independently of Spark."""
    query = f"SELECT * FROM ({SCALED_FEATURES}) JOIN ({TRAINING_SPLIT}) USING (reading_id, meter_id, ts)"
    return connect_duckdb(medium_tables).sql(query).df()


def compute_reconstruction_errors(weights, biases, vectors_pdf):
    inputs = activations = np.stack(vectors_pdf.features)
    for layer_no, (weight_matrix, bias) in enumerate(zip(weights, biases), start=1):
        activations = activations @ np.array(weight_matrix) + bias
        activations = (
            activations if layer_no == len(weights) else activations.clip(min=0)
        )
    return ((activations - inputs) ** 2).mean(axis=1)


def assert_reported_losses_match(model, vectors_pdf):
    errors = compute_reconstruction_errors(model.weights, model.biases, vectors_pdf)
    for role in ("fit", "validation"):
        assert model[f"{role}_rows"] == (vectors_pdf.role == role).sum()
        assert model[f"{role}_loss"] == pytest.approx(
            errors[vectors_pdf.role == role].mean(), rel=1e-9
        )


def count_rows_at_or_above_p95(num_rows: int) -> int:
    return num_rows - math.ceil(95 * (num_rows - 1) / 100)


def test_and_mode_requires_both_detectors_to_agree(spark):
    load = make_daily_load(1500, seed=1)
    load[1000:1004] += 2000
    points = (
        HybridDetector(combine_mode="AND")
        .detect(make_readings(spark, make_feed_rows(load)))
        .points
    )
    assert sorted(row.seq for row in points.rows.where("is_anom").collect()) == [
        1001,
        1002,
        1003,
        1004,
    ]
    with pytest.raises(ValueError, match="combine_mode"):
        HybridDetector(combine_mode="both")


@pytest.mark.parametrize("shard_rows", [100_000, 2000], ids=["whole", "sharded"])
def test_model_detects_anomalies_regardless_of_other_meters_and_partitioning(
    spark, shard_rows
):
    load = make_daily_load(6000, seed=2)
    anomaly_indices = [5600, 5700, 5800]
    load[anomaly_indices] *= 1.5
    target_rows = make_feed_rows(load)
    other_rows = (
        make_feed_rows(make_daily_load(2500, seed=3), 2)
        + make_feed_rows(range(96), 3)
        + make_feed_rows(range(97), 4)
    )

    detector = AutoencoderDetector(TrainingParams(shard_rows=shard_rows))
    with override_block_size(spark, shard_rows):
        single_meter_df = detector.detect(
            make_readings(spark, target_rows)
        ).point_table(*READING_KEY_COLUMNS)
        with setting(spark, "spark.sql.shuffle.partitions", 3), setting(
            spark, BROADCAST_BYTES_SETTING, -1
        ):
            fleet_df = detector.detect(
                make_readings(spark, other_rows + target_rows[::-1])
            ).point_table(*READING_KEY_COLUMNS)
    assert_same_rows(fleet_df.where("meter_id = 1"), single_meter_df, tolerance=0)
    assert dict(fleet_df.groupBy("meter_id").count().collect()) == {
        1: 5905,
        2: 2405,
        4: 2,
    }
    points_pdf = single_meter_df.toPandas().set_index("reading_id").sort_index()
    assert points_pdf.ae_error[:5000].mean() < 0.2
    assert points_pdf.is_anom[[target_rows[i][0] for i in anomaly_indices]].all()


def test_block_size_does_not_affect_detection_results(spark):
    readings = make_readings(
        spark,
        make_feed_rows(make_daily_load(3000, seed=2))
        + make_feed_rows(make_daily_load(400, seed=3), 2),
    )
    unsplit = AutoencoderDetector().detect(readings)
    with override_block_size(spark, 700):
        split = AutoencoderDetector().detect(readings)
    assert split.points.is_split
    assert_same_rows(
        split.point_table(*READING_KEY_COLUMNS),
        unsplit.point_table(*READING_KEY_COLUMNS),
    )
    assert_same_rows(split.fitted.models, unsplit.fitted.models)


def test_single_shard_training_in_rounds_matches_continuous_training():
    network = Network.random((5, 3, 5), seed=1)
    vectors = np.random.default_rng(0).normal(size=(700, 5))
    state = network.untrained_state()
    for start_epoch in (0, 5):
        state = train_epochs(
            network.sizes,
            state,
            vectors,
            range(start_epoch, start_epoch + 5),
            256,
            0.001,
            [1, 0],
        )
    np.testing.assert_array_equal(
        state[: len(network.values)],
        network.trained(vectors, 10, 256, 0.001, [1, 0]).values,
    )


def test_hybrid_detection_shuffles_readings_twice_and_checkpoints_once(
    spark, small_tables, monkeypatch
):
    dataframe_cls, plans = type(spark.range(1)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append((df.columns, get_physical_plan(df)))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    points_df = (
        HybridDetector()
        .detect(read_fleet(spark, small_tables))
        .point_table(*READING_KEY_COLUMNS)
    )
    (plan,) = (plan for columns, plan in plans if "reading_id" in columns)
    assert plan.count("Exchange") == 2 and "Exchange" not in get_physical_plan(
        points_df
    )


def test_clustering_handles_extreme_values(spark):
    df = spark.createDataFrame(
        enumerate([1.0, 2.0, 1e308, float("inf")]), "id long, x double"
    )
    cluster_ids = [
        row.cluster_id
        for row in sorted(cluster_rows(df, ["id"], ["x"], clusters=2, seed=1).collect())
    ]
    assert cluster_ids[0] == cluster_ids[1] != cluster_ids[2] == cluster_ids[3]


def test_scaling_and_scoring_shuffle_features_once_without_broadcast(
    spark, medium_tables
):
    with setting(spark, BROADCAST_BYTES_SETTING, -1):
        features = feature_rows(read_fleet(spark, medium_tables)).with_columns(
            is_train=F.lit(True)
        )
        vectors, _ = prepare_training_vectors(features, FeatureParams().names, 0.1)
        plan = get_physical_plan(
            with_per_series_errors(
                vectors, train_networks(vectors, 13, TrainingParams(epochs=1))
            ).rows
        )
    assert plan.count("Exchange") == len(
        ["features", "hold-out cuts", "scalers", "networks"]
    )


def test_sum_vectors_with_multi_level_aggregation(spark):
    shards_df = spark.range(5000).selectExpr(
        "id % 2 AS key", "id AS shard", "array(1d, double(id)) AS vector"
    )
    expected = {key: [2500, sum(range(key, 5000, 2))] for key in (0, 1)}
    assert dict(sum_vectors(shards_df, ["key"], 5000).collect()) == expected
