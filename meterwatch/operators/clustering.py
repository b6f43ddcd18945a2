"""Deterministic k-means clustering on a few numeric columns."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.operators.scaling import MIN_STDDEV
from meterwatch.session import map_concurrently
from meterwatch.storage.workspace import materialize

ROWS_PER_TASK = 250_000
NUM_INITS = 3

# Columns with larger values are first scaled down to this bound, so their squares fit the decimal type used for sums.
MAX_ABS_VALUE = 1e3


def cluster_rows(
    df: DataFrame,
    id_columns: Sequence[str],
    feature_columns: Sequence[str],
    clusters: int,
    seed: int,
) -> DataFrame:
    """Add a zero-based ``cluster_id`` and the ``distance`` to that cluster's centroid, in standardised units.

    No cluster is empty, and there are fewer than ``clusters`` only if there are fewer distinct vectors. The result
    does not depend on how ``df`` is partitioned; ``id_columns`` must uniquely identify each row.
    """
    df = materialize(df)
    max_float = F.lit(sys.float_info.max)
    clipped = [
        F.greatest(F.least(F.col(name), max_float), -max_float)
        for name in feature_columns
    ]
    row_count, *max_abs_values = df.agg(
        F.count("*"), *(F.max(F.abs(value)) for value in clipped)
    ).first()
    if not row_count:
        return df.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    divisors = [max(magnitude / MAX_ABS_VALUE, 1) for magnitude in max_abs_values]
    values = [value / divisor for value, divisor in zip(clipped, divisors)]
    centred = [
        value - mean
        for value, mean in zip(
            values, df.agg(*map(_deterministic_mean, values)).first()
        )
    ]
    stddevs = df.agg(
        *(F.sqrt(_deterministic_mean(column * column)) for column in centred)
    ).first()
    scales = [
        stddev if stddev * divisor >= MIN_STDDEV else 1
        for stddev, divisor in zip(stddevs, divisors)
    ]
    vector = F.array(*(column / scale for column, scale in zip(centred, scales)))

    # K-means initialisation samples per partition, so partitioning and sort order must depend only on the data.
    sorted_df = df.repartition(
        row_count // ROWS_PER_TASK + 1, *id_columns
    ).sortWithinPartitions(*id_columns)
    points = materialize(
        sorted_df.withColumn("vector", vector).withColumn(
            "features", array_to_vector(F.col("vector"))
        )
    )

    def fit(seed_offset: int):
        return KMeans(
            k=clusters,
            seed=seed + seed_offset,
            maxIter=100,
            tol=1e-6,
            predictionCol="label",
        ).fit(points)

    models = map_concurrently(df.sparkSession, fit, range(NUM_INITS))
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / row_count, 9)
    )
    assigned, cluster_count = _compute_centroid_distances(
        best_model.transform(points), len(feature_columns)
    )
    while cluster_count < clusters:
        farthest = assigned.orderBy(F.desc("distance"), *id_columns).first()
        new_label = F.when(
            F.col("vector") == F.lit(farthest.vector), cluster_count
        ).otherwise(F.col("cluster_id"))
        assigned, new_count = _compute_centroid_distances(
            assigned.withColumn("label", new_label), len(feature_columns)
        )
        if new_count == cluster_count:
            break
        cluster_count = new_count
    return assigned.select(*df.columns, "cluster_id", "distance")


def _compute_centroid_distances(
    labelled_df: DataFrame, num_features: int
) -> tuple[DataFrame, int]:
    """Reindex the labels from 0 and add each row's distance to its centroid. Also return the number of clusters."""
    coordinates = [F.col("vector")[i] for i in range(num_features)]
    centroids = sorted(
        labelled_df.groupBy("label")
        .agg(F.array(*map(_deterministic_mean, coordinates)).alias("mean"))
        .collect()
    )
    cluster_id = (
        F.array_position(
            F.lit([centroid.label for centroid in centroids]), F.col("label")
        )
        - 1
    ).cast("int")
    assigned_centroid = F.lit([centroid.mean for centroid in centroids])[cluster_id]
    distance = F.sqrt(
        sum((value - assigned_centroid[i]) ** 2 for i, value in enumerate(coordinates))
    )
    return labelled_df.withColumns(
        {"cluster_id": cluster_id, "distance": distance}
    ), len(centroids)


def _deterministic_mean(value: Column) -> Column:
    # Decimal addition is exact, so the result does not depend on the order in which partial sums are merged.
    return F.sum(value.cast("decimal(28,20)")).cast("double") / F.count("*")
