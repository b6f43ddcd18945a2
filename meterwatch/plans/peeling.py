"""Detect masked anomalies by iteratively removing detected anomalies and rescoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.operators.readings import Readings, compute_rolling_columns
from meterwatch.operators.zscore import zscore_step
from meterwatch.parameters import ZScoreParams
from meterwatch.storage.workspace import materialize


def remove_anomalies_iteratively(
    readings: Readings, most_passes: int, params: ZScoreParams = ZScoreParams()
) -> DataFrame:
    """Repeatedly score the readings and remove anomalies until none are found or ``most_passes`` is reached.

    Returns the removed readings with the pass that detected them (``found_round``) and their ``robust_z`` in that pass.
    Only series with removed readings are rescored, since the scores of other series would not change.
    """
    columns = readings.rows.columns
    anomalies_by_pass = []
    for pass_number in range(1, most_passes + 1):
        points = compute_rolling_columns(
            readings, zscore_step(params).only("robust_z", "is_anom")
        ).materialize()
        found_round = F.lit(pass_number).alias("found_round")
        anomalies = materialize(
            points.rows.where("is_anom").select(*columns, found_round, "robust_z")
        )
        anomalies_by_pass.append(anomalies)
        if anomalies.isEmpty():
            break
        affected_series = points.attach(
            anomalies.select(*points.keys).distinct(), "left_semi"
        )
        readings = readings.with_rows(
            affected_series.rows.where(~F.col("is_anom")).select(columns)
        )
    return reduce(DataFrame.unionByName, anomalies_by_pass)
