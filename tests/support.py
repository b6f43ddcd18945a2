"""Helpers for building small test inputs and comparing tables."""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from meterwatch.operators.ordering import BLOCK_ROWS_SETTING
from meterwatch.operators.readings import Readings
from meterwatch.session import create_local_dataframe
from meterwatch.sources.feed import FEED_SCHEMA, filter_valid_readings
from meterwatch.storage.folders import Folder

MONDAY = datetime(2024, 1, 1)
QUARTER_HOUR = timedelta(minutes=15)


def get_sample_data_dir(scale: str) -> str:
    assert (
        "TEST_DATA_DIR" in os.environ
    ), "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(slot: float) -> datetime:
    """Return the timestamp ``slot`` 15-minute intervals after ``MONDAY``."""
    return MONDAY + slot * QUARTER_HOUR


def make_feed_rows(
    values: Iterable[float | None],
    meter: int = 1,
    times: Sequence[datetime] | None = None,
) -> list[tuple]:
    """Build one meter's feed rows at ``times`` (default: every 15 minutes), each received a minute after its event time."""
    rows = []
    for i, kw in enumerate(values):
        ts = at(i) if times is None else times[i]
        received_at = ts + timedelta(minutes=1)
        rows.append(
            (
                meter * 1_000_000 + i,
                meter,
                ts,
                None if kw is None else float(kw),
                received_at,
            )
        )
    return rows


def make_feed_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, FEED_SCHEMA)


def make_readings(spark: SparkSession, rows: Iterable[tuple]) -> Readings:
    return filter_valid_readings(make_feed_df(spark, rows))


def make_sawtooth_load(
    length: int, spikes: dict[int, float] | None = None
) -> list[float]:
    """Generate a load series that cycles from 100 to 104, adding ``spikes`` at the given indices."""
    return [100 + i % 5 + (spikes or {}).get(i, 0) for i in range(length)]


def make_daily_load(length: int, seed: int) -> np.ndarray:
    """Generate a 15-minute load series with daily seasonality and Gaussian noise."""
    baseline = 300 + 60 * np.sin(np.arange(length) * 2 * np.pi / 96)
    return (baseline + np.random.default_rng(seed).normal(0, 4, length)).round(2)


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def override_block_size(spark: SparkSession, block_rows: int):
    """Temporarily set the rows per block so that small inputs exercise the code paths for very long series."""
    return setting(spark, BLOCK_ROWS_SETTING, block_rows)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for name, left, right in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        while pa.types.is_list(left.type):
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, f"{name} is {left.type} instead of {right.type}"
        assert left.is_null().equals(right.is_null()), f"{name} has its nulls elsewhere"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert left.equals(right), f"{name} differs"


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def inject_write_failure(table_name: str):
    """Fail a job after its data is staged but before anything is published to a folder named ``table_name``."""
    original_move_to = Folder.move_to

    def move_or_fail(staging: Folder, target: Folder) -> None:
        if table_name in target.path.split("/")[-2:]:
            raise InterruptedError(f"stopped before publishing {table_name}")
        original_move_to(staging, target)

    return mock.patch.object(Folder, "move_to", move_or_fail)


@contextmanager
def checkpoints(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Yield a list that records every DataFrame checkpointed within the context."""
    dataframe_cls = type(spark.range(1))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_dfs.append(result_df := original_checkpoint(df))
        return result_df

    with mock.patch.object(dataframe_cls, "checkpoint", record_checkpoint):
        yield checkpointed_dfs
