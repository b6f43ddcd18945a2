"""Read input tables with arbitrary schemas and convert them to readings."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.functions.cells import is_finite
from meterwatch.operators.readings import Readings

# Internal column names that are likely to collide with an input table's key columns.
RESERVED_COLUMN_NAMES = set(
    "block copy event_id kw model part points reading_id reason role seed seq ts value".split()
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def required_column(df: DataFrame, name: str, role: str) -> Column:
    """Return the column named exactly ``name``, escaping special characters. Raises before any job runs if missing."""
    if name not in df.columns:
        raise ValueError(f"the {role} column {name!r} is not among {df.columns}")
    return F.col("`" + name.replace("`", "``") + "`")


def as_readings(
    df: DataFrame,
    keys: Mapping[str, str],
    time_col: str,
    value_col: str,
    tie_break: Sequence[str] = (),
) -> Readings:
    """Convert a table to time series. ``keys`` maps each output key name to its source column in ``df``.

    Rows missing a key, a timestamp or a finite value are dropped; unparseable timestamps or values fail the job.
    Duplicates are kept. Rows with the same key and timestamp are ordered by the ``tie_break`` columns, then by value.
    If ``keys`` is empty, the table is a single series with ``series_id`` 0.
    """
    tie_breakers = {f"tie_{idx}": name for idx, name in enumerate(tie_break)}
    rows, series_keys = _normalise_columns(df, keys, time_col, value_col, tie_breakers)
    return Readings(
        _drop_invalid_rows(rows, series_keys),
        series_keys,
        (*tie_breakers, "kw"),
        repeats_stay=True,
    )


@dataclass(frozen=True)
class TableColumns:
    """Column mapping for a table's series keys, timestamp and value. A table without keys is a single series.

    ``id_col`` breaks timestamp ties and enables deduplication. Without it, duplicates are kept.
    """

    key_cols: tuple[str, ...] = ("meter_id",)
    time_col: str = "ts"
    value_col: str = "kw"
    id_col: str | None = None

    def split(self, df: DataFrame) -> tuple[Readings, DataFrame]:
        """Split into valid readings and rejected rows with a ``reason``: ``no_key``, ``no_time`` or ``no_value``.

        In both outputs, the id column is renamed to ``reading_id``. In key names, special characters are replaced
        with ``_``, and names in ``RESERVED_COLUMN_NAMES`` are prefixed with ``key_``.
        """
        keys = {_safe_key_name(column): column for column in self.key_cols}
        if len(keys) < len(self.key_cols):
            raise ValueError(
                f"the key columns {self.key_cols} cannot be told apart by their letters and digits"
            )
        id_mapping = {} if self.id_col is None else {"reading_id": self.id_col}
        rows, series_keys = _normalise_columns(
            df, keys, self.time_col, self.value_col, id_mapping
        )
        has_null_key = F.array_contains(F.array(*map(F.isnull, series_keys)), True)
        reason = F.when(has_null_key, "no_key").otherwise(invalid_reading_reason())
        rejected = (
            rows.withColumn("reason", reason)
            .dropna(subset="reason")
            .withColumnRenamed("kw", "value")
        )
        readings = Readings(
            _drop_invalid_rows(rows, series_keys),
            series_keys,
            (*id_mapping, "kw"),
            repeats_stay=not id_mapping,
        )
        return readings, rejected.distinct() if id_mapping else rejected


def invalid_reading_reason() -> Column:
    """Return the reason a reading is invalid (``no_time`` or ``no_value``), or null if it is valid."""
    has_value = F.coalesce(is_finite(F.col("kw")), F.lit(False))
    return F.when(F.col("ts").isNull(), "no_time").when(~has_value, "no_value")


def _safe_key_name(column: str) -> str:
    name = re.sub(r"\W+", "_", column)
    return f"key_{name}" if name.lower() in RESERVED_COLUMN_NAMES else name


def _normalise_columns(
    df: DataFrame,
    keys: Mapping[str, str],
    time_col: str,
    value_col: str,
    tie_breakers: Mapping[str, str],
) -> tuple[DataFrame, tuple[str, ...]]:
    """Rename and cast columns to the detectors' schema, and return the result with its key column names."""
    ts = required_column(df, time_col, "time").cast("timestamp_ntz").alias("ts")
    kw = required_column(df, value_col, "value").cast("double").alias("kw")
    key_cols = {
        name: required_column(df, column, "key") for name, column in keys.items()
    } or {"series_id": F.lit(0)}
    order_cols = {
        name: required_column(df, column, "tie-break")
        for name, column in tie_breakers.items()
    }
    return df.select(
        *(column.alias(name) for name, column in (key_cols | order_cols).items()),
        ts,
        kw,
    ), tuple(key_cols)


def _drop_invalid_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.dropna(subset=[*keys, "ts"]).where(is_finite(F.col("kw")))
