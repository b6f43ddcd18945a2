"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwatch.llm.arrays import is_run_start


def wrap_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct so that they cannot collide with the added ``extra_cols``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unwrap_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any input columns with the same names."""
    replaced = {name.lower() for name in result_cols}
    passthrough_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def wrapped_row_schema(df: DataFrame, result_ddl: str) -> StructType:
    """Build a schema from the ``row`` struct of ``df``, followed by the columns declared in ``result_ddl``."""
    return StructType([df.schema["row"], *StructType.fromDDL(result_ddl)])


def document_key() -> Column:
    """Build a composite key that identifies a document even if its ``doc_id`` is null or shared with another text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield each group of a partition sorted by integer ``keys``. Much cheaper than a grouped map on tiny groups."""
    parts: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        starts = np.flatnonzero(is_run_start(columns))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            key = [column[start] for column in columns]
            if parts and key != current_key:
                yield pa.concat_batches(parts)
                parts = []
            current_key = key
            parts.append(batch.slice(start, end - start))
    if parts:
        yield pa.concat_batches(parts)
