"""Load demand exports: CSV and workbook files that each contain one meter's history.

The input is either a directory of files or a Parquet archive with one row per file, including its meter, sheet
and column names. Files are decoded in parallel, and an invalid file does not prevent the others from loading.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterwatch.functions.cells import (
    MISSING_VALUE_MARKERS,
    clean_cell_text,
    parse_number,
    parse_serial_time,
    parse_time,
)
from meterwatch.operators.joins import with_join_hint
from meterwatch.operators.readings import Readings
from meterwatch.sources.export_cells import (
    FILE_ERROR_STATUSES,
    RECORD_SCHEMA,
    FileRejectedError,
    read_record_batches,
)
from meterwatch.storage.workspace import materialize

OK = "ok"
ARCHIVE_SCHEMA = (
    "file_id bigint, meter_id bigint, file_name string, sheet_name string, time_col string, value_col string, "
    "uploaded_at timestamp_ntz, file_bytes binary"
)
LAYOUT_COLUMNS = ("sheet_name", "time_col", "value_col")
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# One row per record, plus a trailer row per file with a null ``row_no`` and an optional error in ``file_flaw``.
# The error is an index into ``FILE_ERROR_STATUSES``, because aggregating strings would make Spark sort all records.
CELL_SCHEMA = pa.schema(
    [("file_id", pa.int64()), *RECORD_SCHEMA, ("file_flaw", pa.int32())]
)


@dataclass(frozen=True)
class ExportLayout:
    """Default sheet and column names, used when the archive specifies none. A ``sheet_name`` of None means the first.

    ``time_formats`` are Spark datetime patterns that override the built-in ones. Each file uses the first pattern that
    parses all its text timestamps. ``missing_marks`` are case-insensitive missing-value markers for both columns.
    """

    sheet_name: str | None = None
    time_col: str = "time"
    value_col: str = "Aggregated Demand (Peak)"
    time_formats: tuple[str, ...] = ()
    missing_marks: tuple[str, ...] = MISSING_VALUE_MARKERS


@dataclass(frozen=True)
class LoadedExports:
    """The result of a load. ``report`` has one row per file; ``rows`` holds the readings from valid files.

    In both, ``format_no`` is the 1-based index of the custom time format the file uses, or null if it uses none.
    """

    report: DataFrame
    rows: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.report.where(F.col("status") != OK).select(
            "file_id", "file_name", "status", "bad_row_no"
        )

    def quarantine(self, files: DataFrame) -> DataFrame:
        """Return the rejected ``files`` with their status, so they can be fixed and reloaded."""
        return files.join(with_join_hint(self.rejected.drop("file_name")), "file_id")

    @property
    def readings(self) -> Readings:
        """The loaded readings, with one series per file."""
        return Readings(
            self.rows.select("file_id", "row_no", "ts", "kw"), ("file_id",), ("row_no",)
        )


def is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the exports at ``path`` into the archive schema. A path ending in ``.parquet`` is treated as an archive."""
    if is_archive(path):
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    files = _read_binary_files(spark, path)
    return binary_files_to_archive_schema(files).unionByName(_find_empty_files(files))


def list_empty_exports(spark: SparkSession, path: str) -> DataFrame:
    """Return the zero-byte files under ``path`` in the archive schema."""
    return _find_empty_files(_read_binary_files(spark, path))


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Find zero-byte files, which ``binaryFile`` lists but returns no rows for. The file listing stays in the JVM."""
    spark = files.sparkSession
    jvm = files.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listing = DataFrame(uri_dataset.toDF(), spark)
    paths = listing.select(
        F.url_decode(F.replace(F.col("value"), F.lit("+"), F.lit("%2B"))).alias("path")
    )
    empty_files = paths.select(_strip_file_scheme()).join(
        files.select(_strip_file_scheme()), "path", "left_anti"
    )
    return binary_files_to_archive_schema(
        empty_files.withColumns(
            {"modificationTime": F.lit(None), "content": F.lit(b"")}
        )
    )


def binary_files_to_archive_schema(files: DataFrame) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to the archive schema. ``file_id`` is a hash of the path."""
    return files.select(
        F.xxhash64(_strip_file_scheme()).alias("file_id"),
        F.lit(None).cast("bigint").alias("meter_id"),
        _strip_file_scheme().alias("file_name"),
        *(F.lit(None).cast("string").alias(name) for name in LAYOUT_COLUMNS),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("content").alias("file_bytes"),
    )


def _strip_file_scheme() -> Column:
    return F.regexp_replace("path", r"\Afile:/+", "/").alias("path")


def is_workbook() -> Column:
    return F.col("file_name").rlike(r"(?i)\.xlsx?\z")


def load_exports(
    files: DataFrame, layout: ExportLayout = ExportLayout()
) -> LoadedExports:
    """Decode, parse and validate all files. A malformed timestamp or value rejects its file; a blank drops its row.

    If no single time format parses a file, it is reported as ``bad_time`` at the row that eliminates the last candidate.
    """
    patterns = {
        f"ts_{format_no}": pattern
        for format_no, pattern in enumerate(layout.time_formats or [None], start=1)
    }
    records = materialize(
        _parse_cells(_extract_cells(files, layout), patterns, layout.missing_marks)
    )
    ts_cols = list(patterns)
    validation_results = _validate_files(records, ts_cols)
    if not layout.time_formats:
        validation_results = validation_results.withColumn(
            "format_no", F.lit(None).cast("int")
        )
    file_metadata = files.select("file_id", "meter_id", "file_name", "uploaded_at")
    report = materialize(
        file_metadata.join(validation_results.hint("merge"), "file_id")
    )
    valid_files = with_join_hint(
        report.where(F.col("status") == OK).select(
            "file_id", "meter_id", "uploaded_at", "format_no"
        )
    )
    rows = (
        records.where("is_reading")
        .join(valid_files, "file_id")
        .withColumn("ts", _select_by_format(ts_cols))
    )
    return LoadedExports(
        report,
        rows.select(
            "file_id", "row_no", "meter_id", "ts", "kw", "uploaded_at", "format_no"
        ),
    )


def _validate_files(records: DataFrame, ts_cols: Sequence[str]) -> DataFrame:
    """Compute each file's status, time format, row count and time range, checking all formats in one aggregation."""
    row_no = F.col("row_no")
    is_reading = F.col("is_reading")
    file_stats = records.groupBy("file_id").agg(
        F.max("file_flaw").alias("file_flaw"),
        F.min(F.when(F.col("bad_value"), row_no)).alias("bad_value"),
        F.count_if(is_reading).alias("readings"),
        F.max("has_text_time").alias("has_text_time"),
        *(
            F.min(F.when(F.col("has_time") & F.isnull(ts), row_no)).alias(
                f"misfit_{ts}"
            )
            for ts in ts_cols
        ),
        *(F.min(F.when(is_reading, F.col(ts))).alias(f"first_{ts}") for ts in ts_cols),
        *(F.max(F.when(is_reading, F.col(ts))).alias(f"last_{ts}") for ts in ts_cols),
    )
    first_bad_rows = [F.col(f"misfit_{ts}") for ts in ts_cols]
    matched_format = F.coalesce(
        *(
            F.when(bad_row.isNull(), idx)
            for idx, bad_row in enumerate(first_bad_rows, start=1)
        )
    )
    with_format = file_stats.withColumns(
        {
            "format_no": matched_format,
            "bad_time": F.when(
                matched_format.isNull(), F.array_max(F.array(*first_bad_rows))
            ),
        }
    )
    cell_errors = (
        F.when(F.col(error).isNotNull(), error) for error in ("bad_time", "bad_value")
    )
    status = F.coalesce(
        F.get(F.lit(list(FILE_ERROR_STATUSES)), "file_flaw"), *cell_errors, F.lit(OK)
    )
    is_ok = F.col("status") == OK
    return with_format.withColumn("status", status).select(
        "file_id",
        "status",
        F.when(F.col("file_flaw").isNull(), F.coalesce("bad_time", "bad_value")).alias(
            "bad_row_no"
        ),
        F.when(is_ok, F.col("readings")).otherwise(0).alias("loaded_rows"),
        *(
            F.when(is_ok, _select_by_format([f"{bound}_{ts}" for ts in ts_cols])).alias(
                f"{bound}_ts"
            )
            for bound in ("first", "last")
        ),
        F.when(is_ok & F.col("has_text_time"), F.col("format_no")).alias("format_no"),
    )


def _select_by_format(columns: Sequence[str]) -> Column:
    """Select the column for the row's ``format_no``. If that is null, all columns are equal and the first is used."""
    return F.get(F.array(*columns), F.coalesce("format_no", F.lit(1)) - 1)


def _extract_cells(files: DataFrame, layout: ExportLayout) -> DataFrame:
    layout_cols = (
        F.coalesce(name, F.lit(getattr(layout, name))).alias(name)
        for name in LAYOUT_COLUMNS
    )
    content = F.coalesce("file_bytes", F.lit(b"")).alias("file_bytes")
    decoder_input = files.select(
        "file_id", is_workbook().alias("is_workbook"), *layout_cols, content
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    # Decoding costs far more per byte than scanning, so repartition inputs that have few partitions.
    if decoder_input.rdd.getNumPartitions() <= parallelism:
        decoder_input = decoder_input.repartition(parallelism, "file_id")
    return decoder_input.mapInArrow(_decode_batches, from_arrow_schema(CELL_SCHEMA))


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (
        batch.slice(row_idx, 1).to_pylist()[0]
        for batch in batches
        for row_idx in range(batch.num_rows)
    )
    return (cells for file in files for cells in _decode_file(file))


def _decode_file(file: dict) -> Iterator[pa.RecordBatch]:
    error_code = None
    try:
        for records in read_record_batches(
            file["file_bytes"], file["is_workbook"], *map(file.get, LAYOUT_COLUMNS)
        ):
            columns = [
                pa.repeat(file["file_id"], len(records)),
                *records.columns,
                pa.nulls(len(records), pa.int32()),
            ]
            yield pa.record_batch(columns, schema=CELL_SCHEMA)
    except FileRejectedError as error:
        error_code = FILE_ERROR_STATUSES.index(error.args[0])
    yield pa.RecordBatch.from_pylist(
        [{"file_id": file["file_id"], "file_flaw": error_code}], CELL_SCHEMA
    )


def _parse_cells(
    cells: DataFrame, patterns: Mapping[str, str | None], missing_markers: Sequence[str]
) -> DataFrame:
    """Parse each record into ``kw`` and one timestamp column per entry in ``patterns``, named after its key."""
    time = F.col("time_cell")
    value = F.col("value_cell")
    date_system = F.col("date_system")
    cleaned = cells.withColumns(
        {
            name: clean_cell_text(F.col(name), missing_markers)
            for name in ("time_cell", "value_cell")
        }
    )
    parsed = cleaned.withColumns(
        {
            "kw": parse_number(value),
            "text_time": F.when(date_system.isNull(), time),
            "serial_time": F.when(
                date_system.isNotNull(), parse_serial_time(time, date_system == 1904)
            ),
        }
    )
    timestamps = {
        name: F.coalesce("serial_time", parse_time(parsed.text_time, fmt))
        for name, fmt in patterns.items()
    }
    checks = {
        "has_time": time.isNotNull(),
        "has_text_time": F.isnotnull("text_time"),
        "bad_value": value.isNotNull() & F.isnull("kw"),
        "is_reading": time.isNotNull() & F.isnotnull("kw"),
    }
    return parsed.withColumns(timestamps | checks).select(
        "file_id", "row_no", "file_flaw", "kw", *timestamps, *checks
    )
