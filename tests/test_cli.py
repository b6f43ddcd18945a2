"""Tests for the CLI, run against directories of input files."""

import csv
import os
from pathlib import Path
from xml.etree import ElementTree

import pytest

from meterwatch.cli import main
from tests.export_samples import HEADER_ROW, make_csv_series, make_workbook
from tests.support import (
    inject_write_failure,
    make_feed_df,
    make_feed_rows,
    make_sawtooth_load,
)

LOAD = make_sawtooth_load(200, dict.fromkeys(range(150, 154), 50))


@pytest.fixture
def uploads(spark, tmp_path) -> Path:
    """Create a directory with the same readings in a CSV file and a workbook, plus two synthetic invalid files."""
    uploads_dir = tmp_path / "uploads"
    (uploads_dir / "north").mkdir(parents=True)
    rows_xml = "".join(
        f"<row><c><v>{45292 + slot / 96}</v></c><c><v>{kw}</v></c></row>"
        for slot, kw in enumerate(LOAD)
    )
    (uploads_dir / "Kühlhaus 1+2, 100%.csv").write_bytes(make_csv_series(LOAD))
    (uploads_dir / "north" / "dock.XLSX").write_bytes(
        make_workbook({"Intervals ": HEADER_ROW + rows_xml})
    )
    (uploads_dir / "no bytes.csv").write_bytes(b"")
    (uploads_dir / "other.csv").write_bytes(b"a,b\n1,2")
    return uploads_dir


def run(command, input_path, output_path, *options):
    return main(
        [
            *command.split(),
            "--input",
            str(input_path),
            "--output",
            str(output_path),
            *options,
        ]
    )


def read_csv_rows(directory: Path) -> list[dict]:
    return [
        row
        for part in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_zscore_job_writes_timestamped_run_and_reports_invalid_files(uploads, tmp_path):
    assert run("zscore", uploads, tmp_path / "runs", "--draw") == 0
    (job_dir,) = (tmp_path / "runs").glob("????????_??????/zscore")
    events = [
        (row["start_time"], row["points"], row["duration_minutes"])
        for row in read_csv_rows(job_dir / "events")
    ]
    assert events == [("2024-01-02 13:30:00.000000", "4", "60.0")] * 2
    rejected = {
        os.path.basename(row["file_name"]): row["status"]
        for row in read_csv_rows(job_dir / "rejected")
    }
    assert rejected == {
        "no bytes.csv": "unreadable",
        "other.csv": "missing_time_column",
    }
    assert [int(row["row_no"]) for row in read_csv_rows(job_dir / "points")] == [
        *range(1, 201)
    ] * 2
    assert (
        sum(bool(row["anomaly_value"]) for row in read_csv_rows(job_dir / "chart")) == 8
    )
    assert [
        len(ElementTree.parse(path).findall(".//{*}circle"))
        for path in job_dir.glob("pictures/*/*.svg")
    ] == [4, 4]


def test_interrupted_run_resumes_by_timestamp_and_writes_header_for_empty_events(
    uploads, tmp_path
):
    options = ("--z-thresh", "99", "--stamp", "20250101_000000")
    job_dir = tmp_path / "runs" / "20250101_000000" / "zscore"
    with inject_write_failure("events"):
        assert run("zscore", uploads, tmp_path / "runs", *options) == 1
    points_files = sorted((job_dir / "points").iterdir())
    assert not (job_dir / "_COMPLETE").exists()
    assert run("zscore", uploads, tmp_path / "runs", *options) == 0
    assert (job_dir / "_COMPLETE").exists() and sorted(
        (job_dir / "points").iterdir()
    ) == points_files
    (header,) = (
        line
        for part in (job_dir / "events").glob("*.csv")
        for line in part.read_text().splitlines()
    )
    assert header.startswith("file_id,event_id,start_time")


def test_hybrid_job_accepts_options_and_single_input_file(spark, uploads, tmp_path):
    options = "--combine-mode AND --epochs 2 --hidden-layers 3 --lags 1 2 --roll-window 11".split()
    assert (
        run(
            "hybrid",
            uploads / "north/dock.XLSX",
            tmp_path / "runs",
            "--sheet-name",
            "Intervals ",
            *options,
        )
        == 0
    )
    (job_dir,) = (tmp_path / "runs").glob("*/hybrid")
    points = read_csv_rows(job_dir / "points")
    assert (len(points), sum(row["is_anom"] == "true" for row in points)) == (190, 4)
    assert list(
        map(len, spark.read.parquet(str(job_dir / "models")).first().biases)
    ) == [3, 9]


@pytest.mark.parametrize(
    "source, options",
    [
        ("absent", []),
        ("uploads", ["--window-rows", "5"]),
        ("uploads", ["--time-col", "when"]),
    ],
)
def test_failure_returns_nonzero_exit_code(uploads, tmp_path, source, options):
    assert run("zscore", tmp_path / source, tmp_path / "runs", *options) == 1


def test_watcher_processes_each_upload_exactly_once(spark, uploads, tmp_path):
    assert run("watch", uploads, tmp_path / "watched") == 0
    (uploads / "later.csv").write_bytes(make_csv_series(LOAD))
    assert run("watch", uploads, tmp_path / "watched") == 0
    assert spark.read.parquet(str(tmp_path / "watched" / "events")).count() == 3
    quarantined_df = spark.read.parquet(
        str(tmp_path / "watched" / "quarantine")
    ).select("file_bytes", "status")
    assert sorted(quarantined_df.collect()) == [
        (b"", "unreadable"),
        (b"a,b\n1,2", "missing_time_column"),
    ]


def test_feed_supports_partitioned_batch_streaming_and_query_commands(spark, tmp_path):
    feed_path = tmp_path / "meter_readings.parquet"
    make_feed_df(spark, make_feed_rows(LOAD)).write.parquet(str(feed_path))
    assert (
        run(
            "fleet",
            feed_path,
            tmp_path / "runs",
            "--stamp",
            "20250101_000000",
            "--parts",
            "2",
        )
        == 0
    )
    assert (
        run("stream alerts", feed_path, tmp_path / "live", "--min-consecutive", "1")
        == 0
    )
    assert run("query zscore_events", tmp_path, tmp_path / "events") == 0
    for output_path in ("runs/*/fleet_zscore/part-*/events", "live/alerts", "events"):
        assert spark.read.parquet(f"{tmp_path}/{output_path}").count() == 1
    assert run("query zscore_events", tmp_path, tmp_path / "events") == 1


def test_fleet_run_accepts_custom_columns_and_writes_chart_and_models(
    spark, tmp_path, capsys
):
    input_df = (
        make_feed_df(spark, make_feed_rows(LOAD))
        .select("meter_id", "ts", "kw")
        .toDF("Meter No.", "End", "Demand, kW")
    )
    input_df.write.parquet(str(tmp_path / "table"))
    column_options = (
        "--key-cols",
        "Meter No.",
        "--time-col",
        "End",
        "--value-col",
        "Demand, kW",
    )
    options = "--stamp 20250101_000000 --parts 1 --detector hybrid --epochs 1".split()
    assert (
        run("fleet", tmp_path / "table", tmp_path / "runs", *column_options, *options)
        == 0
    )
    output_paths = dict(
        line.split(": ") for line in capsys.readouterr().out.splitlines()[:-1]
    )
    assert sorted(output_paths) == [
        "chart",
        "dropped",
        "events",
        "models",
        "points",
        "untrained",
    ]
    chart_df, models_df = (
        spark.read.parquet(output_paths[name]) for name in ("chart", "models")
    )
    assert (chart_df.count(), chart_df.columns, models_df.count()) == (
        105,
        ["Meter_No_", "ts", "value", "anomaly_value"],
        1,
    )


def test_query_writes_side_outputs_alongside_result(spark, tmp_path):
    make_feed_df(spark, make_feed_rows([1, None, 3])).write.parquet(
        str(tmp_path / "meter_readings.parquet")
    )
    assert run("query clean_readings", tmp_path, tmp_path / "clean") == 0
    assert spark.read.parquet(f"{tmp_path}/clean").count() == 2
    assert (
        spark.read.parquet(f"{tmp_path}/clean/_outputs/readings/quarantine")
        .first()
        .reading_id
        == 1_000_001
    )
