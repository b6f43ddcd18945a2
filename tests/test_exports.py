"""Tests for export file ingestion and its downstream jobs. The corrupt files are synthetic."""

from datetime import datetime
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterwatch.plans.upkeep import ExportHistory
from meterwatch.queries import exports
from meterwatch.queries.common_sql import events, with_flags, with_scores
from meterwatch.session import create_local_dataframe
from meterwatch.sources import export_cells
from meterwatch.sources.exports import ARCHIVE_SCHEMA, ExportLayout, load_exports
from tests.export_samples import (
    HEADER_ROW,
    TIME,
    VALUE,
    make_csv,
    make_csv_series,
    read_archive_reference,
    make_text_cell,
    make_workbook,
)
from tests.support import assert_same_rows, at, connect_duckdb

NOON = datetime(2025, 3, 7, 12)
CSV_FRAGMENTS = [
    "1,2",
    ",",
    "\n",
    "\r\n",
    "\r",
    '"',
    '"x\r\n"',
    '""',
    " ",
    "NA",
    "é",
    "\0",
]
NOON_ROW = "<row><c><v>45723.5</v></c><c><v>7</v></c></row>"

# Case name -> (file name, content, sheet name, expected readings as (row_no, ts, kw)).
GOOD_FILES = {
    "time formats": (
        "a.xlsx.csv",
        make_csv(
            "2025-03-07 12:00,1",
            "2025-03-07T12:00:00.1234567,2",
            "3/7/2025 12:00,3",
            "03/09/2025 2:05,4",
        ),
        None,
        [
            (1, NOON, 1),
            (2, NOON.replace(microsecond=123456), 2),
            (3, NOON, 3),
            (4, datetime(2025, 3, 9, 2, 5), 4),
        ],
    ),
    "number formats": (
        "a.txt",
        make_csv(f" {NOON} , +1.5e2 ", f"{NOON},-.5", f"{NOON},3."),
        None,
        [(1, NOON, 150), (2, NOON, -0.5), (3, NOON, 3)],
    ),
    "blanks count as records, empty lines do not": (
        "a.csv",
        make_csv(
            "",
            f"{NOON},n/A",
            "NULL,1",
            f"{NOON}",
            " ",
            "",
            f"{NOON},#N/A",
            f"{NOON},7,extra",
        ),
        None,
        [(6, NOON, 7)],
    ),
    "byte-order mark, quotes and a repeated header": (
        "a.csv",
        f'﻿"{VALUE}",note,{TIME},{TIME}\r\n7,"two\r\n""lines"", {"x" * 200_000}",{NOON},junk\r\n'.encode(),
        None,
        [(1, NOON, 7)],
    ),
    "header only": ("a.csv", make_csv(), None, []),
    "first sheet by default": (
        "a.XLS",
        make_workbook({"b": HEADER_ROW + NOON_ROW, "a": ""}),
        None,
        [(1, NOON, 7)],
    ),
    "sheet with a trailing space": (
        "a.xlsx",
        make_workbook({"a": "", "a ": HEADER_ROW + NOON_ROW}),
        "a ",
        [(1, NOON, 7)],
    ),
    "days since 1904, to the millisecond": (
        "a.xlsx",
        make_workbook(
            {
                "a": HEADER_ROW
                + "<row><c><v>44261.499999999</v></c><c><v>7</v></c></row>"
            },
            from_1904=True,
        ),
        None,
        [(1, NOON, 7)],
    ),
    "shared and rich text, errors, skipped rows and cells": (
        "a.xlsx",
        make_workbook(
            {
                "a": f'<row r="1"><c r="B1" t="s"><v>0</v></c>{make_text_cell(VALUE, "AB1")}</row>'
                '<row r="2"><c r="B2"><v>45723</v></c><c r="AB2" t="e"><v>#DIV/0!</v></c></row>'
                '<row r="3"><c r="B3"/><c r="AB3"><v>1</v></c></row>'
                f'<row r="9">{make_text_cell("3/7/2025 12:00", "B9")}<c r="AB9" t="s"><v>1</v></c></row>'
            },
            shared=[
                "<r><t>ti</t></r><r><t>me</t></r><rPh><t>x</t></rPh>",
                "<t> 7 </t>",
            ],
        ),
        None,
        [(8, NOON, 7)],
    ),
}

BAD_TIMES = (
    "2025-03-07",
    "2025-03-07 24:00",
    "2025-03-07 12:00:60",
    f"{NOON}Z",
    "13/1/2025 1:00",
    "0000-01-01 00:00",
)
BAD_VALUES = ("inf", "1e999", "1d", '"1,5"', "0x10", "1\t")

# Case name -> (file content, expected status, row number of the first invalid record).
BAD_CSV = {
    "no bytes": (b"", "unreadable", None),
    "only empty lines": (b"\xef\xbb\xbf\n\r\n", "unreadable", None),
    "invalid text far down": (
        make_csv_series(range(30_000)) + b"\xff",
        "unreadable",
        None,
    ),
    "an unclosed quote outranks a missing column": (
        b'a,b\n1,"2\n3,4\n',
        "unreadable",
        None,
    ),
    "cut off inside a quoted value": (
        make_csv(f"{NOON},1", f'{NOON},"2'),
        "unreadable",
        None,
    ),
    "semicolons": (f"{TIME};{VALUE}".encode(), "missing_time_column", None),
    "padded header": (f"{TIME}, {VALUE}".encode(), "missing_value_column", None),
    "a bad time outranks an earlier bad value": (
        make_csv(f"{NOON},x", "2025-02-30 00:00,1"),
        "bad_time",
        2,
    ),
    "a count of days": (make_csv("45723.5,1"), "bad_time", 1),
    **{f"time {text}": (make_csv(f"{text},"), "bad_time", 1) for text in BAD_TIMES},
    **{f"value {text}": (make_csv(f",{text}"), "bad_value", 1) for text in BAD_VALUES},
}
BAD_WORKBOOKS = {
    "text that is no workbook": (make_csv(), "unreadable", None),
    "cut off": (make_workbook({"a": HEADER_ROW})[:-30], "unreadable", None),
    "flipped bits": (
        make_workbook({"a": HEADER_ROW, "b": NOON_ROW}).replace(b"45723", b"45724"),
        "unreadable",
        None,
    ),
    "broken XML": (make_workbook({"a": HEADER_ROW + "<row>"}), "unreadable", None),
    "an absurd row number": (
        make_workbook({"a": f'{HEADER_ROW}<row r="{10**30}"/>'}),
        "unreadable",
        None,
    ),
    "a row number used twice": (
        make_workbook({"a": HEADER_ROW + '<row r="2"/>' * 2}),
        "unreadable",
        None,
    ),
    "sheet in another case": (make_workbook({"A": HEADER_ROW}), "missing_sheet", None),
    "header below row 1": (
        make_workbook({"a": HEADER_ROW.replace("<row>", '<row r="2">')}),
        "missing_time_column",
        None,
    ),
    "a day beyond the calendar": (
        make_workbook({"a": HEADER_ROW + NOON_ROW.replace("45723.5", "1e300")}),
        "bad_time",
        1,
    ),
    "a truth value": (
        make_workbook({"a": HEADER_ROW + '<row><c/><c t="b"><v>1</v></c></row>'}),
        "bad_value",
        1,
    ),
}
BAD_FILES = {
    case: (name, content, "a", (status, row_no))
    for name, cases in (("a.csv", BAD_CSV), ("a.xlsx", BAD_WORKBOOKS))
    for case, (content, status, row_no) in cases.items()
}
FILES = {**GOOD_FILES, **BAD_FILES}


def make_all_cases_df(spark):
    rows = [
        (i, 1, name, sheet, None, None, NOON, data)
        for i, (name, data, sheet, _) in enumerate(FILES.values())
    ]
    return create_local_dataframe(spark, rows, ARCHIVE_SCHEMA)


@pytest.fixture(scope="module")
def loaded(spark):
    """Load all cases in one job and map each case name to its report and readings."""
    result = load_exports(make_all_cases_df(spark))
    readings = result.rows.orderBy("row_no").collect()
    return {
        case: (
            report,
            [
                (row.row_no, row.ts, row.kw)
                for row in readings
                if row.file_id == report.file_id
            ],
        )
        for case, report in zip(
            FILES, result.report.orderBy("file_id").collect(), strict=True
        )
    }


@pytest.mark.parametrize("case", GOOD_FILES)
def test_valid_file_loads_expected_readings(loaded, case):
    report, readings = loaded[case]
    assert readings == FILES[case][-1]
    assert (report.status, report.bad_row_no, report.loaded_rows) == (
        "ok",
        None,
        len(readings),
    )


@pytest.mark.parametrize("case", BAD_FILES)
def test_invalid_file_reports_first_error_and_loads_no_readings(loaded, case):
    report, readings = loaded[case]
    assert (report.status, report.bad_row_no) == FILES[case][-1]
    assert (readings, report.loaded_rows, report.first_ts, report.last_ts) == (
        [],
        0,
        None,
        None,
    )


def test_uses_custom_time_format_and_missing_value_markers(spark):
    files = [
        make_csv("3/9/2025 2:15 AM,1", "3/7/2025 12:00 PM,--", "3/7/2025 8:15 PM,3"),
        make_csv(f"{NOON},1"),
    ]
    rows = [
        (file_id, 1, "a.csv", None, None, None, NOON, data)
        for file_id, data in enumerate(files)
    ]
    archive_df = create_local_dataframe(spark, rows, ARCHIVE_SCHEMA)
    result = load_exports(
        archive_df,
        ExportLayout(time_formats=("M/d/yyyy h:mm a",), missing_marks=("--",)),
    )
    expected = [(datetime(2025, 3, 7, 20, 15), 3), (datetime(2025, 3, 9, 2, 15), 1)]
    assert sorted(result.rows.select("ts", "kw").collect()) == expected
    assert result.rejected.select("file_id", "status").collect() == [(1, "bad_time")]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=8))
def test_columnar_and_row_based_csv_parsers_agree(fragments):
    def parse_csv():
        try:
            batches = export_cells.read_record_batches(
                "".join(["t,v\n", *fragments]).encode(), False, None, "t", "v"
            )
            return [record for batch in batches for record in batch.to_pylist()]
        except export_cells.FileRejectedError as exc:
            return exc.args

    columnar_result = parse_csv()
    with mock.patch.object(export_cells, "_regular_csv", return_value=None):
        assert parse_csv() == columnar_result


def test_random_file_corruption_does_not_fail_job(spark):
    rng, rows = np.random.default_rng(0), []
    for name, content, sheet, _ in [
        file for file in GOOD_FILES.values() if len(file[1]) < 10_000
    ] * 400:
        corrupted = bytearray(content)
        for offset in rng.integers(0, len(corrupted), 2):
            corrupted[offset] = rng.choice([rng.integers(256), *b'",\n\x00\xff'])
        rows.append((len(rows), 1, name, sheet, None, None, NOON, bytes(corrupted)))
    assert load_exports(
        create_local_dataframe(spark, rows, ARCHIVE_SCHEMA)
    ).report.count() == len(rows)


@pytest.mark.parametrize(
    "loads",
    [[[1], [2], [3]], [[3], [1, 2], [1, 3]]],
    ids=["in order", "shuffled and repeated"],
)
def test_merge_keeps_latest_upload_regardless_of_load_order(spark, folder, loads):
    files = {
        1: (at(0), make_csv(f"{at(0)},1", f"{at(1)},1", f"{at(1)},1.5", f"{at(2)},1")),
        2: (at(9), make_csv(f"{at(0)},", f"{at(1)},2", f"{at(2)},2")),
        3: (at(9), make_csv(f"{at(2)},3", f"{at(2)},3.5")),
    }
    archive = [
        (file_id, 1, "a.csv", None, None, None, *file)
        for file_id, file in files.items()
    ]
    readings_df = load_exports(
        create_local_dataframe(spark, archive, ARCHIVE_SCHEMA)
    ).rows
    history = ExportHistory(folder)
    for load_no, file_ids in enumerate(loads):
        history.merge(
            f"load-{load_no}", readings_df.where(readings_df.file_id.isin(file_ids))
        )
    assert sorted(history.read().select("ts", "kw").collect()) == [
        (at(0), 1),
        (at(1), 2),
        (at(2), 3),
        (at(2), 3.5),
    ]


@pytest.fixture(scope="module")
def sql(medium_tables):
    """Return a DuckDB connection with sample readings (``loaded``), scores (``scored``) and events (``found``)."""
    connection = connect_duckdb(medium_tables)
    connection.register(
        "loaded", read_archive_reference(f"{medium_tables}/export_files.parquet")
    )
    series_sql = "(SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY ts, row_no) AS seq FROM loaded)"
    connection.sql(
        f"CREATE TABLE scored AS {with_flags(with_scores(series_sql, 'file_id'), 'file_id')}"
    )
    connection.sql(f"CREATE TABLE found AS {events('scored', 'file_id')}")
    return connection


def test_hybrid_job_trains_per_file(spark, medium_tables, sql):
    points_df = exports.hybrid_export_run(spark, medium_tables)
    expected_sql = """
        SELECT file_id, row_no, ts, kw AS value, robust_z, is_anom AS z_anom FROM scored WHERE seq > 95
        QUALIFY count(*) OVER (PARTITION BY file_id) > 1"""
    assert_same_rows(
        points_df.drop("ae_error", "ae_anom", "is_anom"),
        sql.sql(expected_sql).to_arrow_table(),
    )
    for _, file_pdf in points_df.orderBy("ts", "row_no").toPandas().groupby("file_id"):
        errors = file_pdf.ae_error[~file_pdf.z_anom].to_numpy()
        fit_errors = errors[: len(errors) * 9 // 10]
        assert file_pdf.is_anom.equals(
            file_pdf.z_anom | (file_pdf.ae_error >= np.percentile(errors, 95))
        )
        assert len(fit_errors) < 1000 or fit_errors.mean() < 0.8
