"""Tests for selecting one time format per export from a configured list, using synthetic files."""

from datetime import datetime

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from meterwatch.functions.cells import parse_time
from meterwatch.queries.exports import MIXED_FORMAT_LAYOUT, load_exports_with_formats
from meterwatch.session import create_local_dataframe
from meterwatch.sources.exports import ARCHIVE_SCHEMA, load_exports
from tests.export_samples import (
    HEADER_ROW,
    make_csv,
    read_archive_reference,
    make_text_cell,
    make_workbook,
)
from tests.support import assert_same_rows

SERIAL_DATE_ROW = "<row><c><v>45723.5</v></c><c><v>7</v></c></row>"
TEXT_DATE_ROW = f"<row>{make_text_cell('13/3/2025 1:00')}<c><v>7</v></c></row>"

# Case name -> (file content, expected format number, expected timestamps).
ACCEPTED_CASES = {
    "seconds": (make_csv("2025-03-09 02:15:30,1"), 1, ["2025-03-09 02:15:30"]),
    "a T": (make_csv("2025-03-07T08:15:00,1"), 2, ["2025-03-07 08:15"]),
    "marks": (
        make_csv("2025-03-07 08:15,1", "2025-03-07 08:30, Err ", "TOTAL,1"),
        3,
        ["2025-03-07 08:15"],
    ),
    "dates": (make_csv("2025-03-07,1", "2025-03-07,1"), 4, ["2025-03-07"] * 2),
    "the month first": (make_csv("3/7/2025 8:15,1"), 5, ["2025-03-07 08:15"]),
    "slashes and seconds": (
        make_csv("03/07/2025 08:15:01,1"),
        6,
        ["2025-03-07 08:15:01"],
    ),
    "half days": (
        make_csv("3/7/2025 12:05 am,1", "3/7/2025 1:05 Pm,1"),
        7,
        ["2025-03-07 00:05", "2025-03-07 13:05"],
    ),
    "a later record decides": (
        make_csv("3/7/2025 0:00,1", "13/7/2025 0:00,1"),
        8,
        ["2025-07-03", "2025-07-13"],
    ),
    "a dropped record decides": (
        make_csv("13/7/2025 0:00,NA", "3/7/2025 0:00,1"),
        8,
        ["2025-07-03"],
    ),
    "serial dates": (
        make_workbook({"a": HEADER_ROW + SERIAL_DATE_ROW}),
        None,
        ["2025-03-07 12:00"],
    ),
    "both kinds": (
        make_workbook({"a": HEADER_ROW + SERIAL_DATE_ROW + TEXT_DATE_ROW}),
        8,
        ["2025-03-07 12:00", "2025-03-13 01:00"],
    ),
}
# Case name -> (file content, expected status, row number of the invalid record).
REJECTED_CASES = {
    "two formats": (
        make_csv("2025-03-07 08:15,1", "2025-03-07 08:30:00,1"),
        "bad_time",
        2,
    ),
    "both orders": (
        make_csv("13/7/2025 0:00,1", "1/1/2025 0:00,1", "7/13/2025 0:00,"),
        "bad_time",
        3,
    ),
    "a fraction": (make_csv("2025-03-07 08:15:00.5,1"), "bad_time", 1),
    "a small t": (make_csv("2025-03-07t08:15:00,1"), "bad_time", 1),
    "three digits": (make_csv("003/7/2025 8:15,1"), "bad_time", 1),
    "no such day": (make_csv("2025-02-29,1"), "bad_time", 1),
    "hour 24": (make_csv("2025-03-07 24:00,1"), "bad_time", 1),
    "hour 0 of a half day": (make_csv("3/7/2025 0:15 AM,1"), "bad_time", 1),
    "more than a mark": (make_csv("2025-03-07,ERROR"), "bad_value", 1),
}
CASES = [*ACCEPTED_CASES, *REJECTED_CASES]


@pytest.fixture(scope="module")
def loaded(spark):
    contents = [case[0] for case in (ACCEPTED_CASES | REJECTED_CASES).values()]
    files = [
        (
            file_id,
            1,
            "a.xlsx" if data.startswith(b"PK") else "a.csv",
            None,
            None,
            None,
            None,
            data,
        )
        for file_id, data in enumerate(contents)
    ]
    result = load_exports(
        create_local_dataframe(spark, files, ARCHIVE_SCHEMA), MIXED_FORMAT_LAYOUT
    )
    rows = result.rows.orderBy("row_no").collect()
    return {
        CASES[report.file_id]: (
            report,
            [(row.format_no, row.ts) for row in rows if row.file_id == report.file_id],
        )
        for report in result.report.collect()
    }


@pytest.mark.parametrize("case", ACCEPTED_CASES)
def test_uses_first_format_matching_all_records(loaded, case):
    (report, rows), (_, format_no, iso_strings) = loaded[case], ACCEPTED_CASES[case]
    timestamps = list(map(datetime.fromisoformat, iso_strings))
    assert rows == [(format_no, ts) for ts in timestamps]
    assert (report.format_no, report.first_ts, report.last_ts) == (
        format_no,
        min(timestamps),
        max(timestamps),
    )


@pytest.mark.parametrize("case", REJECTED_CASES)
def test_rejects_file_when_no_single_format_matches(loaded, case):
    report, rows = loaded[case]
    assert (report.status, report.bad_row_no, report.format_no, rows) == (
        *REJECTED_CASES[case][1:],
        None,
        [],
    )


@pytest.mark.parametrize(
    "pattern, text",
    [
        ("d MMM yy HH.mm[.ss]", "7 Mar 25 08.00"),
        ("yyyyMMdd (H 'o''clock')", "20250307 (8 o'clock)"),
        ("dd.MM.yyyy HH:mm:ss,SSS", "07.03.2025 08:00:00,000"),
    ],
)
def test_parse_time_supports_month_names_quotes_and_optional_sections(
    spark, pattern, text
):
    assert spark.range(1).select(parse_time(F.lit(text), pattern)).first()[
        0
    ] == datetime(2025, 3, 7, 8)


def test_sample_file_readings_match_reference_parser(spark, medium_tables, outputs):
    reference = read_archive_reference(f"{medium_tables}/export_files.parquet")
    readings_df = load_exports_with_formats(spark, medium_tables).drop("format_no")
    matched_df = readings_df.where(
        readings_df.file_id.isin(pc.unique(reference["file_id"]).to_pylist())
    )
    assert_same_rows(matched_df, reference.select(readings_df.columns))
    assert (
        (outputs / "exports" / "rejected")
        .read_table()
        .join(readings_df, "file_id")
        .isEmpty()
    )
