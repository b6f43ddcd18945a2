"""Extract the raw time and value cells from a single export file. Type conversion is left to Spark.

Spark's CSV source is unsuitable here: each file has its own header, records need row numbers, and corrupt files
must be distinguished from empty ones. Spark has no built-in source for workbooks.
"""

from __future__ import annotations

import codecs
import csv
import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import chain, islice
from typing import NamedTuple
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv

UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
MISSING_TIME_COLUMN = "missing_time_column"
MISSING_VALUE_COLUMN = "missing_value_column"
FILE_ERROR_STATUSES = (
    UNREADABLE,
    MISSING_SHEET,
    MISSING_TIME_COLUMN,
    MISSING_VALUE_COLUMN,
)

# Exceptions raised by the standard library's decoders on corrupt input.
CORRUPT_FILE_ERRORS = (
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# A lone surrogate cannot occur in valid UTF-8, so it is an unambiguous end-of-input marker.
EOF_SENTINEL = "\ud800"
ROW_NUMBER_LIMIT = 1 << 63
VALID_QUOTING_PATTERN = re.compile(
    rb'(?:[^"]++|(?<![^,\r\n])"(?:[^"]++|"")*+"(?![^,\r\n]))*+'
)
CELL_COLUMN_PATTERN = re.compile(r"[A-Z]*")

RECORD_SCHEMA = pa.schema(
    dict(
        row_no=pa.int64(),
        time_cell=pa.string(),
        date_system=pa.int32(),
        value_cell=pa.string(),
    )
)
RECORD_BATCH_ROWS = 20_000


class FileRejectedError(Exception):
    """Raised when a file cannot be loaded. The only argument is its error status."""


class Record(NamedTuple):
    """The time and value cells of a data row. ``date_system`` is 1900 or 1904 if the time is an Excel serial date."""

    row_no: int
    time_cell: str | None
    date_system: int | None
    value_cell: str | None


def read_record_batches(
    content: bytes, is_workbook: bool, sheet_name: str | None, *columns: str
) -> Iterator[pa.RecordBatch]:
    """Yield a file's time and value ``columns`` as batches with ``RECORD_SCHEMA``.

    Raises ``FileRejectedError`` for an invalid file, possibly after some batches have been yielded.
    """
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))
    try:
        if not is_workbook and (table := _regular_csv(content, columns)) is not None:
            yield from table.to_batches(RECORD_BATCH_ROWS)
            return
        records = (
            _read_workbook_records(content, sheet_name, *columns)
            if is_workbook
            else _read_csv_records(content, *columns)
        )
        while batch := list(islice(records, RECORD_BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*batch))), schema=RECORD_SCHEMA)
    except CORRUPT_FILE_ERRORS as error:
        raise FileRejectedError(UNREADABLE) from error


def _regular_csv(content: bytes, columns: tuple[str, ...]) -> pa.Table | None:
    """Parse a well-formed CSV file with Arrow's columnar reader.

    Returns None for ragged rows, irregular quoting or a missing column; the caller falls back to ``_read_csv_records``.
    """
    content = content.removeprefix(codecs.BOM_UTF8)
    header = next(
        filter(None, csv.reader(io.StringIO(content.decode(), newline=""))), []
    )
    if not set(columns) <= set(header) or not VALID_QUOTING_PATTERN.fullmatch(content):
        return None
    field_names = list(map(str, range(len(header))))
    time_field, value_field = (field_names[header.index(column)] for column in columns)
    column_types = dict.fromkeys((time_field, value_field), pa.string())
    try:
        cells = arrow_csv.read_csv(
            pa.BufferReader(content),
            arrow_csv.ReadOptions(column_names=field_names, use_threads=False),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=column_types, include_columns=list(column_types)
            ),
        )[1:]
    except pa.ArrowInvalid:
        return None
    row_no = np.arange(len(cells)) + 1
    date_system = pa.nulls(len(cells), pa.int32())
    return pa.table(
        [row_no, cells[time_field], date_system, cells[value_field]],
        schema=RECORD_SCHEMA,
    )


def _read_csv_records(
    content: bytes, time_col: str, value_col: str
) -> Iterator[Record]:
    """Yield the data records of a UTF-8 encoded RFC 4180 file, skipping empty lines."""
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    rows = _read_until_sentinel(csv.reader(chain(lines, ["\n", EOF_SENTINEL])))
    header = next(rows, None)
    if header is None:
        raise FileRejectedError(UNREADABLE)
    time_idx, value_idx = _find_columns(
        dict(enumerate(header)), time_col, value_col, rows
    )
    for row_no, row in enumerate(rows, start=1):
        cells = dict(enumerate(row))
        yield Record(row_no, cells.get(time_idx), None, cells.get(value_idx))


def _read_until_sentinel(rows: Iterator[list[str]]) -> Iterator[list[str]]:
    """Yield non-empty rows up to the sentinel. A sentinel inside a field means an unclosed quote and rejects the file."""
    for row in filter(None, rows):
        if row == [EOF_SENTINEL]:
            break
        if EOF_SENTINEL in row[-1]:
            raise FileRejectedError(UNREADABLE)
        yield row


def _read_workbook_records(
    content: bytes, sheet_name: str | None, time_col: str, value_col: str
) -> Iterator[Record]:
    """Yield the records below the header of an XLSX sheet. Defaults to the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if archive.testzip() is not None:
            raise FileRejectedError(UNREADABLE)
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        rels = _read_relationships(archive, workbook_part)
        sheets = workbook.iterfind("{*}sheets/{*}sheet")
        sheet = next(
            (
                candidate
                for candidate in sheets
                if sheet_name in (None, candidate.get("name"))
            ),
            None,
        )
        if sheet is None:
            raise FileRejectedError(MISSING_SHEET)
        uses_1904_dates = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        strings_part = rels.get("sharedStrings")
        shared = (
            [
                _extract_text(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
            if strings_part
            else []
        )

        rel_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]
        rows = _iter_sheet_rows(archive, rels[rel_id], shared)
        row_no, first_row = next(rows, (0, {}))
        header = (
            {col_idx: text for col_idx, (text, _) in sorted(first_row.items())}
            if row_no == 1
            else {}
        )
        time_idx, value_idx = _find_columns(header, time_col, value_col, rows)
        for row_no, cells in rows:
            time_cell, is_number = cells.get(time_idx, (None, False))
            date_system = (1904 if uses_1904_dates else 1900) if is_number else None
            yield Record(
                row_no - 1,
                time_cell,
                date_system,
                cells.get(value_idx, (None, False))[0],
            )


def _find_columns(
    header: Mapping[int, str | None],
    time_col: str,
    value_col: str,
    remaining_rows: Iterator,
) -> list[int]:
    index_by_name = {name: col_idx for col_idx, name in reversed(header.items())}
    for name, status in (
        (time_col, MISSING_TIME_COLUMN),
        (value_col, MISSING_VALUE_COLUMN),
    ):
        if name not in index_by_name:
            # Consume the remaining rows first: corruption takes precedence over a missing column.
            for _ in remaining_rows:
                pass
            raise FileRejectedError(status)
    return [index_by_name[time_col], index_by_name[value_col]]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements matching ``tag`` to avoid loading a large part's full XML tree into memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _iter_sheet_rows(
    archive: zipfile.ZipFile, part: str, shared: list[str]
) -> Iterator[tuple[int, dict]]:
    """Yield each row's number and cells by column index. A row or cell with no reference follows the previous one."""
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        prev_row_no = row_no
        row_no = int(row.get("r", row_no + 1))
        col_idx = 0
        cells = {}
        if not prev_row_no < row_no < ROW_NUMBER_LIMIT:
            raise FileRejectedError(UNREADABLE)
        for cell in row:
            letters = CELL_COLUMN_PATTERN.match(cell.get("r", ""))[0]
            col_idx = (
                reduce(
                    lambda acc, letter: acc * 26 + ord(letter) - ord("@"), letters, 0
                )
                or col_idx + 1
            )
            cells[col_idx] = _parse_cell(cell, shared)
        yield row_no, cells


def _parse_cell(
    cell: ElementTree.Element, shared: list[str]
) -> tuple[str | None, bool]:
    """Return a cell's value as text, and whether it is stored as a number."""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(cell.tag.removesuffix("c") + "v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is"))), False
    if not raw_value or cell_type == "e":
        return None, False
    if cell_type == "s":
        return shared[int(raw_value)], False
    if cell_type == "b":
        return "FALSE" if raw_value == "0" else "TRUE", False
    return raw_value, cell_type == "n"


def _extract_text(element: ElementTree.Element) -> str:
    return "".join(
        node.text or ""
        for node in (*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t"))
    )
