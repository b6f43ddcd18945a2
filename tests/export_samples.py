"""Builders for synthetic export files, and an independent reference parser for well-formed ones."""

from __future__ import annotations

import csv
import html
import io
import re
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

TIME, VALUE = "time", "Aggregated Demand (Peak)"
SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_csv(*lines: str) -> bytes:
    return "\n".join([f"{TIME},{VALUE}", *lines]).encode()


def make_csv_series(values: Iterable[float], first_slot: int = 0) -> bytes:
    return make_csv(
        *(f"{at(slot)},{value}" for slot, value in enumerate(values, start=first_slot))
    )


def make_text_cell(text: str, cell_ref: str = "") -> str:
    ref_attr = f' r="{cell_ref}"' if cell_ref else ""
    return f'<c{ref_attr} t="inlineStr"><is><t>{text}</t></is></c>'


HEADER_ROW = f"<row>{make_text_cell(TIME)}{make_text_cell(VALUE)}</row>"


def make_workbook(
    sheets: Mapping[str, str], shared: Sequence[str] = (), from_1904: bool = False
) -> bytes:
    """Build an XLSX workbook from XML fragments for each sheet's rows and each shared string."""

    def make_rels_xml(*targets: tuple[str, str]) -> str:
        items = (
            f'Id="r{n}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{part}"'
            for n, (kind, part) in enumerate(targets)
        )
        return f"<Relationships>{''.join(f'<Relationship {item}/>' for item in items)}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    props_xml = f'<workbookPr date1904="{str(from_1904).lower()}"/>'
    sheet_rels = [("worksheet", f"/xl/tab{n}.xml") for n in range(len(sheets))]
    parts = {
        "_rels/.rels": make_rels_xml(("officeDocument", "xl/book.xml")),
        "xl/book.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{props_xml}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/book.xml.rels": make_rels_xml(
            *sheet_rels, ("sharedStrings", "strings.xml")
        ),
        "xl/strings.xml": f"<sst {SPREADSHEET_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared)}</sst>",
    }
    for n, rows in enumerate(sheets.values()):
        parts[f"xl/tab{n}.xml"] = (
            f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def read_archive_reference(path: str) -> pa.Table:
    """Parse an archive's readings using the standard library and regexes tailored to the sample files."""
    rows = []
    for file in pq.read_table(path).to_pylist():
        try:
            is_workbook = file["file_name"].lower().endswith((".xlsx", ".xls"))
            header, records = (
                _read_workbook_cells if is_workbook else _read_csv_cells
            )(file)
            columns = {name: column for column, name in header.items()}
            time_col, value_col = (
                columns[file["time_col"] or TIME],
                columns[file["value_col"] or VALUE],
            )
            parsed = [
                (
                    row_no,
                    _parse_timestamp(cells.get(time_col)),
                    _parse_value(cells.get(value_col)),
                )
                for row_no, cells in records
            ]
        except (ValueError, LookupError, csv.Error, zipfile.BadZipFile):
            continue
        metadata = {
            "is_workbook": is_workbook,
            **{name: file[name] for name in ("file_id", "meter_id", "uploaded_at")},
        }
        rows += [
            {**metadata, "row_no": row_no, "ts": ts, "kw": kw}
            for row_no, ts, kw in parsed
            if None not in (ts, kw)
        ]
    return pa.Table.from_pylist(rows)


def _read_csv_cells(file: dict) -> tuple[dict, list]:
    reader = csv.reader(
        io.StringIO(file["file_bytes"].decode("utf-8-sig"), newline=""), strict=True
    )
    header, *records = (dict(enumerate(cells)) for cells in reader if cells)
    return header, list(enumerate(records, start=1))


def _read_workbook_cells(file: dict) -> tuple[dict, list]:
    archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_entries = re.findall(
        r'<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"]
    )
    rel_ids = {html.unescape(name): rel_id for name, rel_id in sheet_entries}
    targets = dict(
        re.findall(r'Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    shared = re.findall(r"<t[^>]*>(.*?)</t>", parts["xl/sharedStrings.xml"], re.S)
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else datetime(1899, 12, 30)
    )
    sheet = parts["xl/" + targets[rel_ids[file["sheet_name"] or next(iter(rel_ids))]]]
    grid = {}
    for column, row, attrs, xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', sheet, re.S
    ):
        text = re.sub(r"<[^>]*>", "", xml)
        if 's="1"' in attrs:
            cell = epoch + timedelta(milliseconds=round(float(text) * 86_400_000))
        else:
            cell = (
                None
                if 't="e"' in attrs
                else html.unescape(shared[int(text)] if 't="s"' in attrs else text)
            )
        grid.setdefault(int(row) - 1, {})[column] = cell
    return grid.pop(0), list(grid.items())


def _is_missing(cell: str | None) -> bool:
    return cell is None or cell.strip().upper() in (
        "",
        "NA",
        "N/A",
        "#N/A",
        "NAN",
        "NULL",
    )


def _parse_timestamp(cell: str | datetime | None) -> datetime | None:
    if isinstance(cell, datetime):
        return cell
    if _is_missing(cell):
        return None
    return (
        datetime.strptime(cell.strip(), "%m/%d/%Y %H:%M")
        if "/" in cell
        else datetime.fromisoformat(cell.strip())
    )


def _parse_value(cell: str | None) -> float | None:
    return None if _is_missing(cell) else float(cell)
