"""Reference readers that parse one file at a time with the standard library, used to verify the Spark readers."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, timedelta
from html.parser import HTMLParser
from xml.etree import ElementTree

from tests.support.documents import (
    ODDS_HEADERS,
    ODDS_TITLE,
    SCHEDULE_HEADERS,
    SCHEDULE_TITLE,
)

_REQUIRED_HEADERS = ("Date", "IP", "ER", "SO", "BB", "HR", "H", "GS")
_SCHEDULE_COLUMNS = "game_date start_time away away_score home home_score status away_starter home_starter save"
_ODDS_COLUMNS = "game_date start_time away home ou_line over_odds under_odds away_ml home_ml home_rl_spread rl_away rl_home"
_SHEET_SPECS = {
    "schedule": (
        SCHEDULE_TITLE,
        dict(zip(_SCHEDULE_COLUMNS.split(), SCHEDULE_HEADERS)),
    ),
    "odds": (ODDS_TITLE, dict(zip(_ODDS_COLUMNS.split(), ODDS_HEADERS))),
}

Results = dict[str, list[dict]]


def _parse_leading_date(text: str | None) -> date | None:
    match = re.match(r"(\d{4})-(\d\d)-(\d\d)", text or "", re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def _parse_outing(headers: list[str], cells: list[str]) -> dict | None:
    cells_by_header = dict(reversed(list(zip(headers, cells + [""] * len(headers)))))
    outing = {"game_date": _parse_leading_date(cells_by_header.get("Date"))}
    for header in _REQUIRED_HEADERS[1:]:
        text = cells_by_header.get(header, "")
        value = float(text) if re.fullmatch(r"\d+(\.\d+)?", text, re.ASCII) else None
        if header != "IP" and value is not None:
            value = int(value) if value.is_integer() else None
        outing[header.lower()] = value
    return outing if outing["game_date"] else None


def read_log_files(files: list[dict]) -> Results:
    outings, report = [], []
    for file in files:
        match = re.fullmatch(r"starters/([0-9]{4})/([A-Za-z0-9_-]+)\.csv", file["path"])
        text = (file["content"] or "").removeprefix("\ufeff")
        csv_rows = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
        status = "empty" if match else "bad_path"
        summary = {
            "status": status,
            "records": 0,
            "dated_records": 0,
            "missing_columns": None,
        }
        if match and csv_rows:
            headers, *records = csv_rows
            log_key = {"pitcher_key": match[2], "season": int(match[1])}
            parsed = {
                record_no: _parse_outing(headers, record)
                for record_no, record in enumerate(records, 1)
            }
            dated_rows = [
                log_key | {"record_no": record_no} | outing
                for record_no, outing in parsed.items()
                if outing
            ]
            outings += dated_rows
            status = (
                "no_date_column"
                if "Date" not in headers
                else "ok" if dated_rows else "no_dated_rows"
            )
            missing_columns = ",".join(
                header for header in _REQUIRED_HEADERS if header not in headers
            )
            summary = dict(
                zip(summary, (status, len(records), len(dated_rows), missing_columns))
            )
        report.append({"path": file["path"]} | summary)
    return {"scan_log_files": outings, "validate_log_files": report}


class _TableParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.tables, self.text, self.span = [], "", 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            self.text, self.span = "", int(dict(attrs).get("colspan", 1))

    def handle_data(self, data: str) -> None:
        self.text += data

    def handle_endtag(self, tag: str) -> None:
        if tag in ("td", "th"):
            self.tables[-1][-1] += [(tag, " ".join(self.text.split()))] * self.span


def _parse_html_tables(html: str) -> list[tuple[list[str] | None, list[list[str]]]]:
    parser = _TableParser()
    parser.feed(html)
    tables = []
    for table in parser.tables:
        rows = [[text for _, text in row] for row in table]
        tables.append(
            (
                (
                    rows.pop(0)
                    if table and {tag for tag, _ in table[0]} == {"th"}
                    else None
                ),
                rows,
            )
        )
    return tables


def _is_game_log_table(headers: list[str] | None, rows: list[list[str]]) -> bool:
    named_indices = [
        index
        for index, header in enumerate(headers or [])
        if header and "Unnamed" not in header
    ]
    date_pattern = re.compile(r"\d{4}-\d\d-\d\d|\d/\d\d?/\d{4}|2025")
    return len(named_indices) == 17 and any(
        len(row) > named_indices[0] and date_pattern.search(row[named_indices[0]])
        for row in rows
    )


def read_pages(pages: list[dict]) -> Results:
    table_rows, report, outings = [], [], []
    for page in pages:
        page_key, tables = {"page_id": page["page_id"]}, _parse_html_tables(
            page["html"] or ""
        )
        for table_idx, (headers, rows) in enumerate(tables):
            for row_idx, row in enumerate(rows):
                table_rows.append(
                    page_key
                    | {
                        "table_idx": table_idx,
                        "row_idx": row_idx,
                        "headers": headers,
                        "cells": row,
                    }
                )
        log_table_idx = next(
            (
                table_idx
                for table_idx, table in enumerate(tables)
                if _is_game_log_table(*table)
            ),
            None,
        )
        headers, rows = ([], []) if log_table_idx is None else tables[log_table_idx]
        fetch_metadata = {"url": page["url"], "fetched_at": page["fetched_at"]}
        parsed = {
            row_idx: _parse_outing(headers, row) for row_idx, row in enumerate(rows)
        }
        dated_rows = [
            page_key | {"row_idx": row_idx} | fetch_metadata | outing
            for row_idx, outing in parsed.items()
            if outing
        ]
        outings += dated_rows
        failures = {
            "fetch_failed": page["html"] is None,
            "no_log_table": log_table_idx is None,
            "no_date_column": "Date" not in headers,
            "no_dated_rows": not dated_rows,
        }
        status = next((name for name, failed in failures.items() if failed), "ok")
        counts = {
            "dated_rows": len(dated_rows),
            "other_rows": len(rows) - len(dated_rows),
        }
        report.append(
            page_key | {"status": status, "table_idx": log_table_idx} | counts
        )
    return {
        "extract_html_tables": table_rows,
        "validate_log_pages": report,
        "page_log_rows": outings,
    }


def _read_sheet_cells(
    content: bytes | None,
) -> dict[str, dict[int, dict[str, tuple[str, bool]]]] | None:
    """Return each sheet's non-empty cells by row number and column letter, or None for an invalid workbook."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in parts["xl/_rels/workbook.xml.rels"]
        }
    except (zipfile.BadZipFile, ElementTree.ParseError, KeyError):
        return None
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    cells_by_sheet = {}
    for sheet in parts["xl/workbook.xml"].findall(".//{*}sheet"):
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        sheet_cells = cells_by_sheet[sheet.get("name")] = defaultdict(dict)
        for cell in parts[f"xl/{targets[rel_id]}"].findall(".//{*}c"):
            text = "".join(cell.itertext())
            if text := shared_strings[int(text)] if cell.get("t") == "s" else text:
                sheet_cells[int(cell.get("r")[1:])][cell.get("r")[0]] = (
                    text,
                    cell.get("t") is None,
                )
    return cells_by_sheet


def _parse_cell_value(column: str, text: str | None, is_number: bool) -> object:
    if column == "game_date":
        if is_number:
            return date(1899, 12, 30) + timedelta(int(float(text)))
        return _parse_leading_date(text) if text and len(text) == 10 else None
    if column.endswith("_score"):
        return int(float(text)) if is_number and float(text).is_integer() else None
    if column in ("ou_line", "home_rl_spread"):
        return float(text) if is_number else None
    return text


def read_workbooks(workbooks: list[dict]) -> Results:
    results = {
        "scan_schedule_workbooks": [],
        "scan_odds_workbooks": [],
        "validate_workbooks": [],
    }
    current_summaries = {}
    for workbook in sorted(workbooks, key=lambda workbook: workbook["workbook_id"]):
        cells_by_sheet = _read_sheet_cells(workbook["content"])
        league_season = {name: workbook[name] for name in ("league_id", "season")}
        for sheet, (title, headers) in _SHEET_SPECS.items():
            rows = dict((cells_by_sheet or {}).get(title, {}))
            column_letters = {
                text: letter for letter, (text, _) in reversed(rows.pop(1, {}).items())
            }
            has_required_columns = set(headers.values()) <= set(column_letters)
            status = (
                "unreadable"
                if cells_by_sheet is None
                else "no_sheet" if title not in cells_by_sheet else "missing_columns"
            )
            summary = {
                "workbook_id": workbook["workbook_id"],
                "sheet": sheet,
                **league_season,
                "file_name": workbook["file_name"],
            }
            summary |= {"status": status, "data_rows": 0, "is_current": False}
            results["validate_workbooks"].append(summary)
            if has_required_columns:
                summary |= {"status": "ok", "data_rows": len(rows)}
                current_summaries[sheet, *league_season.values()] = summary
                for row_number, row in rows.items():
                    cells = {
                        name: row.get(column_letters[header], (None, False))
                        for name, header in headers.items()
                    }
                    values = {
                        name: _parse_cell_value(name, *cell)
                        for name, cell in cells.items()
                    }
                    row_key = {
                        "workbook_id": workbook["workbook_id"],
                        "sheet_row": row_number,
                    }
                    results[f"scan_{sheet}_workbooks"].append(
                        row_key | league_season | values
                    )
    for summary in current_summaries.values():
        summary["is_current"] = True
    return results
