"""Builders for test workbooks, HTML pages and log files. All content is synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape

SCHEDULE_TITLE = "As-Played Schedule"
ODDS_TITLE = "Betting Odds"
_DATE_TIME_HEADERS = ["Date", "Start Time (EDT)"]
SCHEDULE_HEADERS = (
    _DATE_TIME_HEADERS
    + "Away,Away Score,Home,Home Score,Status,Away Starter,Home Starter,Save".split(",")
)
ODDS_HEADERS = (
    _DATE_TIME_HEADERS
    + "Away,Home,O/U,Over,Under,Away ML,Home ML,Home RL Spread,RL Away,RL Home".split(
        ","
    )
)
LOG_HEADERS = "Date,Lg,Team,Opp,Dec,IP,GS,H,R,ER,HR,BB,SO,HBP,BF,NP,Str".split(",")

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def _make_relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    elements = (
        f'<Relationship Id="r{n}" Type="{_DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{"".join(elements)}</Relationships>'


def make_xlsx_package(
    sheet_data: Mapping[str, str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an XLSX file from the raw XML of each sheet's rows and each shared string."""
    sheets_xml = "".join(
        f'<sheet name="{title}" sheetId="{n + 1}" r:id="r{n}"/>'
        for n, title in enumerate(sheet_data)
    )
    relationships = [
        ("worksheet", f"worksheets/s{n}.xml") for n in range(len(sheet_data))
    ]
    parts = {
        "_rels/.rels": _make_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _make_relationships_xml(
            [*relationships, ("sharedStrings", "/xl/sharedStrings.xml")]
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
    }
    for (_, path), rows_xml in zip(relationships, sheet_data.values()):
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def make_workbook(sheets: Mapping[str, Sequence[Sequence]]) -> bytes:
    """Build an XLSX file from rows. None omits a cell; strings cycle by row through inline, shared and rich text."""
    shared_strings = []

    def make_cell_xml(row_number: int, column_index: int, value: object) -> str:
        ref_attr = f'r="{ascii_uppercase[column_index]}{row_number}"'
        if not isinstance(value, str):
            return "" if value is None else f"<c {ref_attr}><v>{value}</v></c>"
        if row_number % 3 == 0:
            return f'<c {ref_attr} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        rich_text = f"<r><t>{escape(value[:2])}</t></r><r><rPr><b/></rPr><t>{escape(value[2:])}</t></r>"
        shared_strings.append(
            rich_text if row_number % 3 == 1 else f"<t>{escape(value)}</t>"
        )
        return f'<c {ref_attr} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def make_row_xml(row_number: int, values: Sequence) -> str:
        return f'<row r="{row_number}">{"".join(make_cell_xml(row_number, index, value) for index, value in enumerate(values))}</row>'

    sheet_data = {
        title: "".join(make_row_xml(n, values) for n, values in enumerate(rows, 1))
        for title, rows in sheets.items()
    }
    return make_xlsx_package(sheet_data, shared_strings)


def make_log_row(
    day: str, headers: Sequence[str] = LOG_HEADERS, **values: object
) -> list[str]:
    """Return the cells for one outing; unspecified values default to 1."""
    return [str({"Date": day, **values}.get(header, 1)) for header in headers]


def make_html_table(
    headers: Sequence[str] | None, rows: Sequence[Sequence[str]]
) -> str:
    head = (
        f"<thead><tr>{''.join(f'<th>{header}</th>' for header in headers)}</tr></thead>"
        if headers
        else ""
    )
    body = "\n".join(
        f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>" for row in rows
    )
    return f'<table class="grid">{head}<tbody>{body}</tbody></table>'


def make_page_url(slug: str, season: int = 2025) -> str:
    return f"https://stats.example/player/{slug}?stats=gamelogs&season={season}"
