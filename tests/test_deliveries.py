"""Tests for the workbook, log file and HTML page readers. All documents, including corrupt ones, are synthetic."""

import os
from datetime import date, datetime

import pytest

from moundcast.plans import intake
from moundcast.queries import deliveries, games
from moundcast.sources import log_files, pages, workbooks
from moundcast.sources.html_tables import read_tables
from moundcast.sources.xlsx import UnreadableWorkbook, read_sheets
from tests.support import documents
from tests.support.compare import assert_same_rows
from tests.support.data import DataSet, make_input_df
from tests.support.documents import (
    LOG_HEADERS,
    SCHEDULE_HEADERS,
    SCHEDULE_TITLE,
    make_html_table,
    make_log_row,
)

READERS = [
    deliveries.scan_schedule_workbooks,
    deliveries.scan_odds_workbooks,
    deliveries.validate_workbooks,
    deliveries.scan_log_files,
    deliveries.validate_log_files,
    deliveries.extract_html_tables,
    deliveries.validate_log_pages,
    deliveries.page_log_rows,
]


@pytest.mark.parametrize("query", READERS)
def test_reader_matches_reference_implementation(data, query):
    expected = data.read_plainly[query.__name__]
    assert expected
    assert_same_rows(data.run(query), expected)


def test_resolves_cell_positions_with_or_without_references():
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c/><c t="str"><f>A1</f><v>x</v></c></row>'
        '<row r="7"><c r="AB7"><v>1.50</v></c><c t="inlineStr"><is><t> y </t></is></c></row>'
    )
    content = documents.make_xlsx_package(
        {"Sheet": rows_xml}, ["<r><t>a</t></r><r><t>b</t></r><rPh><t>sound</t></rPh>"]
    )
    expected = [
        (1, {1: ("ab", False), 3: ("x", False)}),
        (7, {28: ("1.50", True), 29: (" y ", False)}),
    ]
    assert read_sheets(content, ["Sheet", "Absent"]) == {"Sheet": expected}


def test_corrupt_workbook_parses_correctly_or_raises_unreadable():
    content = documents.make_workbook({"Sheet": [["a", 1], ["b", 2]]})
    expected = read_sheets(content, ["Sheet"])
    for offset in range(len(content)):
        for corrupted in (
            content[:offset],
            content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :],
        ):
            try:
                assert read_sheets(corrupted, ["Sheet"]) == expected
            except UnreadableWorkbook:
                pass


@pytest.mark.parametrize(
    "rows", ["<row><c>", '<row><c t="s"><v>9</v></c></row>', '<row r="99999999999"/>']
)
def test_valid_archive_with_malformed_sheet_is_unreadable(rows):
    with pytest.raises(UnreadableWorkbook):
        read_sheets(documents.make_xlsx_package({"Sheet": rows}), ["Sheet"])


def test_workbook_ids_are_assigned_by_modification_time(spark, tmp_path):
    folder = tmp_path / "7" / "2025"
    folder.mkdir(parents=True)
    (folder / "notes.txt").write_text("not a workbook")
    for mtime, name in enumerate(["z.xlsx", "a.xlsx"], 1):
        row = [45748, "7:05 PM", "Otters", 3, "Herons", mtime, "Final"]
        (folder / name).write_bytes(
            documents.make_workbook({SCHEDULE_TITLE: [SCHEDULE_HEADERS, row]})
        )
        os.utime(folder / name, (mtime, mtime))
    unpacked_df = workbooks.unpack(workbooks.read_workbook_folder(spark, str(tmp_path)))
    games_df = workbooks.parse_sheet_rows(unpacked_df, workbooks.SCHEDULE_SHEET)
    actual = games_df.select(
        "workbook_id", "league_id", "season", "game_date", "home_score"
    ).collect()
    assert sorted(actual) == [
        (1, 7, 2025, date(2025, 4, 1), 1),
        (2, 7, 2025, date(2025, 4, 1), 2),
    ]


def test_log_parser_handles_unbalanced_quotes_and_large_fields(spark):
    long_field = '"' + 'a,""\n' * 100_000 + '"'
    content = f'Opp,Date,ER\n5" rain,2025-04-01,1\n{long_field},2025-04-02,2\n"never closed,2025-04-03,3\n'
    files_df = make_input_df(
        spark, "log_files", [{"path": "starters/2025/A.csv", "content": content}]
    )
    assert sorted(
        log_files.parse_file_outings(files_df).select("record_no", "er").collect()
    ) == [(1, 1), (2, 2)]


def test_one_malformed_sheet_makes_workbook_unreadable_for_all_readers(spark, tmp_path):
    headers = "".join(f'<c t="str"><v>{header}</v></c>' for header in SCHEDULE_HEADERS)
    sheets = {
        SCHEDULE_TITLE: f"<row>{headers}</row><row><c><v>45748</v></c></row>",
        documents.ODDS_TITLE: "<row>",
    }
    workbook = {
        "workbook_id": 1,
        "league_id": 1,
        "season": 2025,
        "file_name": "a",
        "content": documents.make_xlsx_package(sheets),
    }
    dataset = DataSet.write(spark, tmp_path, {"workbooks": [workbook]})
    assert [
        (row.status, row.data_rows) for row in dataset.run(READERS[2]).collect()
    ] == [("unreadable", 0)] * 2
    assert all(
        dataset.run(query).isEmpty()
        for query in (*READERS[:2], games.merge_schedule_updates)
    )


def test_handles_unclosed_cells_and_oversized_character_references():
    expected = [([("A", 1), ("B", 1)], [[("1", 1), ("2", 1)]])]
    assert read_tables("<table><tr><th>A<th>B<tr><td>1<td colspan=0>2") == expected
    assert read_tables(f"<table><tr><td>&#{'9' * 5000};") == [
        (None, [[(f"&#{'9' * 5000};", 1)]])
    ]


@pytest.mark.parametrize(
    "page",
    [
        '<a title="<!--"></a><table><tr><td>x</td></tr></table><!-- -->',
        '<a title="<table>"></a><table><tr><td>x</td></tr></table>',
        "<table><tr><td><a title='<table><tr><td>tip</td></tr></table>'>x</a></td></tr></table>",
        '<table><tr><td title="a colspan=3">x<script>"<td>y"</script></td></tr></table>',
    ],
)
def test_ignores_markup_inside_attributes(page):
    assert read_tables(page) == [(None, [[("x", 1)]])]


def test_colspans_are_fully_expanded_or_quarantined_without_dropping_outings(
    spark, tmp_path
):
    layout_html = (
        f"<table><tr><td colspan=1500>x<td>y<tr><td colspan={'9' * 5000}>z</table>"
    )
    log_html = make_html_table(
        ["", *LOG_HEADERS], [["", *make_log_row("2025-04-01", ER=7)]]
    )
    log_html = log_html.replace("<th></th>", f"<th colspan={10**30}></th>").replace(
        "<td></td>", f"<td colspan={10**30}></td>"
    )
    pages_df = make_input_df(
        spark, "player_pages", [{"page_id": 1, "html": layout_html + log_html}]
    )
    rows = sorted(intake.extract_tables(pages_df, str(tmp_path)).collect())
    assert [row.cells for row in rows] == [["x"] * 1500 + ["y"], None, None]
    assert sorted(
        spark.read.parquet(f"{tmp_path}/quarantine/table_rows").collect()
    ) == [(1, 0, 1), (1, 1, 0)]
    assert [
        row.er
        for row in pages.extract_page_outings(pages.parse_page_logs(pages_df)).collect()
    ] == [7]


def test_selects_first_valid_game_log_table(spark):
    days = ["2025-04-01", "April", "4/30/2025", "2025-05-02*"]
    tables = [
        make_html_table(None, [make_log_row("2025-03-01")]),
        make_html_table(LOG_HEADERS[:5], [make_log_row("2025-03-02")[:5]]),
        make_html_table(LOG_HEADERS, [make_log_row("Career")]),
        make_html_table(
            ["", *LOG_HEADERS],
            [["", *make_log_row(day, ER=i)] for i, day in enumerate(days)],
        ),
        make_html_table(LOG_HEADERS, [make_log_row("2025-03-03")]),
    ]
    page = {
        "page_id": 1,
        "url": "u",
        "fetched_at": datetime(2025, 6, 1),
        "html": "".join(tables),
    }
    logs_df = pages.parse_page_logs(make_input_df(spark, "player_pages", [page]))
    assert pages.build_page_report(logs_df).collect() == [(1, "ok", 3, 2, 2)]
    outings_df = pages.extract_page_outings(logs_df, "row_idx").select(
        "row_idx", "game_date", "er"
    )
    assert outings_df.collect() == [(0, date(2025, 4, 1), 0), (3, date(2025, 5, 2), 3)]


@pytest.mark.parametrize(
    ("job", "table", "kind", "key"),
    [
        (intake.check_workbooks, "workbooks", "workbooks", "workbook_id"),
        (intake.check_log_files, "log_files", "log_files", "path"),
        (intake.check_pages, "player_pages", "pages", "page_id"),
    ],
)
def test_inputs_without_valid_data_are_quarantined(
    spark, awkward, tmp_path, job, table, kind, key
):
    report = job(awkward.tables[table], str(tmp_path)).collect()
    rejected = {row[key] for row in report} - {
        row[key] for row in report if row.status == "ok"
    }
    assert rejected
    assert sorted(
        row[key]
        for row in spark.read.parquet(f"{tmp_path}/quarantine/{kind}").collect()
    ) == sorted(rejected)
