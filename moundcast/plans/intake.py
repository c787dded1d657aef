"""Validate raw inputs. Each job returns a report on every input and lists rejected ones under ``quarantine/``."""

from pyspark.sql import DataFrame

from moundcast.operators.tasks import repartition_small_scan
from moundcast.sources.log_files import build_file_report, get_rejected_files
from moundcast.sources.pages import (
    CURRENT_SEASON,
    parse_page_logs,
    build_page_report,
    get_rejected_pages,
    table_rows,
)
from moundcast.sources.workbooks import (
    build_sheet_report,
    unpack,
    get_unusable_workbooks,
)
from moundcast.storage.scratch import materialize
from moundcast.storage.stages import publish


def check_workbooks(workbooks: DataFrame, output: str) -> DataFrame:
    """Report which workbook sheets are valid and current, and quarantine workbooks with no valid sheet."""
    sheets = materialize(unpack(workbooks, with_rows=False))
    publish(get_unusable_workbooks(sheets), output, "quarantine/workbooks")
    return build_sheet_report(sheets)


def check_log_files(log_files: DataFrame, output: str) -> DataFrame:
    """Report each log file's validity and missing columns, and quarantine files that yield no outings."""
    report = materialize(build_file_report(repartition_small_scan(log_files)))
    publish(get_rejected_files(report), output, "quarantine/log_files")
    return report


def check_pages(
    player_pages: DataFrame, output: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Report which table on each page is its game log, and quarantine pages without a valid one."""
    pages = materialize(
        parse_page_logs(repartition_small_scan(player_pages), season).drop(
            "headers", "positions", "outings"
        )
    )
    publish(get_rejected_pages(pages), output, "quarantine/pages")
    return build_page_report(pages)


def extract_tables(player_pages: DataFrame, output: str) -> DataFrame:
    """Extract every table row of every page as headers and cells, and quarantine rows too large to expand."""
    rows = materialize(table_rows(repartition_small_scan(player_pages)))
    publish(
        rows.filter("too_large").select("page_id", "table_idx", "row_idx"),
        output,
        "quarantine/table_rows",
    )
    return rows.drop("too_large")
