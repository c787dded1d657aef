"""Queries that read and validate the raw inputs: workbooks, log files and player pages."""

from pyspark.sql import DataFrame, SparkSession

from moundcast.operators.tasks import repartition_small_scan
from moundcast.plans import intake
from moundcast.sources import log_files, pages, workbooks
from moundcast.sources.tables import Tables
from moundcast.storage.scratch import scratch_folder


def _scan_sheets(tables: Tables, sheet: workbooks.Sheet) -> DataFrame:
    return workbooks.parse_sheet_rows(
        workbooks.unpack(tables["workbooks"], [sheet]), sheet
    )


def scan_schedule_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows from the schedule sheets of all workbooks, each with its workbook ID and row number."""
    return _scan_sheets(Tables(spark, data_dir), workbooks.SCHEDULE_SHEET)


def scan_odds_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from the odds sheets of all workbooks. Prices are strings regardless of the source cell type."""
    return _scan_sheets(Tables(spark, data_dir), workbooks.ODDS_SHEET)


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which workbook sheets are valid, why the others were rejected, and which version is current."""
    return intake.check_workbooks(
        Tables(spark, data_dir)["workbooks"], scratch_folder(spark, "intake")
    )


def scan_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated records from all per-pitcher CSV logs, parsing each file with its own header."""
    return log_files.parse_file_outings(
        repartition_small_scan(Tables(spark, data_dir)["log_files"])
    )


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log file's validity, missing columns and number of dated records."""
    return intake.check_log_files(
        Tables(spark, data_dir)["log_files"], scratch_folder(spark, "intake")
    )


def extract_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all HTML table rows from the stored pages as headers and cells."""
    return intake.extract_tables(
        Tables(spark, data_dir)["player_pages"], scratch_folder(spark, "intake")
    )


def validate_log_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which table on each stored page is its game log, or why the page has no valid one."""
    return intake.check_pages(
        Tables(spark, data_dir)["player_pages"], scratch_folder(spark, "intake")
    )


def page_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed outings from the game log of every stored page, without deduplicating repeated fetches."""
    page_logs = pages.parse_page_logs(
        repartition_small_scan(Tables(spark, data_dir)["player_pages"])
    )
    return pages.extract_page_outings(
        page_logs, "page_id", "row_idx", "url", "fetched_at"
    )
