"""Parse schedule and odds sheets from a table of raw XLSX files.

Each file is unpacked once, in the task that reads it. Invalid files get an error status instead of failing the read.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundcast.functions.clock import leading_date, serial_date
from moundcast.operators.joins import broadcast_if_small, null_safe_join
from moundcast.operators.ordered import number_rows
from moundcast.operators.tasks import flat_map_rows, repartition_small_scan
from moundcast.sources.xlsx import UnreadableWorkbook, read_sheets
from moundcast.storage.scratch import materialize


def _parse_text(text: Column, is_number: Column) -> Column:
    return text


def _parse_number(text: Column, is_number: Column) -> Column:
    return F.when(is_number, text.try_cast("double"))


def _parse_integer(text: Column, is_number: Column) -> Column:
    value = _parse_number(text, is_number)
    return F.when(value == F.rint(value), value.try_cast("long"))


def _parse_date(text: Column, is_number: Column) -> Column:
    return F.when(is_number, serial_date(text.try_cast("double"))).when(
        F.length(text) == 10, leading_date(text)
    )


@dataclass(frozen=True)
class Sheet:
    """A sheet type, defined by its title and a mapping from each required header to an output column and parser."""

    name: str
    title: str
    columns: dict[str, tuple[str, Callable[[Column, Column], Column]]]


SCHEDULE_SHEET = Sheet(
    "schedule",
    "As-Played Schedule",
    {
        "Date": ("game_date", _parse_date),
        "Start Time (EDT)": ("start_time", _parse_text),
        "Away": ("away", _parse_text),
        "Away Score": ("away_score", _parse_integer),
        "Home": ("home", _parse_text),
        "Home Score": ("home_score", _parse_integer),
        "Status": ("status", _parse_text),
        "Away Starter": ("away_starter", _parse_text),
        "Home Starter": ("home_starter", _parse_text),
        "Save": ("save", _parse_text),
    },
)
ODDS_SHEET = Sheet(
    "odds",
    "Betting Odds",
    {
        "Date": ("game_date", _parse_date),
        "Start Time (EDT)": ("start_time", _parse_text),
        "Away": ("away", _parse_text),
        "Home": ("home", _parse_text),
        "O/U": ("ou_line", _parse_number),
        "Over": ("over_odds", _parse_text),
        "Under": ("under_odds", _parse_text),
        "Away ML": ("away_ml", _parse_text),
        "Home ML": ("home_ml", _parse_text),
        "Home RL Spread": ("home_rl_spread", _parse_number),
        "RL Away": ("rl_away", _parse_text),
        "RL Home": ("rl_home", _parse_text),
    },
)

_UNPACKED_SCHEMA = """
    workbook_id bigint, league_id bigint, season int, sheet string, file_name string, status string,
    data_rows bigint, sheet_row int, texts array<string>, is_number array<boolean>"""


def _unpack_workbook(
    layouts: dict[str, tuple[str, list[str]]],
    with_rows: bool,
    workbook_id: int,
    league_id: int,
    season: int,
    file_name: str,
    content: bytes | None,
) -> Iterator[tuple]:
    """For each layout, yield a sheet status record and then, if ``with_rows`` is set, one record per data row."""
    try:
        rows_by_title, missing_status = read_sheets(content, layouts), "no_sheet"
    except UnreadableWorkbook:
        rows_by_title, missing_status = {}, "unreadable"
    for title, (sheet, headers) in layouts.items():
        sheet_key = (workbook_id, league_id, season, sheet)
        rows = dict(rows_by_title.get(title, []))
        header_positions = {
            text: column
            for column, (text, _) in sorted(rows.pop(1, {}).items(), reverse=True)
        }
        if not header_positions.keys() >= set(headers):
            yield *sheet_key, file_name, (
                "missing_columns" if title in rows_by_title else missing_status
            ), 0, None, None, None
            continue
        yield *sheet_key, file_name, "ok", len(rows), None, None, None
        if with_rows:
            columns = [header_positions[header] for header in headers]
            for row_number, cells in rows.items():
                yield *sheet_key, None, None, None, row_number, *zip(
                    *[cells.get(c, (None, False)) for c in columns]
                )


def unpack(
    workbooks: DataFrame,
    sheets: Sequence[Sheet] = (SCHEDULE_SHEET, ODDS_SHEET),
    with_rows: bool = True,
) -> DataFrame:
    """Extract the raw records for ``build_sheet_report`` and ``parse_sheet_rows``. Materialize the result if it is reused."""
    layouts = {sheet.title: (sheet.name, list(sheet.columns)) for sheet in sheets}
    files = repartition_small_scan(
        workbooks.select("workbook_id", "league_id", "season", "file_name", "content")
    )
    return flat_map_rows(
        files, partial(_unpack_workbook, layouts, with_rows), _UNPACKED_SCHEMA
    )


def parse_sheet_rows(unpacked: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the typed data rows from all usable sheets of the given type, with their workbook ID and row number."""
    typed_cols = [
        parse(F.col("texts")[index], F.col("is_number")[index]).alias(name)
        for index, (name, parse) in enumerate(sheet.columns.values())
    ]
    rows = unpacked.filter(
        (F.col("sheet") == sheet.name) & F.col("sheet_row").isNotNull()
    )
    return rows.select("workbook_id", "sheet_row", "league_id", "season", *typed_cols)


def build_sheet_report(unpacked: DataFrame) -> DataFrame:
    """Report the status per workbook and sheet type, flagging the latest usable version for each league-season."""
    group_cols = ["league_id", "season", "sheet"]
    sheets = unpacked.filter(F.col("status").isNotNull())
    latest = (
        sheets.filter(F.col("status") == "ok")
        .groupBy(*group_cols)
        .agg(F.max("workbook_id").alias("latest"))
    )
    is_current = F.col("workbook_id").eqNullSafe(F.col("latest")).alias("is_current")
    return null_safe_join(sheets, latest, group_cols).select(
        "workbook_id",
        "sheet",
        "league_id",
        "season",
        "file_name",
        "status",
        "data_rows",
        is_current,
    )


def get_unusable_workbooks(unpacked: DataFrame) -> DataFrame:
    """Return the workbooks that have no usable sheet, with the rejection ``reasons`` keyed by sheet type."""
    reasons = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("sheet", "status")))
    )
    return (
        unpacked.filter(F.col("status").isNotNull())
        .groupBy("workbook_id", "league_id", "season", "file_name")
        .agg(reasons.alias("reasons"))
        .filter(~F.array_contains(F.map_values("reasons"), "ok"))
    )


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-empty ``LEAGUE/SEASON/NAME.xlsx`` files as the ``workbooks`` table, assigning IDs by modification time."""
    path_pattern = r"/([0-9]{1,18})/([0-9]{4})/([^/]+\.xlsx)\z"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(folder).filter(F.col("path").rlike(path_pattern))
    ids = materialize(
        number_rows(
            files.select("path", "modificationTime"), [], ["modificationTime", "path"]
        )
    )
    return files.join(
        broadcast_if_small(ids.select("path", "position"), ids.count()), "path"
    ).select(
        F.col("position").alias("workbook_id"),
        F.regexp_extract("path", path_pattern, 1).cast("long").alias("league_id"),
        F.regexp_extract("path", path_pattern, 2).cast("int").alias("season"),
        F.regexp_extract("path", path_pattern, 3).alias("file_name"),
        "content",
    )
