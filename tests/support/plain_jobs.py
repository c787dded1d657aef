"""Row-by-row reference implementations of the steps shared by end-to-end jobs."""

from pathlib import Path

from tests.support.data import DataSet

OUTING_COLUMNS = ("game_date", "ip", "er", "so", "bb", "hr", "h", "gs")
GAME_KEY = ("league_id", "season", "date_start", "away", "home")

# Sheets have fewer rows than this, so a workbook ID and a row number can be packed into one ``src_row``.
_SHEET_ROWS = 2**21


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def get_row_key(row: dict, *columns: str) -> tuple:
    return tuple(row[column] for column in columns)


def get_latest_page_rows(dataset: DataSet, urls: set[str]) -> list[dict]:
    """Return the outings from the latest valid page across all ``urls``."""
    rows = [row for row in dataset.read_plainly["page_log_rows"] if row["url"] in urls]
    latest_key = max(
        (get_row_key(row, "fetched_at", "page_id") for row in rows), default=None
    )
    return [
        row for row in rows if get_row_key(row, "fetched_at", "page_id") == latest_key
    ]


def get_page_logs_for_pitchers(dataset: DataSet, pitchers: list[dict]) -> list[dict]:
    """Return the outings from the latest valid page for each pitcher key and season in ``pitchers``."""
    urls_by_pitcher_season = {}
    for pitcher in pitchers:
        urls_by_pitcher_season.setdefault(
            get_row_key(pitcher, "pitcher_key", "season"), set()
        ).add(pitcher["url"])
    return [
        {"pitcher_key": pitcher_key, "season": season}
        | select_columns(row, "page_id", "row_idx", *OUTING_COLUMNS)
        for (pitcher_key, season), urls in urls_by_pitcher_season.items()
        for row in get_latest_page_rows(dataset, urls)
    ]


def load_deliveries(
    dataset: DataSet, folder: Path, all_editions: bool = False
) -> DataSet:
    """Load the workbooks and log files of ``dataset`` into input tables so the SQL definitions can query them."""
    parsed = dataset.read_plainly
    sheets = [
        row for row in parsed["validate_workbooks"] if all_editions or row["is_current"]
    ]
    sheet_keys = {get_row_key(row, "workbook_id", "sheet") for row in sheets}
    tables = {name: dataset.rows(name) for name in ("players", "slug_overrides")}
    for table, sheet in (("game_schedule", "schedule"), ("betting_odds", "odds")):
        rows = [
            row
            for row in parsed[f"scan_{sheet}_workbooks"]
            if (row["workbook_id"], sheet) in sheet_keys
        ]
        tables[table] = [
            row | {"src_row": row["workbook_id"] * _SHEET_ROWS + row["sheet_row"]}
            for row in rows
        ]
    tables["game_logs"] = [
        row | {"src_row": index} for index, row in enumerate(parsed["scan_log_files"])
    ]
    return DataSet.write(dataset.spark, folder, tables)


def restore_sheet_row_numbers(row: dict) -> dict:
    """Unpack the workbook ID and sheet row numbers encoded by ``load_deliveries``."""
    workbook_id, sheet_row = divmod(row["src_row"], _SHEET_ROWS)
    odds_sheet_row = row.get("odds_row") and row["odds_row"] % _SHEET_ROWS
    return row | {
        "workbook_id": workbook_id,
        "sheet_row": sheet_row,
        "odds_sheet_row": odds_sheet_row,
    }
