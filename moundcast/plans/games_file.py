"""Build the games file: schedule rows with their start times and odds, published as CSV under ``games/``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundcast.games import START_TIME_KEY, join_odds, quotes, align_odds_by_position
from moundcast.sources.csv_tables import publish_csv
from moundcast.sources.workbooks import (
    ODDS_SHEET,
    SCHEDULE_SHEET,
    build_sheet_report,
    parse_sheet_rows,
    unpack,
    get_unusable_workbooks,
)
from moundcast.storage.scratch import materialize
from moundcast.storage.stages import publish

SHEET_ROW_ID = ("workbook_id", "sheet_row")
WORKBOOK_GAMES_SCHEMA = """
    date_start timestamp_ntz, league_id bigint, season int, workbook_id bigint, sheet_row int,
    odds_sheet_row int, start_time string, away string, away_score bigint, home string, home_score bigint,
    status string, away_starter string, home_starter string, save string, ou_line double, over_odds string,
    under_odds string, away_ml string, home_ml string, home_rl_spread double, rl_away string, rl_home string"""


def publish_games(
    game_schedule: DataFrame, betting_odds: DataFrame, output: str
) -> DataFrame:
    """Join schedule rows to their odds on start time and teams, and publish the games file."""
    return publish_csv(join_odds(game_schedule, quotes(betting_odds)), output, "games")


def publish_games_by_position(
    game_schedule: DataFrame, betting_odds: DataFrame, output: str
) -> DataFrame:
    """Publish the games file with odds aligned by row position and joined on start time only.

    Simultaneous games share a join key, so each of them is matched with the odds of all of them.
    """
    aligned_odds = materialize(align_odds_by_position(game_schedule, betting_odds))
    return publish_csv(
        join_odds(game_schedule, aligned_odds, START_TIME_KEY), output, "games"
    )


def get_current_sheets(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return schedule rows and ``quotes`` from each league-season's latest valid sheets. Expects materialized input."""
    current_sheet_keys = materialize(
        build_sheet_report(sheets)
        .filter(F.col("is_current"))
        .select("workbook_id", "sheet")
    )
    current_rows = sheets.join(
        current_sheet_keys, ["workbook_id", "sheet"], "left_semi"
    )
    return parse_sheet_rows(current_rows, SCHEDULE_SHEET), quotes(
        parse_sheet_rows(current_rows, ODDS_SHEET).withColumnRenamed(
            "sheet_row", "src_row"
        )
    )


def publish_games_from_workbooks(workbooks: DataFrame, output: str) -> DataFrame:
    """Publish the games file from raw workbooks, listing invalid ones under ``quarantine/workbooks``."""
    sheets = materialize(unpack(workbooks))
    publish(get_unusable_workbooks(sheets), output, "quarantine/workbooks")
    games = join_odds(*get_current_sheets(sheets), ids=SHEET_ROW_ID)
    return publish_csv(
        games.withColumnRenamed("odds_row", "odds_sheet_row"), output, "games"
    )
