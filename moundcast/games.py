"""Game keys, schedule-to-odds joins, and filters for finished and upcoming games."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.functions.clock import start_timestamp
from moundcast.functions.numbers import finite
from moundcast.functions.odds import parse_price
from moundcast.operators.joins import salted_left_join
from moundcast.operators.ordered import number_rows
from moundcast.operators.selection import first_per_key, join_first_per_key

SIDES = ("home", "away")
LEAGUE_SEASON_KEY = ("league_id", "season")
TEAM_SEASON_KEY = (*LEAGUE_SEASON_KEY, "team")
START_TIME_KEY = (*LEAGUE_SEASON_KEY, "date_start")
GAME_KEY = (*START_TIME_KEY, "away", "home")

ODDS_COLUMNS = (
    "ou_line",
    "over_odds",
    "under_odds",
    "away_ml",
    "home_ml",
    "home_rl_spread",
    "rl_away",
    "rl_home",
)
_BETTING_LINE_COLUMNS = ("ou_line", "home_rl_spread")
RESULT_COLUMNS = (
    *START_TIME_KEY,
    "away",
    "away_score",
    "home",
    "home_score",
    "away_starter",
    "home_starter",
)

# Train/test cutoff: models are trained on earlier games and tested on the rest.
TEST_FROM = "2025-09-01"


def timestamp_literal(text: str | None) -> Column:
    """Convert a date or datetime string to a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def with_start_timestamp(df: DataFrame) -> DataFrame:
    """Replace ``game_date`` with a leading ``date_start`` column in a schedule or odds DataFrame."""
    start_ts = start_timestamp(F.col("game_date"), F.col("start_time"))
    return df.select(
        start_ts.alias("date_start"),
        *[name for name in df.columns if name != "game_date"],
    )


def quotes(odds: DataFrame) -> DataFrame:
    """Select the game key and odds columns, with ``src_row`` renamed to ``odds_row``."""
    return with_start_timestamp(odds).select(
        *GAME_KEY, F.col("src_row").alias("odds_row"), *ODDS_COLUMNS
    )


def align_odds_by_position(schedule: DataFrame, odds: DataFrame) -> DataFrame:
    """Assign each odds row the start time of the schedule row at the same position in its league and season.

    Use this for odds sheets without usable dates or teams. A single missing game misaligns all later rows.
    """
    join_keys = [*LEAGUE_SEASON_KEY, "position"]
    start_times = number_rows(
        with_start_timestamp(schedule), LEAGUE_SEASON_KEY, ["src_row"]
    ).select(*join_keys, "date_start")
    aligned_odds = number_rows(odds, LEAGUE_SEASON_KEY, ["src_row"]).join(
        start_times.hint("merge"), join_keys, "left"
    )
    return aligned_odds.select(
        *START_TIME_KEY, F.col("src_row").alias("odds_row"), *ODDS_COLUMNS
    )


def join_odds(
    schedule: DataFrame,
    odds: DataFrame,
    join_keys: Sequence[str] = GAME_KEY,
    ids: Sequence[str] = ("src_row",),
) -> DataFrame:
    """Build the games table by left-joining the schedule to all matching quotes on ``join_keys``.

    ``odds`` comes from ``quotes`` or ``align_odds_by_position``. The ``ids`` columns identify a schedule row.
    """
    games = with_start_timestamp(schedule).fillna({"save": "No Save"})
    leading_columns = ["date_start", *LEAGUE_SEASON_KEY, *ids]
    detail_columns = [name for name in games.columns if name not in leading_columns]
    joined = salted_left_join(
        games, odds.select(*join_keys, "odds_row", *ODDS_COLUMNS), join_keys
    )
    return joined.select(*leading_columns, "odds_row", *detail_columns, *ODDS_COLUMNS)


def with_numeric_odds(df: DataFrame) -> DataFrame:
    """Convert the odds columns present in ``df`` to finite numbers or null."""
    columns = [name for name in ODDS_COLUMNS if name in df.columns]
    return df.withColumns(
        {
            name: (finite if name in _BETTING_LINE_COLUMNS else parse_price)(
                F.col(name)
            )
            for name in columns
        }
    )


def time_split(cutoff: str = TEST_FROM) -> Column:
    """Return ``train`` before the cutoff, ``test`` at or after it, and null if the start time is missing."""
    start_ts = F.col("date_start")
    return F.when(start_ts < timestamp_literal(cutoff), "train").when(
        start_ts >= timestamp_literal(cutoff), "test"
    )


def _filter_final(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status") == "Final")


def _home_win() -> Column:
    return (
        F.when(F.col("home_score") > F.col("away_score"), 1)
        .otherwise(0)
        .alias("home_win")
    )


def get_final_results(games: DataFrame) -> DataFrame:
    """Return the ``Final`` rows with a ``home_win`` label. Expects one row per game."""
    return _filter_final(games).select("*", _home_win())


def deduplicate_final_rows(
    df: DataFrame, order_by: Sequence[str] = ("src_row",)
) -> DataFrame:
    """Keep the first ``Final`` row per game and add ``home_win``, which is 0 for a tie or a missing score."""
    return first_per_key(_filter_final(df), GAME_KEY, order_by).select("*", _home_win())


def get_finished_games(schedule: DataFrame, cutoff: str = TEST_FROM) -> DataFrame:
    """Return one row per finished game with its label and train/test split. Later corrections are ignored."""
    games = deduplicate_final_rows(with_start_timestamp(schedule))
    return games.select(
        "src_row", *RESULT_COLUMNS, "home_win", time_split(cutoff).alias("split")
    )


def priced_games(
    schedule: DataFrame, odds: DataFrame, cutoff: str = TEST_FROM
) -> DataFrame:
    """Return the rows of ``get_finished_games`` with numeric odds from each game's first quote, or nulls if it has none."""
    results = _filter_final(with_start_timestamp(schedule)).select(
        "src_row", *RESULT_COLUMNS
    )
    games = join_first_per_key(
        GAME_KEY, src_row=results, odds_row=with_numeric_odds(quotes(odds))
    )
    return games.filter(F.col("src_row").isNotNull()).select(
        "src_row",
        *RESULT_COLUMNS,
        "odds_row",
        *ODDS_COLUMNS,
        _home_win(),
        time_split(cutoff).alias("split"),
    )


def opening_odds(game_quotes: DataFrame, keys: Sequence[str] = GAME_KEY) -> DataFrame:
    """Return the first quote for each game, with numeric odds."""
    return with_numeric_odds(first_per_key(game_quotes, keys, ["odds_row"]))


def get_upcoming_games(schedule: DataFrame) -> DataFrame:
    """Return the first ``Scheduled`` row for each game that has a start time and no ``Final`` row."""
    candidates = with_start_timestamp(
        schedule.filter(F.col("status").isin("Final", "Scheduled"))
    )
    # "Final" sorts before "Scheduled", so a game's first row is scheduled only if it has no final one.
    games = first_per_key(candidates, GAME_KEY, ["status", "src_row"])
    upcoming = games.filter(
        (F.col("status") == "Scheduled") & F.col("date_start").isNotNull()
    )
    return upcoming.select("src_row", *GAME_KEY, "away_starter", "home_starter")


def explode_sides(games: DataFrame) -> DataFrame:
    """Explode each game into two rows flagged by ``at_home``, for use with ``team_column`` and ``opponent_column``."""
    return games.withColumn("at_home", F.explode(F.lit([True, False])))


def _side_column(side: str, name: str) -> Column:
    return F.col(side if name == "team" else f"{side}_{name}")


def team_column(name: str) -> Column:
    """Return this side's ``team``, or its value from a column pair such as ``home_score`` and ``away_score``."""
    return F.when(F.col("at_home"), _side_column("home", name)).otherwise(
        _side_column("away", name)
    )


def opponent_column(name: str) -> Column:
    """Return the opposing side's equivalent of ``team_column``."""
    return F.when(F.col("at_home"), _side_column("away", name)).otherwise(
        _side_column("home", name)
    )


def explode_team_sides(games: DataFrame) -> DataFrame:
    """Apply ``explode_sides``, add ``team`` and drop rows where it is null."""
    return (
        explode_sides(games)
        .withColumn("team", team_column("team"))
        .filter(F.col("team").isNotNull())
    )
