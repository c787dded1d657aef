"""Join the 13 statistics of both starting pitchers to each game.

Games are left-joined to one row per pitcher and day, so the join never duplicates or drops a game.
Including the date in the join key also avoids skew from frequent starters.
"""

from collections.abc import Sequence
from itertools import product
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.features.pitchers import (
    COUNTING_STATS,
    Form,
    model_rates,
    build_outing_history,
    group_by_pitcher_season,
)
from moundcast.functions.clock import day_of
from moundcast.functions.names import pitcher_key
from moundcast.functions.pitching import STATS
from moundcast.games import SIDES, explode_sides, timestamp_literal, team_column
from moundcast.operators.as_of import join_latest_before
from moundcast.operators.joins import prefilter_by_keys
from moundcast.sources.outings import LOG_KEY
from moundcast.storage.scratch import materialize

PITCHER_DAY_KEY = (*LOG_KEY, "game_date")

_STAT_WINDOWS = ("season", "recent")


def feature_name(side: str, stat: str) -> str:
    """Return the feature column name for a statistic of the home or away starter."""
    return f"{side}_{stat}_before"


FEATURES = tuple(feature_name(side, stat) for side in SIDES for stat in STATS)


def starts(games: DataFrame) -> DataFrame:
    """Return one row per game and side, with the starter's ``name`` and the ``PITCHER_DAY_KEY`` columns."""
    sides = explode_sides(games).select(
        team_column("starter").alias("name"),
        "season",
        day_of("date_start").alias("game_date"),
    )
    return sides.withColumn("pitcher_key", pitcher_key(F.col("name")))


def get_start_of_day_totals(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each pitcher's totals before their first outing of each day, as a ``form`` struct.

    ``history`` comes from ``build_outing_history``. Small integer totals are much cheaper to shuffle than
    the rates derived from them.
    """
    is_first_of_day = ~F.col("previous_1.game_date").eqNullSafe(F.col("game_date"))
    form = Form.before_outing()
    totals = [
        getattr(form, window)[name].alias(f"{window}_{name}")
        for window, name in product(_STAT_WINDOWS, COUNTING_STATS)
    ]
    form_struct = F.struct(*totals, F.lit(0.0).alias("unknown"), *keep)
    return history.filter(is_first_of_day).select(
        *PITCHER_DAY_KEY, form_struct.alias("form")
    )


def get_end_of_day_form(history: DataFrame, first_game_start: str | None) -> DataFrame:
    """Return each pitcher's ``form`` after their last outing of each day.

    ``history`` comes from ``build_outing_history``. No lookup precedes ``first_game_start``, so all earlier
    dates are collapsed into the day before that game.
    """
    day = F.greatest(
        "game_date", F.date_sub(timestamp_literal(first_game_start).cast("date"), 1)
    ).alias("game_date")
    outings = history.select(*LOG_KEY, day, "position", *Form.after_outing().features())
    latest_stats = [F.max_by(stat, "position").alias(stat) for stat in STATS]
    return outings.groupBy(*PITCHER_DAY_KEY).agg(F.struct(*latest_stats).alias("form"))


def _sort_key(key: Column, season: Column, day: Column) -> Column:
    """Hash the join key to speed up sorting: Spark compares eight-byte prefixes first, and many names share one."""
    return F.xxhash64(key, season.cast("long"), day.cast("date"))


def join_starter_form(
    games: DataFrame, daily_form: DataFrame, default: float | None = None
) -> DataFrame:
    """Left-join both starters' ``form`` fields, given one row per ``PITCHER_DAY_KEY``; fill nulls with ``default``."""
    joined = games
    for side in SIDES:
        form = daily_form.select(*PITCHER_DAY_KEY, "form").toDF(
            "_key", "_season", "_day", f"_{side}"
        )
        left_keys = F.col("_starter"), F.col("season"), day_of("date_start")
        right_keys = F.col("_key"), F.col("_season"), F.col("_day")
        join_condition = [
            _sort_key(*left_keys) == _sort_key(*right_keys),
            *map(eq, left_keys, right_keys),
        ]
        keyed_games = joined.withColumn(
            "_starter", pitcher_key(F.col(f"{side}_starter"))
        )
        # Use a sort-merge join: the form table grows with the logs and is far larger than their compressed size suggests.
        joined = keyed_games.join(form.hint("merge"), join_condition, "left").drop(
            "_starter", "_key", "_season", "_day"
        )
    stats = daily_form.schema["form"].dataType.names
    feature_columns = {
        feature_name(side, stat): F.col(f"_{side}.{stat}")
        for side in SIDES
        for stat in stats
    }
    result = joined.withColumns(feature_columns).select(
        *games.columns, *feature_columns
    )
    return result if default is None else result.fillna(default, list(feature_columns))


def join_starter_rates(
    games: DataFrame, daily_totals: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Add ``FEATURES`` and each side's ``extra_fields`` from the output of ``get_start_of_day_totals``."""
    feature_columns = []
    for side in SIDES:
        totals = [
            {
                name: F.col(feature_name(side, f"{window}_{name}"))
                for name in COUNTING_STATS
            }
            for window in _STAT_WINDOWS
        ]
        # With no matching outing, ``unknown`` is null like the totals. A separate null check around each rate would
        # push the generated method past the JVM's size limit for compilation.
        rates = model_rates(*totals, unknown=F.col(feature_name(side, "unknown")))
        feature_columns += [
            rate.alias(feature_name(side, stat)) for stat, rate in rates.items()
        ]
        feature_columns += [
            F.col(feature_name(side, name)).alias(f"{side}_{name}")
            for name in extra_fields
        ]
    return join_starter_form(games, daily_totals).select(
        *games.columns, *feature_columns
    )


def build_starter_history(games: DataFrame, logs: DataFrame) -> DataFrame:
    """Build outing history for the starters in a materialized games table, who may be a small subset of pitchers."""
    return build_outing_history(
        prefilter_by_keys(logs, starts(games), LOG_KEY), group_by_pitcher_season(logs)
    )


def with_starter_features(
    games: DataFrame, logs: DataFrame, starters: DataFrame | None = None
) -> DataFrame:
    """Add ``FEATURES`` to played games, using each starter's stats before their first outing of that day.

    To skip other pitchers' logs, pass ``starters``, a materialized table with the ``LOG_KEY`` of every starter.
    """
    filtered_logs = (
        logs if starters is None else prefilter_by_keys(logs, starters, LOG_KEY)
    )
    return join_starter_rates(
        games,
        get_start_of_day_totals(
            build_outing_history(filtered_logs, group_by_pitcher_season(logs))
        ),
    )


def with_latest_form(
    games: DataFrame, end_of_day_form: DataFrame, join_keys: Sequence[str] = LOG_KEY
) -> DataFrame:
    """As-of join each starter's latest ``form`` before the game date on ``join_keys``, defaulting to 0."""
    lookup_keys = (
        starts(games).dropna(subset=["name", "game_date"]).select(*PITCHER_DAY_KEY)
    )
    return join_starter_form(
        games,
        join_latest_before(
            end_of_day_form, lookup_keys, join_keys, "game_date", "form"
        ),
        default=0.0,
    )


def with_upcoming_features(games: DataFrame, logs: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to upcoming games, matching the values they will have once played and logged."""
    games = materialize(games)
    (first_game_start,) = games.agg(F.min("date_start").cast("string")).first()
    return with_latest_form(
        games, get_end_of_day_form(build_starter_history(games, logs), first_game_start)
    )


def add_missing_features(games: DataFrame) -> DataFrame:
    """Add any missing ``FEATURES`` columns as nulls."""
    return games.withColumns(
        {
            name: F.lit(None).cast("double")
            for name in FEATURES
            if name not in games.columns
        }
    )
