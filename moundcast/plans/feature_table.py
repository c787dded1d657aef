"""Build the labelled feature table: every finished game with its starters' 26 pre-game statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from moundcast.features.starters import (
    FEATURES,
    PITCHER_DAY_KEY,
    join_starter_rates,
    build_starter_history,
    starts,
    get_start_of_day_totals,
    with_starter_features,
)
from moundcast.functions.clock import day_of
from moundcast.functions.names import pitcher_key
from moundcast.games import (
    GAME_KEY,
    RESULT_COLUMNS,
    SIDES,
    get_finished_games,
    deduplicate_final_rows,
    timestamp_literal,
    opening_odds,
    priced_games,
    with_numeric_odds,
    with_start_timestamp,
)
from moundcast.identity.fetches import filter_missing_logs
from moundcast.identity.starters import get_starter_seasons
from moundcast.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    prefilter_by_keys,
)
from moundcast.operators.tasks import repartition_small_scan
from moundcast.plans.games_file import SHEET_ROW_ID, WORKBOOK_GAMES_SCHEMA
from moundcast.session import default_setting
from moundcast.sources.csv_tables import publish_csv, read_csv
from moundcast.sources.log_files import (
    parse_file_outings,
    build_file_report,
    get_rejected_files,
)
from moundcast.sources.outings import LOG_KEY
from moundcast.storage.keyed_table import KeyedTable
from moundcast.storage.scratch import materialize
from moundcast.storage.stages import publish

GAME_COLUMNS = (*RESULT_COLUMNS, "away_ml", "home_ml", "home_win")
_FEATURE_FIELDS = ", ".join(f"{name} double" for name in FEATURES)
_TYPED_COLUMNS_SCHEMA = f"""
    src_row bigint, workbook_id bigint, sheet_row int, league_id bigint, season int, date_start timestamp_ntz,
    away_score bigint, home_score bigint, away_ml double, home_ml double, home_win int, {_FEATURE_FIELDS}"""
_STORED_FEATURES_SCHEMA = f"""
    src_row bigint, league_id bigint, season int, date_start timestamp_ntz, away_starter string,
    home_starter string, home_win int, affected boolean, {_FEATURE_FIELDS}"""


def _publish_features(games: DataFrame, logs: DataFrame, output: str) -> DataFrame:
    starters_without_log = filter_missing_logs(get_starter_seasons(games), logs).select(
        "name", "season", "pitcher_key"
    )
    publish(starters_without_log, output, "starters_without_log")
    return publish_csv(with_starter_features(games, logs), output, "game_features")


def publish_features(
    game_schedule: DataFrame, betting_odds: DataFrame, game_logs: DataFrame, output: str
) -> DataFrame:
    """Publish the feature table as CSV to ``game_features/``, and report missing logs in ``starters_without_log/``."""
    games = materialize(
        priced_games(game_schedule, betting_odds).select("src_row", *GAME_COLUMNS)
    )
    return _publish_features(games, game_logs, output)


def get_finished_workbook_games(workbook_games: DataFrame) -> DataFrame:
    """Return the finished games of a workbook-derived games file, deduplicated, labelled and with numeric moneylines."""
    games = deduplicate_final_rows(workbook_games, ["sheet_row", "odds_sheet_row"])
    return with_numeric_odds(games.select(*SHEET_ROW_ID, *GAME_COLUMNS))


def get_finished_sheet_games(schedule: DataFrame, game_quotes: DataFrame) -> DataFrame:
    """Like ``get_finished_workbook_games``, but directly from the sheets. Deduplicates first to avoid join fan-out."""
    games = null_safe_join(
        deduplicate_final_rows(with_start_timestamp(schedule), ["sheet_row"]),
        opening_odds(game_quotes),
        GAME_KEY,
    )
    return games.select(*SHEET_ROW_ID, *GAME_COLUMNS)


def parse_log_files(log_files: DataFrame) -> DataFrame:
    """Parse raw log files into a game log table, using the record number to order same-day outings."""
    return parse_file_outings(repartition_small_scan(log_files)).withColumnRenamed(
        "record_no", "src_row"
    )


def publish_features_from_files(
    games_csv: str, log_files: DataFrame, output: str
) -> DataFrame:
    """Publish the feature table from a workbook-derived games CSV and raw log files.

    A malformed games file raises an error. Invalid log files are listed under ``quarantine/log_files``.
    """
    spark = log_files.sparkSession
    # Filter pushdown would let the CSV reader skip unfinished games without validating them.
    with default_setting(spark, "spark.sql.csv.filterPushdown.enabled", "false"):
        games = materialize(
            get_finished_workbook_games(
                read_csv(spark, games_csv, WORKBOOK_GAMES_SCHEMA)
            )
        )
    publish(
        get_rejected_files(build_file_report(repartition_small_scan(log_files))),
        output,
        "quarantine/log_files",
    )
    return _publish_features(games, materialize(parse_log_files(log_files)), output)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table published from tables or from files. Columns come from the header; their types are fixed."""
    column_types = {
        field.name: field.dataType
        for field in StructType.fromDDL(_TYPED_COLUMNS_SCHEMA)
    }
    header = spark.read.csv(path, header=True, multiLine=True).columns
    return read_csv(
        spark,
        path,
        StructType(
            [StructField(name, column_types.get(name, StringType())) for name in header]
        ),
    )


def stored_features(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table populated by ``store_features`` and updated by ``refresh_features``."""
    return KeyedTable(
        spark,
        f"{output}/stored_features",
        _STORED_FEATURES_SCHEMA,
        ["season", "src_row"],
        "season",
    )


def store_features(
    game_schedule: DataFrame, game_logs: DataFrame, output: str
) -> DataFrame:
    """Upsert the features of every finished game into a refreshable table, and return its contents."""
    table = stored_features(game_logs.sparkSession, output)
    table.upsert(
        with_starter_features(get_finished_games(game_schedule), game_logs).withColumn(
            "affected", F.lit(False)
        )
    )
    return table.read()


def refresh_features(game_logs: DataFrame, since: str, output: str) -> DataFrame:
    """Incrementally update the stored features with log rows loaded at or after ``since``, and return the table.

    A new row can affect only its pitcher's games in the same season, on or after its date. Only those
    games are recomputed, flagged as ``affected`` and upserted.
    """
    table = stored_features(game_logs.sparkSession, output)
    new_logs = game_logs.filter(F.col("loaded_at") >= timestamp_literal(since))
    changes = materialize(
        new_logs.groupBy(*LOG_KEY).agg(F.min("game_date").alias("changed"))
    )
    change_counts_by_season = dict(changes.groupBy("season").count().collect())
    changes = broadcast_if_small(changes, sum(change_counts_by_season.values()))
    stored_games = games = table.read(periods=change_counts_by_season).drop(*FEATURES)
    for side in SIDES:
        keyed_games = games.withColumn(
            "pitcher_key", pitcher_key(F.col(f"{side}_starter"))
        )
        games = null_safe_join(
            keyed_games,
            changes.withColumnRenamed("changed", f"{side}_changed"),
            LOG_KEY,
        )
    stale_games = games.filter(
        day_of("date_start") >= F.least("home_changed", "away_changed")
    )
    stale_games = materialize(
        stale_games.withColumn("affected", F.lit(True)).select(*stored_games.columns)
    )
    totals = get_start_of_day_totals(build_starter_history(stale_games, game_logs))
    table.upsert(
        join_starter_rates(
            stale_games, prefilter_by_keys(totals, starts(stale_games), PITCHER_DAY_KEY)
        )
    )
    return table.read()
