"""Ingest one season's raw inputs into the table store, and publish that season's features."""

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundcast.features.pitchers import build_outing_history
from moundcast.features.starters import (
    FEATURES,
    PITCHER_DAY_KEY,
    join_starter_rates,
    get_start_of_day_totals,
)
from moundcast.games import (
    GAME_KEY,
    SIDES,
    get_final_results,
    quotes,
    with_numeric_odds,
)
from moundcast.identity.starters import PAGE_URL_TEMPLATE, build_starter_urls
from moundcast.operators.joins import null_safe_join, prefilter_by_keys
from moundcast.operators.selection import first_per_key
from moundcast.operators.tasks import run_concurrently, repartition_small_scan
from moundcast.plans.feature_table import GAME_COLUMNS
from moundcast.plans.games_file import get_current_sheets
from moundcast.plans.merges import filled_logs, store_page_logs, store_schedule_sheets
from moundcast.sources.log_files import (
    parse_file_outings,
    build_file_report,
    get_rejected_files,
)
from moundcast.sources.outings import LOG_KEY
from moundcast.sources.pages import CURRENT_SEASON
from moundcast.sources.workbooks import unpack, get_unusable_workbooks
from moundcast.storage.keyed_table import KeyedTable
from moundcast.storage.scratch import materialize, scratch_scope
from moundcast.storage.stages import publish

_STORED_ODDS_SCHEMA = """
    league_id bigint, season int, date_start timestamp_ntz, away string, home string, ou_line double,
    over_odds double, under_odds double, away_ml double, home_ml double, home_rl_spread double, rl_away double,
    rl_home double"""


def _store_odds(
    betting_odds: DataFrame, sheet_quotes: DataFrame, store: str
) -> KeyedTable:
    """Upsert each game's first quote from ``betting_odds``, falling back to its first quote in the current sheet."""
    table = KeyedTable(
        betting_odds.sparkSession,
        f"{store}/opening_odds",
        _STORED_ODDS_SCHEMA,
        GAME_KEY,
        "season",
    )
    ranked_quotes = (
        quotes(betting_odds)
        .withColumn("rank", F.lit(0))
        .unionByName(sheet_quotes.withColumn("rank", F.lit(1)))
    )
    table.upsert(
        with_numeric_odds(first_per_key(ranked_quotes, GAME_KEY, ["rank", "odds_row"]))
    )
    return table


def _store_file_logs(
    table: KeyedTable, log_files: DataFrame, store: str, season: int
) -> None:
    """Upsert outings from a season's log files, skipping pitcher-days already sourced from a page."""
    season_files = repartition_small_scan(
        log_files.filter(~F.col("path").rlike(f"^starters/(?!{season}/)[0-9]{{4}}/"))
    )
    publish(
        get_rejected_files(build_file_report(season_files)),
        store,
        f"quarantine/{season}/log_files",
    )
    page_sourced_keys = (
        table.read(periods=[season])
        .filter("origin = 'page'")
        .select(*PITCHER_DAY_KEY)
        .distinct()
    )
    lineage_columns = {
        "origin": F.lit("file"),
        "source_id": F.lit(None),
        "row_idx": F.col("record_no"),
    }
    table.upsert(
        null_safe_join(
            parse_file_outings(season_files),
            page_sourced_keys,
            PITCHER_DAY_KEY,
            "left_anti",
        ).withColumns(lineage_columns)
    )


def _with_features(games: DataFrame, stored_logs: DataFrame) -> DataFrame:
    intraday_order = F.when(F.col("origin") == "stored", F.col("source_id")).otherwise(
        F.col("row_idx")
    )
    logs = materialize(
        stored_logs.withColumn("src_row", intraday_order).drop("source_id", "row_idx")
    )
    # An upsert replaces a whole pitcher-day, so the first outing's origin applies to all outings that day.
    start_of_day_totals = get_start_of_day_totals(
        build_outing_history(logs, keep=["origin"]), ["origin"]
    )
    origin_columns = [f"{side}_origin" for side in SIDES]
    return join_starter_rates(games, start_of_day_totals, ["origin"]).select(
        *GAME_COLUMNS, *origin_columns, *FEATURES
    )


def load_season(
    game_schedule: DataFrame,
    betting_odds: DataFrame,
    game_logs: DataFrame,
    workbooks: DataFrame,
    log_files: DataFrame,
    player_pages: DataFrame,
    players: DataFrame,
    slug_overrides: DataFrame,
    store: str,
    season: int = CURRENT_SEASON,
    url_template: str = PAGE_URL_TEMPLATE,
) -> DataFrame:
    """Merge one season's workbooks, log files and pages into the store, and publish the season's feature table.

    The latest row per game is kept, so corrections take effect. Source precedence for a pitcher-day is pages, then
    files, then ``game_logs``; the two ``origin`` columns record the source used. Rejected inputs go to
    ``quarantine/SEASON`` and features to ``features/SEASON``. Every write replaces all rows for its keys, so the
    job is idempotent.
    """
    in_season = F.col("season") == season
    spark = game_schedule.sparkSession

    def merge_sheets() -> list[KeyedTable]:
        sheets = materialize(unpack(workbooks.filter(in_season)))
        publish(get_unusable_workbooks(sheets), store, f"quarantine/{season}/workbooks")
        merge_jobs = [
            lambda: store_schedule_sheets(
                game_schedule.filter(in_season), sheets, store
            ),
            lambda: _store_odds(
                betting_odds.filter(in_season), get_current_sheets(sheets)[1], store
            ),
        ]
        return run_concurrently(spark, call, merge_jobs)

    with scratch_scope():
        # Each table write uses few tasks, so load the three tables concurrently.
        season_logs = game_logs.filter(in_season)
        tables, _ = run_concurrently(
            spark, call, [merge_sheets, lambda: filled_logs(season_logs, store)]
        )
        schedule, odds = (table.read(periods=[season]) for table in tables)
        starters = materialize(
            build_starter_urls(schedule, players, slug_overrides, url_template)
        )
        log_table = store_page_logs(season_logs, starters, player_pages, store, season)
        _store_file_logs(log_table, log_files, store, season)
        games = null_safe_join(get_final_results(schedule), odds, GAME_KEY)
        starter_logs = prefilter_by_keys(
            log_table.read(periods=[season]), starters, LOG_KEY
        )
        return publish(_with_features(games, starter_logs), store, f"features/{season}")
