"""Resumable end-to-end pipeline from raw workbooks, log files and pages to the model comparison."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundcast.features.starters import with_starter_features
from moundcast.games import TEST_FROM, time_split
from moundcast.identity.fetches import (
    select_pitcher_logs,
    read_requested_pages,
    filter_missing_logs,
)
from moundcast.identity.starters import PAGE_URL_TEMPLATE, build_starter_urls
from moundcast.models.encoding import Encoder
from moundcast.models.evaluation import comparison, resample_roc_curves
from moundcast.models.learners import STANDARD_LEARNERS, Learner
from moundcast.operators.tasks import repartition_small_scan
from moundcast.plans.feature_table import get_finished_sheet_games, parse_log_files
from moundcast.plans.games_file import get_current_sheets
from moundcast.plans.modelling import MARKET_BASELINE, fit_and_stack_predictions
from moundcast.sources.log_files import build_file_report, get_rejected_files
from moundcast.sources.outings import LOG_KEY
from moundcast.sources.pages import (
    CURRENT_SEASON,
    extract_page_outings,
    get_rejected_pages,
)
from moundcast.sources.workbooks import unpack, get_unusable_workbooks
from moundcast.storage.stages import require_settings, resume


def report_from_raw_files(
    workbooks: DataFrame,
    log_files: DataFrame,
    player_pages: DataFrame,
    players: DataFrame,
    slug_overrides: DataFrame,
    output: str,
    cutoff: str = TEST_FROM,
    learners: Mapping[str, Learner] = STANDARD_LEARNERS,
    url_template: str = PAGE_URL_TEMPLATE,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Build games, logs and features from raw files, fit the models and compare them with the market.

    Every stage is checkpointed under ``output``. A rerun with the same folder skips completed stages and
    recomputes a partially written one, so new inputs need a new folder. A rerun with different settings fails.
    """
    settings = {
        "cutoff": cutoff,
        "learners": dict(learners),
        "url_template": url_template,
        "season": season,
    }
    require_settings(workbooks.sparkSession, output, **settings)
    run_stage = partial(resume, workbooks.sparkSession, output)

    sheets = run_stage("sheets", lambda: unpack(workbooks))
    run_stage("quarantine/workbooks", lambda: get_unusable_workbooks(sheets))
    games = run_stage(
        "games", lambda: get_finished_sheet_games(*get_current_sheets(sheets))
    )

    file_logs = run_stage("logs/from_files", lambda: parse_log_files(log_files))
    run_stage(
        "quarantine/log_files",
        lambda: get_rejected_files(
            build_file_report(repartition_small_scan(log_files))
        ),
    )

    starters = build_starter_urls(games, players, slug_overrides, url_template)
    pending_starters = run_stage(
        "pending", lambda: filter_missing_logs(starters, file_logs)
    )
    pages = run_stage(
        "pages", lambda: read_requested_pages(pending_starters, player_pages, season)
    )
    run_stage("quarantine/pages", lambda: get_rejected_pages(pages))
    page_logs = run_stage(
        "logs/from_pages",
        lambda: extract_page_outings(
            select_pitcher_logs(pending_starters, pages), *LOG_KEY, "row_idx"
        ),
    )

    logs = file_logs.unionByName(page_logs.withColumnRenamed("row_idx", "src_row"))
    features = run_stage(
        "features",
        lambda: with_starter_features(games, logs).withColumn(
            "split", time_split(cutoff)
        ),
    )
    predictions = run_stage(
        "predictions",
        lambda: fit_and_stack_predictions(
            features, Encoder.for_teams_of(features), learners, MARKET_BASELINE
        ),
    )
    run_stage("roc_curves", lambda: resample_roc_curves(predictions))

    has_starter_stats = (
        F.col("home_era_before").isNotNull() & F.col("away_era_before").isNotNull()
    )
    return run_stage(
        "comparison",
        lambda: comparison(
            predictions,
            [*learners, *MARKET_BASELINE],
            features,
            covered_games=has_starter_stats,
        ),
    )
