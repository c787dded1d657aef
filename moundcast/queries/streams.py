"""Queries that run each streaming job until all available input is processed and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from moundcast.games import TEST_FROM
from moundcast.plans.modelling import train_model
from moundcast.queries.features import build_games_with_features
from moundcast.sources.tables import Tables
from moundcast.storage.scratch import scratch_folder
from moundcast.streaming.board import GameForecastsJob, OddsBoardJob, board_updates
from moundcast.streaming.logs import PageHarvestJob, PitcherFormJob
from moundcast.streaming.results import MarketAccuracyJob, StandingsJob


def stream_page_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract outings from the latest valid page for each URL."""
    return PageHarvestJob(spark, scratch_folder(spark, "pages")).catch_up(
        Tables(spark, data_dir).feed("player_pages")
    )


def stream_pitcher_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 pregame statistics for each pitcher's next outing, including late-arriving log rows."""
    return PitcherFormJob(spark, scratch_folder(spark, "form")).catch_up(
        Tables(spark, data_dir).feed("game_logs")
    )


def stream_games_with_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each game's current state and its opening and latest moneylines from the schedule and odds streams."""
    tables = Tables(spark, data_dir)
    updates = board_updates(tables.feed("game_schedule"), tables.feed("betting_odds"))
    return OddsBoardJob(spark, scratch_folder(spark, "board")).catch_up(updates)


def stream_game_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score schedule rows from September 2025 on as they arrive, using a saved logistic regression model."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "forecasts")
    train_model(build_games_with_features(tables), f"{output_dir}/model", TEST_FROM)
    return GameForecastsJob(
        spark, output_dir, f"{output_dir}/model", tables["game_logs"]
    ).catch_up(tables.feed("game_schedule"))


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league standings from a results stream that contains duplicate games."""
    return StandingsJob(spark, scratch_folder(spark, "standings")).catch_up(
        Tables(spark, data_dir).feed("game_schedule")
    )


def stream_market_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the market's weekly accuracy and Brier score as results arrive."""
    tables = Tables(spark, data_dir)
    job = MarketAccuracyJob(
        spark, scratch_folder(spark, "accuracy"), tables["betting_odds"]
    )
    return job.catch_up(tables.feed("game_schedule"))
