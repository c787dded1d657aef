"""Queries that build and update the games table."""

from pyspark.sql import DataFrame, SparkSession

from moundcast.games import priced_games
from moundcast.plans import games_file, merges
from moundcast.sources.tables import Tables
from moundcast.storage.scratch import scratch_folder


def build_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the games file: every loaded schedule row with its start time and matching odds."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "games")
    return games_file.publish_games(
        tables["game_schedule"], tables["betting_odds"], output_dir
    )


def build_games_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the games file with odds aligned by row position and joined on start time only."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "games")
    return games_file.publish_games_by_position(
        tables["game_schedule"], tables["betting_odds"], output_dir
    )


def build_games_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the games file from the current schedule and odds sheets of the delivered workbooks."""
    return games_file.publish_games_from_workbooks(
        Tables(spark, data_dir)["workbooks"], scratch_folder(spark, "games")
    )


def merge_schedule_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered workbooks into the stored schedule and return the latest state of each game."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "schedule")
    return merges.merge_workbooks_into_schedule(
        tables["game_schedule"], tables["workbooks"], output_dir
    )


def final_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated finished games with numeric opening odds, label and split."""
    tables = Tables(spark, data_dir)
    return priced_games(tables["game_schedule"], tables["betting_odds"])
