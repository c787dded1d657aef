"""Queries for pregame features and feature quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundcast.features import elo, pitchers, starters, teams
from moundcast.games import (
    get_finished_games,
    timestamp_literal,
    priced_games,
    get_upcoming_games,
)
from moundcast.identity.starters import get_starter_seasons
from moundcast.models.encoding import Encoder
from moundcast.models.forecaster import filter_split
from moundcast.plans import feature_table, games_file, season_load
from moundcast.reports import coverage, profile
from moundcast.sources.outings import LOG_KEY
from moundcast.sources.tables import Tables
from moundcast.storage.scratch import materialize, scratch_folder

# The initial feature table uses log rows loaded before this cutoff; the incremental refresh adds the rest.
FIRST_LOAD_END = "2025-09-15"


def build_games_with_features(tables: Tables, with_odds: bool = False) -> DataFrame:
    """Return finished games with starter features and, optionally, opening odds."""
    schedule = tables["game_schedule"]
    games = (
        priced_games(schedule, tables["betting_odds"])
        if with_odds
        else get_finished_games(schedule)
    )
    starter_keys = materialize(get_starter_seasons(schedule).select(*LOG_KEY))
    return starters.with_starter_features(games, tables["game_logs"], starter_keys)


def season_to_date_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's season-to-date totals and seven rate statistics after every outing."""
    return pitchers.compute_season_to_date_stats(Tables(spark, data_dir)["game_logs"])


def last3_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six rolling statistics over each pitcher's last three outings, after every outing."""
    return pitchers.compute_recent_stats(Tables(spark, data_dir)["game_logs"])


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's 13 pregame statistics for every outing."""
    return pitchers.compute_pregame_stats(Tables(spark, data_dir)["game_logs"])


def pitcher_form_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more outings where recent form stayed better, or worse, than season form."""
    return pitchers.find_form_streaks(Tables(spark, data_dir)["game_logs"])


def build_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table: one row per finished game with 26 starter features and the label."""
    inputs = Tables(spark, data_dir).named("game_schedule", "betting_odds", "game_logs")
    return feature_table.publish_features(
        **inputs, output=scratch_folder(spark, "features")
    )


def build_game_features_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table for leagues available only as raw workbooks and log files."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "features")
    games_file.publish_games_from_workbooks(tables["workbooks"], output_dir)
    return feature_table.publish_features_from_files(
        f"{output_dir}/games", tables["log_files"], output_dir
    )


def load_season_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the 2025 season's deliveries into a new store and return its feature table for all leagues."""
    tables = Tables(spark, data_dir)
    loaded_tables = tables.named(
        "game_schedule", "betting_odds", "game_logs", "players", "slug_overrides"
    )
    raw_inputs = tables.named("workbooks", "log_files", "player_pages")
    return season_load.load_season(
        **loaded_tables, **raw_inputs, store=scratch_folder(spark, "store")
    )


def upcoming_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for upcoming games from each announced starter's latest prior outing."""
    tables = Tables(spark, data_dir)
    return starters.with_upcoming_features(
        get_upcoming_games(tables["game_schedule"]), tables["game_logs"]
    )


def refresh_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a feature table as of ``FIRST_LOAD_END``, then refresh the games affected by later log rows."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "features")
    initial_logs = tables["game_logs"].filter(
        F.col("loaded_at") < timestamp_literal(FIRST_LOAD_END)
    )
    feature_table.store_features(tables["game_schedule"], initial_logs, output_dir)
    refreshed = feature_table.refresh_features(
        tables["game_logs"], FIRST_LOAD_END, output_dir
    )
    return refreshed.drop("date_start", "away_starter", "home_starter")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model input rows with the 26 pitcher features, both teams' one-hot indices, label and split."""
    tables = Tables(spark, data_dir)
    games = materialize(get_finished_games(tables["game_schedule"]))
    features = starters.with_starter_features(
        games.filter(F.col("split").isNotNull()), tables["game_logs"]
    )
    encoded = (
        Encoder.for_teams_of(games)
        .describe(features)
        .withColumnRenamed("home_win", "label")
    )
    return encoded.select(
        "src_row",
        "split",
        "label",
        "pitcher_values",
        "home_position",
        "away_position",
        "width",
    )


def team_offense_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' season-to-date game count, mean runs and win rate, excluding the day of the game."""
    games = get_finished_games(Tables(spark, data_dir)["game_schedule"])
    return teams.with_offense(games).select("src_row", *teams.OFFENSE_FEATURES)


def bullpen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' season-to-date bullpen outs and ERA, excluding the day of the game."""
    tables = Tables(spark, data_dir)
    games = teams.with_bullpen_features(
        get_finished_games(tables["game_schedule"]), tables["game_logs"]
    )
    return games.select("src_row", *teams.BULLPEN_FEATURES)


def pregame_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' pregame Elo ratings and the home team's expected result."""
    return elo.pregame_elo(get_finished_games(Tables(spark, data_dir)["game_schedule"]))


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zero-filled starter features by month and cause: no starter, no log row or insufficient history."""
    tables = Tables(spark, data_dir)
    return coverage.cold_starts(
        get_finished_games(tables["game_schedule"]), tables["game_logs"]
    )


def feature_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each of the 26 features and the label on the training split."""
    train = filter_split(build_games_with_features(Tables(spark, data_dir)), "train")
    return profile.compute_feature_signal(
        materialize(train.select("home_win", *starters.FEATURES))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature quantiles on the training and test splits to detect outliers and drift."""
    return profile.compute_feature_quantiles(
        build_games_with_features(Tables(spark, data_dir))
    )


def approx_matchup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct starter and matchup counts to assess sparsity."""
    return profile.estimate_matchup_counts(
        get_finished_games(Tables(spark, data_dir)["game_schedule"])
    )
