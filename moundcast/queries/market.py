"""Queries that evaluate the betting market as a baseline forecaster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundcast.functions.clock import month_of
from moundcast.games import get_finished_games, quotes, align_odds_by_position
from moundcast.models import evaluation, uncertainty
from moundcast.models.baselines import market_scores
from moundcast.models.forecaster import filter_split
from moundcast.operators import roc
from moundcast.queries.games import final_games
from moundcast.reports import betting
from moundcast.sources.tables import Tables


def _load_scored_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_scores(final_games(spark, data_dir)).withColumnRenamed(
        "home_win", "label"
    )


def _load_scored_games_with_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_scored_games(spark, data_dir).filter(F.col("date_start").isNotNull())


def market_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moneyline-implied probabilities and predicted winner for every finished game."""
    columns = (
        "src_row",
        "split",
        "label",
        "p_home",
        "p_away",
        "book_total",
        "score",
        "prediction",
    )
    return _load_scored_games(spark, data_dir).select(*columns)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and home bias of the market's picks per split."""
    return evaluation.summarise_picks(
        _load_scored_games_with_start(spark, data_dir), ["split"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market's ROC curve per split, with one point per distinct score."""
    return roc.compute_roc_curve(
        roc.count_labels_by_score(
            _load_scored_games_with_start(spark, data_dir), ["split"]
        ),
        ["split"],
    )


def resample_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the market's ROC curve per split at 300 evenly spaced points for plotting."""
    return roc.interpolate_roc_curve(
        roc.count_labels_by_score(
            _load_scored_games_with_start(spark, data_dir), ["split"]
        ),
        ["split"],
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market's exact ROC AUC per split, overall and by league."""
    return evaluation.auc_by_league(_load_scored_games_with_start(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market's monthly and cumulative AUC to within 0.005."""
    return uncertainty.compute_monthly_auc(
        _load_scored_games_with_start(spark, data_dir).withColumn(
            "month", month_of("date_start")
        )
    )


def market_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the market's test accuracy and AUC, to separate model gains from noise."""
    return uncertainty.compute_bootstrap_intervals(
        filter_split(_load_scored_games(spark, data_dir), "test")
    )


def market_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the market's implied probabilities with observed win rates per season."""
    return evaluation.compute_calibration(
        _load_scored_games(spark, data_dir).dropna(subset=["home_ml", "away_ml"]),
        ["season"],
    )


def runs_vs_total_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each over/under line with the actual runs scored."""
    return betting.compute_total_line_accuracy(final_games(spark, data_dir))


def flat_bet_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns from staking one unit on every moneyline, total and run line, as a strategy baseline."""
    return betting.compute_flat_stake_returns(final_games(spark, data_dir))


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure moneyline movement between opening and closing quotes and compare their Brier scores."""
    tables = Tables(spark, data_dir)
    return betting.compute_line_movement(
        get_finished_games(tables["game_schedule"]), quotes(tables["betting_odds"])
    )


def odds_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often positional matching assigns the wrong odds to a game, and the effect on picks."""
    tables = Tables(spark, data_dir)
    positional_quotes = align_odds_by_position(
        tables["game_schedule"], tables["betting_odds"]
    )
    return betting.audit_odds_pairing(final_games(spark, data_dir), positional_quotes)
