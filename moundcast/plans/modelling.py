"""Train, compare and apply models. ``features`` is a labelled feature table, as returned by ``publish_features``."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundcast.features.starters import add_missing_features, with_upcoming_features
from moundcast.functions.odds import fair_price
from moundcast.games import GAME_KEY, TEST_FROM, time_split, get_upcoming_games
from moundcast.models.baselines import market_scores, random_scores
from moundcast.models.encoding import PITCHER_INPUTS, Encoder
from moundcast.models.evaluation import (
    comparison,
    resample_roc_curves,
    union_predictions,
)
from moundcast.models.forecaster import (
    Forecaster,
    filter_split,
    predict_test_games,
    training_set,
)
from moundcast.models.learners import (
    STANDARD_LEARNERS,
    RandomForestLearner,
    Learner,
    Logistic,
)
from moundcast.operators.tasks import run_concurrently
from moundcast.reports.betting import summarize_bets, value_bets
from moundcast.storage.scratch import is_materialized, materialize
from moundcast.storage.stages import publish

MARKET_BASELINE = {"market": market_scores}
_ROW_ID_COLUMNS = ("src_row", "workbook_id", "sheet_row")
_DETAIL_COLUMNS = ("away_starter", "home_starter", "odds_row")
_SIDE_BET_COLUMNS = ("over_odds", "under_odds", "home_rl_spread", "rl_away", "rl_home")


def select_model_columns(features: DataFrame) -> DataFrame:
    """Drop the columns that no model or study uses, so they are never parsed or materialized."""
    return features.drop(*_DETAIL_COLUMNS, *_SIDE_BET_COLUMNS)


def split_features(features: DataFrame, cutoff: str = TEST_FROM) -> DataFrame:
    """Return the feature table with a train/test ``split`` column, materialized because training scans it repeatedly."""
    games = select_model_columns(add_missing_features(features)).withColumn(
        "split", time_split(cutoff)
    )
    return games if is_materialized(features) else materialize(games)


def fit_and_stack_predictions(
    games: DataFrame,
    encoder: Encoder,
    learners: Mapping[str, Learner],
    baselines: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Fit ``learners`` concurrently, and union their test predictions with those of the ``baselines``."""
    train_df = filter_split(games, "train")
    test_df = filter_split(games, "test")
    with training_set(encoder, train_df) as training_data:
        forecasters = run_concurrently(
            games.sparkSession, training_data.fit, learners.values()
        )
    scorers = {
        name: forecaster.score for name, forecaster in zip(learners, forecasters)
    } | dict(baselines)
    id_columns = [name for name in _ROW_ID_COLUMNS if name in games.columns]
    return union_predictions(
        {name: score(test_df) for name, score in scorers.items()},
        *id_columns,
        *GAME_KEY,
    )


def compare_with_market(
    features: DataFrame,
    output: str,
    cutoff: str = TEST_FROM,
    learners: Mapping[str, Learner] = STANDARD_LEARNERS,
) -> DataFrame:
    """Fit the classifiers on the games before ``cutoff`` and compare them with the market on the remaining games.

    Writes ``predictions/``, derives ``roc_curves/`` and ``comparison/`` from them, and returns the comparison.
    """
    games = split_features(features, cutoff)
    predictions = publish(
        fit_and_stack_predictions(
            games, Encoder.for_teams_of(games), learners, MARKET_BASELINE
        ),
        output,
        "predictions",
    )
    publish(resample_roc_curves(predictions), output, "roc_curves")
    is_market = F.col("model") == "market"
    global_window = Window.partitionBy()
    metric_gaps = {
        f"{metric}_gap": F.col(metric)
        - F.max(F.when(is_market, F.col(metric))).over(global_window)
        for metric in ("accuracy", "auc")
    }
    return publish(
        comparison(predictions, [*learners, *MARKET_BASELINE], games).withColumns(
            metric_gaps
        ),
        output,
        "comparison",
    )


def study_odds_as_inputs(
    features: DataFrame,
    output: str,
    cutoff: str = TEST_FROM,
    forest: RandomForestLearner = RandomForestLearner(),
) -> DataFrame:
    """Fit two classifiers with both moneylines as features instead of the teams, and compare with a random baseline."""
    games = split_features(features, cutoff)
    learners = {"logistic_regression": Logistic(), "random_forest": forest}
    baselines = {"random": random_scores}
    encoder = Encoder((*PITCHER_INPUTS, "home_ml", "away_ml"))
    predictions = publish(
        fit_and_stack_predictions(games, encoder, learners, baselines),
        output,
        "predictions",
    )
    return publish(
        comparison(predictions, [*learners, *baselines], games), output, "comparison"
    )


def place_value_bets(
    features: DataFrame,
    output: str,
    cutoff: str = TEST_FROM,
    learner: Learner = Logistic(),
) -> DataFrame:
    """Backtest the model's value bets on the test games, and write ``bets/`` and ``summary/``."""
    bets = publish(
        value_bets(predict_test_games(learner, split_features(features, cutoff))),
        output,
        "bets",
    )
    publish(summarize_bets(bets), output, "summary")
    return bets


def train_model(
    features: DataFrame,
    model: str,
    cutoff: str | None = None,
    learner: Learner = Logistic(),
) -> None:
    """Fit on the games before ``cutoff`` (by default, all with a start time), and save to the new folder ``model``."""
    games = split_features(features, cutoff or TEST_FROM)
    train_df = (
        filter_split(games, "train")
        if cutoff
        else games.filter(F.col("split").isNotNull())
    )
    Forecaster.fit(learner, Encoder.for_teams_of(games), train_df).save(
        games.sparkSession, model
    )


def forecast_upcoming(
    game_schedule: DataFrame, game_logs: DataFrame, model: str, output: str
) -> DataFrame:
    """Forecast upcoming games with a saved model, and write the results with fair moneylines to ``forecasts/``."""
    forecaster = Forecaster.load(game_schedule.sparkSession, model)
    scored_games = forecaster.forecast(
        with_upcoming_features(get_upcoming_games(game_schedule), game_logs)
    )
    forecasts = scored_games.select(
        "src_row", "date_start", "away", "home", "score", "prediction"
    )
    return publish(
        forecasts.withColumn("fair_home_ml", fair_price(F.col("score"))),
        output,
        "forecasts",
    )
