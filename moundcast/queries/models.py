"""Model training and evaluation queries. Unless noted otherwise, models train on games before September 2025."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundcast.features.elo import pregame_elo
from moundcast.features.starters import with_upcoming_features
from moundcast.features.teams import with_bullpen_features, with_offense
from moundcast.games import (
    GAME_KEY,
    TEAM_SEASON_KEY,
    get_finished_games,
    get_upcoming_games,
)
from moundcast.models import sequence, studies, totals, uncertainty
from moundcast.models.baselines import market_scores, random_scores
from moundcast.models.evaluation import (
    compute_calibration,
    select_predictions,
    union_predictions,
)
from moundcast.models.forecaster import (
    Forecaster,
    fit_on_train,
    filter_split,
    predict_test_games,
)
from moundcast.models.learners import (
    STANDARD_LEARNERS,
    GradientBoostingLearner,
    RandomForestLearner,
    Logistic,
)
from moundcast.plans import end_to_end, model_store, modelling
from moundcast.queries.features import build_games_with_features
from moundcast.reports import playoffs, teams
from moundcast.sources.tables import Tables
from moundcast.storage.scratch import materialize, scratch_folder


def _materialize_features(
    spark: SparkSession, data_dir: str, with_odds: bool = False
) -> DataFrame:
    return materialize(
        modelling.select_model_columns(
            build_games_with_features(Tables(spark, data_dir), with_odds)
        )
    )


def random_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every finished game a reproducible random score, as a baseline that any model must beat."""
    return select_predictions(
        random_scores(get_finished_games(Tables(spark, data_dir)["game_schedule"])),
        "src_row",
        "split",
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each test game with logistic regression."""
    return select_predictions(
        predict_test_games(Logistic(), _materialize_features(spark, data_dir)),
        "src_row",
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each test game with a random forest."""
    return select_predictions(
        predict_test_games(
            RandomForestLearner(), _materialize_features(spark, data_dir)
        ),
        "src_row",
    )


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each test game with gradient-boosted trees."""
    return select_predictions(
        predict_test_games(
            GradientBoostingLearner(), _materialize_features(spark, data_dir)
        ),
        "src_row",
    )


def pitcher_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each test game with a recurrent model of both starters' full careers.

    Each outlook column is the log ratio of a starter's expected earned runs per out to that of an unknown starter.
    """
    tables = Tables(spark, data_dir)
    scored = sequence.predict_from_sequences(
        get_finished_games(tables["game_schedule"]), tables["game_logs"]
    )
    return select_predictions(
        scored, "src_row", "home_er_outlook_before", "away_er_outlook_before"
    )


def total_runs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test game's over/under line from pregame features and return it with the bookmaker's line."""
    predictions = totals.predict_total_runs(
        _materialize_features(spark, data_dir, with_odds=True)
    )
    return predictions.select(
        "src_row", "total_runs", "ou_line", "predicted_runs", "own_line"
    )


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three classifiers and compare each with the betting market on the same test games."""
    features = build_games_with_features(Tables(spark, data_dir), with_odds=True)
    return modelling.compare_with_market(features, scratch_folder(spark, "models"))


def raw_files_to_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model comparison for leagues available only as raw files, in one restartable run."""
    inputs = Tables(spark, data_dir).named(
        "workbooks", "log_files", "player_pages", "players", "slug_overrides"
    )
    return end_to_end.report_from_raw_files(
        **inputs, output=scratch_folder(spark, "report")
    )


def odds_feature_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two classifiers trained on both moneylines and the pitcher features against a random baseline."""
    features = build_games_with_features(Tables(spark, data_dir), with_odds=True)
    return modelling.study_odds_as_inputs(features, scratch_folder(spark, "study"))


def postseason_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by the gradient boosting model's season strength and compare the top teams with the playoff teams."""
    games = _materialize_features(spark, data_dir)
    scored = fit_on_train(GradientBoostingLearner(), games).score(
        games.filter(F.col("split").isNotNull())
    )
    strengths = teams.compute_season_strength(scored).select(
        *TEAM_SEASON_KEY, "games", "strength"
    )
    ranked = teams.rank_against_playoffs(
        strengths, Tables(spark, data_dir)["playoff_teams"], F.col("strength")
    )
    return ranked.drop("rank_from_bottom")


def score_upcoming_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression model on all finished games, then reload it to score upcoming games."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "forecasts")
    modelling.train_model(build_games_with_features(tables), f"{output_dir}/model")
    return modelling.forecast_upcoming(
        tables["game_schedule"], tables["game_logs"], f"{output_dir}/model", output_dir
    )


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the three learners to a new model store, then reload each version and score upcoming games."""
    tables = Tables(spark, data_dir)
    store_dir = scratch_folder(spark, "models")
    features = _materialize_features(spark, data_dir)
    upcoming = materialize(
        with_upcoming_features(
            get_upcoming_games(tables["game_schedule"]), tables["game_logs"]
        )
    )
    scores = []
    for version, learner in enumerate(STANDARD_LEARNERS.values(), 1):
        model_store.submit_model(features, store_dir, learner=learner)
        forecaster = Forecaster.load(
            spark, model_store.model_folder(spark, store_dir, version)
        )
        scores.append(
            forecaster.forecast(upcoming).select(
                F.lit(version).alias("version"), "src_row", "score"
            )
        )
    return F.broadcast(model_store.list_versions(spark, store_dir)).join(
        reduce(DataFrame.unionByName, scores), "version"
    )


def playoff_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's playoff probability using logistic regression predictions for games from September on."""
    games = _materialize_features(spark, data_dir)
    remaining_games = predict_test_games(Logistic(), games)
    return playoffs.estimate_playoff_probabilities(
        filter_split(games, "train"),
        remaining_games,
        Tables(spark, data_dir)["playoff_teams"],
    )


def model_value_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and settle the logistic regression model's moneyline value bets on the test games."""
    features = build_games_with_features(Tables(spark, data_dir), with_odds=True)
    return modelling.place_value_bets(features, scratch_folder(spark, "bets"))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, fit logistic regression on all earlier games and compare it with the market."""
    return studies.evaluate_walk_forward(
        _materialize_features(spark, data_dir, with_odds=True)
    )


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate six random forest hyperparameter settings on August 2025, training on earlier games."""
    return studies.tune_forest(_materialize_features(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a logistic regression ablation over the season form, recent form, team identity and market features."""
    return studies.ablation(_materialize_features(spark, data_dir, with_odds=True))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's permutation importance as the drop in the gradient boosting model's test AUC."""
    games = _materialize_features(spark, data_dir)
    return studies.permutation_importance(
        fit_on_train(GradientBoostingLearner(), games), filter_split(games, "test")
    )


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression weights: the effect of each pitcher feature and team on home win odds."""
    return studies.compute_linear_weights(_materialize_features(spark, data_dir))


def _linear_and_market_predictions(
    spark: SparkSession, data_dir: str, *keep: str
) -> DataFrame:
    games = _materialize_features(spark, data_dir, with_odds=True)
    model_predictions = predict_test_games(Logistic(), games)
    market_predictions = market_scores(filter_split(games, "test"))
    return union_predictions(
        {"logistic_regression": model_predictions, "market": market_predictions},
        "src_row",
        *keep,
    )


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the calibration of logistic regression and the market on test games with both moneylines."""
    predictions = _linear_and_market_predictions(spark, data_dir, "home_ml", "away_ml")
    return compute_calibration(
        predictions.dropna(subset=["home_ml", "away_ml"]), ["model"]
    )


def model_lead_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logistic regression's test accuracy and AUC gains over the market, with paired 95% confidence intervals."""
    return uncertainty.compute_paired_difference_intervals(
        materialize(_linear_and_market_predictions(spark, data_dir))
    )


def team_feature_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether team offense, bullpen and Elo features improve on starter features and team identity alone."""
    games = _materialize_features(spark, data_dir)
    # Project first so the 26 pitcher features are not carried through the team feature joins.
    results = games.select("src_row", *GAME_KEY, "home_score", "away_score")
    team_features = with_bullpen_features(
        with_offense(results), Tables(spark, data_dir)["game_logs"]
    ).drop(*results.columns[1:])
    all_features = games.join(team_features.hint("merge"), "src_row").join(
        pregame_elo(games).hint("merge"), "src_row", "left"
    )
    return studies.team_feature_gains(materialize(all_features))
