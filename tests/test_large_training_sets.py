"""Tests for model queries on the compact code path used for large training sets."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from moundcast.models.forecaster import COMPACT_THRESHOLD_SETTING, TrainingSet
from moundcast.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    Logistic,
)
from moundcast.queries import models, streams
from moundcast.session import default_setting
from tests.support.compare import as_dicts
from tests.support.statistics import compute_auc

SMALL_MODEL_PARAMS = {
    RandomForestLearner: {"trees": 12, "max_depth": 3},
    GradientBoostingLearner: {"rounds": 6, "max_depth": 2},
    Logistic: {},
}


@pytest.fixture
def run_as_large(sample, monkeypatch):
    """Return a query runner that uses smaller ensembles and asserts that every fitted model is compact."""
    original_fit = TrainingSet.fit

    def fit_small_model(self, learner, *args):
        forecaster = original_fit(
            self, replace(learner, **SMALL_MODEL_PARAMS[type(learner)]), *args
        )
        assert forecaster.compact is not None
        return forecaster

    def run(query):
        with monkeypatch.context() as patch, default_setting(
            sample.spark, COMPACT_THRESHOLD_SETTING, "0"
        ):
            patch.setattr(TrainingSet, "fit", fit_small_model)
            return as_dicts(sample.run(query))

    return run


@pytest.mark.parametrize(
    ("query", "key", "figure", "tolerance"),
    [
        (models.model_value_bets, "src_row", "score", 0.005),
        (models.logistic_weights, "position", "weight", 0.02),
        (streams.stream_game_forecasts, "src_row", "score", 0.005),
    ],
)
def test_compact_linear_model_matches_default_path(
    sample, run_as_large, query, key, figure, tolerance
):
    expected = dict(sample.run(query).select(key, figure).collect())
    assert {row[key]: row[figure] for row in run_as_large(query)} == pytest.approx(
        expected, abs=tolerance
    )


def test_boosted_trees_predict_held_out_games(run_as_large):
    assert compute_auc(run_as_large(models.gradient_boosting)) > 0.53


def test_random_forest_predicts_held_out_games(run_as_large):
    assert compute_auc(run_as_large(models.random_forest)) > 0.53


def test_feature_importance_ranks_all_features(run_as_large):
    rows = run_as_large(models.feature_importance)
    assert sorted(row["rank"] for row in rows) == list(range(1, 29))
    assert max(row["importance"] for row in rows) > 0


def test_models_without_team_features_learn_from_odds(run_as_large):
    aucs = {row["model"]: row["auc"] for row in run_as_large(models.odds_feature_study)}
    assert min(aucs["logistic_regression"], aucs["random_forest"]) > 0.53


def test_each_reloaded_model_version_scores_upcoming_games(sample, run_as_large):
    rows = run_as_large(models.promote_model)
    upcoming = sample.defined("upcoming_game_features")
    assert Counter(row["version"] for row in rows) == dict.fromkeys(
        [1, 2, 3], len(upcoming)
    )
    assert {row["test_auc"] for row in rows if row["in_service"]} == {
        max(row["test_auc"] for row in rows)
    }


def test_three_learners_share_one_training_set(run_as_large):
    assert [
        row["auc"] > 0.53 for row in run_as_large(models.train_and_compare_models)
    ] == [True] * 4


def test_top_ranked_teams_have_above_average_playoff_rate(run_as_large):
    rows = run_as_large(models.postseason_validation)
    assert np.mean([row["actual"] for row in rows if row["picked"]]) > np.mean(
        [row["actual"] for row in rows]
    )


def test_tuning_selects_forest_with_highest_validation_auc(run_as_large):
    rows = run_as_large(models.tune_random_forest)
    assert len(rows) == 6
    assert [row["validation_auc"] for row in rows if row["chosen"]] == [
        max(row["validation_auc"] for row in rows)
    ]


def test_report_from_raw_files_evaluates_four_models_on_all_test_games(run_as_large):
    rows = run_as_large(models.raw_files_to_model_report)
    assert len({row["auc"] for row in rows}) == 4
    assert all(
        row["tn"] + row["fp"] + row["fn"] + row["tp"] == row["test_games"] > 0
        for row in rows
    )


def test_ablation_fits_every_feature_group(run_as_large):
    aucs = {
        row["feature_group"]: row["auc"]
        for row in run_as_large(models.feature_group_ablation)
    }
    assert len(set(aucs.values())) == 6
    assert min(aucs["teams"], aucs["pitchers"], aucs["all"]) > 0.53
