"""Tests that tuning a large forest fits it once and truncates its trees to get the shallower forests."""

from dataclasses import replace

from moundcast.models import learners, studies
from moundcast.models.forecaster import COMPACT_THRESHOLD_SETTING
from moundcast.queries.features import build_games_with_features
from moundcast.session import default_setting
from moundcast.storage.scratch import materialize


def test_single_fit_matches_metrics_of_separate_fits_per_depth(sample, monkeypatch):
    games_df = materialize(build_games_with_features(sample.tables))
    fitted_depths = []
    fit_forest = learners.fit_forest

    def tune():
        with default_setting(sample.spark, COMPACT_THRESHOLD_SETTING, "0"):
            return sorted(
                studies.tune_forest(
                    games_df, (2, 7, 0, 6), (20,), learners.RandomForestLearner(trees=3)
                ).collect()
            )

    def fit_each_depth(training_set, depths, learner):
        return [training_set.fit(replace(learner, max_depth=depth)) for depth in depths]

    monkeypatch.setattr(
        learners,
        "fit_forest",
        lambda *args: fitted_depths.append(args[2]) or fit_forest(*args),
    )
    single_fit_results = tune()
    assert fitted_depths == [7]
    monkeypatch.setattr(studies, "_forests_by_depth", fit_each_depth)
    assert single_fit_results == tune()
