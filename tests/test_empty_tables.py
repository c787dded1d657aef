"""Tests that every query handles empty input tables."""

import pytest

from moundcast.cli import get_named_queries

# Reports with one row per model, metric or feature still return those rows on empty input.
FIXED_ROW_COUNTS = {
    "feature_group_ablation": 6,
    "feature_importance": 28,
    "feature_signal": 26,
    "logistic_weights": 26,
    "market_bootstrap_intervals": 2,
    "odds_feature_study": 3,
    "raw_files_to_model_report": 4,
    "team_feature_study": 5,
    "train_and_compare_models": 4,
    "tune_random_forest": 6,
}


@pytest.mark.parametrize("name", sorted(get_named_queries()))
def test_query_handles_empty_input(empty, name):
    assert len(empty.run(get_named_queries()[name]).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
