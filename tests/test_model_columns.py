"""Tests for feature table column pruning in the model jobs."""

from moundcast.features.starters import FEATURES
from moundcast.plans.modelling import split_features
from moundcast.queries.features import build_games_with_features


def test_training_data_excludes_side_bets_and_starter_names(awkward):
    columns = set(
        split_features(
            build_games_with_features(awkward.tables, with_odds=True)
        ).columns
    )
    assert columns >= {"home_ml", "away_ml", "ou_line", "home_win", *FEATURES}
    assert not columns & {"over_odds", "rl_home", "home_starter"}
