"""Tests that a feature table is materialized only once, regardless of how many jobs use it."""

from moundcast.plans.modelling import split_features
from moundcast.queries.features import build_games_with_features
from moundcast.storage.scratch import materialize
from tests.support.compare import assert_same_rows


def test_split_features_reuses_materialized_files(awkward):
    features_df = build_games_with_features(awkward.tables)
    materialized_df = materialize(features_df)
    split_df = split_features(materialized_df, "2025-05-01")
    assert set(split_df.inputFiles()) == set(materialized_df.inputFiles())
    assert_same_rows(split_df, split_features(features_df, "2025-05-01"))
