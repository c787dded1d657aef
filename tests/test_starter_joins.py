"""Tests for the joins between games and their starting pitchers' logs."""

import re

from moundcast.features.starters import with_starter_features
from moundcast.games import get_finished_games
from moundcast.queries.features import build_games_with_features
from tests.support.compare import assert_same_rows


def test_only_starter_logs_are_shuffled_and_both_joins_sort_by_hashed_key(
    awkward, capsys
):
    features_df = build_games_with_features(awkward.tables)
    features_df.explain()
    plan = capsys.readouterr().out
    assert re.search("BroadcastHashJoin .* LeftSemi", plan)
    assert plan.count("SortMergeJoin [xxhash64") == 2
    games_df = get_finished_games(awkward.tables["game_schedule"])
    assert_same_rows(
        features_df, with_starter_features(games_df, awkward.tables["game_logs"])
    )
