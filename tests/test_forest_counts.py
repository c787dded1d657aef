"""Tests for random forest histograms, which pack game and win counts into a single integer."""

import numpy as np
import pytest

from moundcast.models.compact import FeatureLayout
from moundcast.models.trees import NUM_BINS, build_selected_histograms
from tests.test_tree_routing import GAME_INDICES, make_random_codes


@pytest.mark.parametrize("layout", [FeatureLayout(9, 0, 0), FeatureLayout(9, 4, 3)])
def test_histograms_sum_packed_counts_for_features_selected_per_node(layout):
    rng = np.random.default_rng(4)
    codes = make_random_codes(layout)
    nodes = GAME_INDICES % 20
    feature_mask = rng.random((20, sum(layout))) < 0.25
    weights = rng.integers(1, 5, size=len(GAME_INDICES))
    counts = np.column_stack([weights, weights * (GAME_INDICES % 3 == 0)]).astype(
        np.uint32
    )
    indicators = [
        side == team
        for side, count in zip(codes[-2:], layout[1:])
        for team in range(1, count + 1)
    ]
    selected_numeric, selected_teams = map(
        np.argwhere, np.split(feature_mask, [layout.values], axis=1)
    )
    row_masks = [nodes == node for node in range(20)]
    row_masks += [
        (nodes == node) & (codes[feature] == code)
        for node, feature in selected_numeric
        for code in range(NUM_BINS)
    ]
    row_masks += [(nodes == node) & indicators[team] for node, team in selected_teams]
    histograms = build_selected_histograms(
        layout,
        feature_mask,
        [(codes, GAME_INDICES, nodes, counts.view(np.uint64).ravel())],
        np.uint64,
    )
    assert histograms.view(np.uint32).reshape(-1, 2).tolist() == [
        counts[mask].sum(axis=0).tolist() for mask in row_masks
    ]
