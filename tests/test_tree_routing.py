"""Test tree routing and histogram aggregation against reference loops on synthetic feature codes."""

import gc

import numpy as np
import pytest

from moundcast.models.compact import FeatureLayout
from moundcast.models.trees import (
    NUM_BINS,
    Tree,
    build_all_histograms,
    build_selected_histograms,
    get_code_dtype,
)
from moundcast.operators.tasks import freeze_worker_gc

GAME_INDICES = np.arange(1500)


class LookupCountingCodes(np.ndarray):
    """Feature code array that counts calls to `take`, used for per-game lookups."""

    lookups = 0

    def take(self, indices):
        self.lookups += 1
        return np.asarray(self).take(indices)


def make_random_codes(layout):
    rng = np.random.default_rng(1)
    cardinalities = [NUM_BINS] * layout.values + [layout.home + 1, layout.away + 1]
    return np.array(
        [rng.integers(count, size=len(GAME_INDICES)) for count in cardinalities],
        get_code_dtype(layout),
    )


def make_random_tree(layout, codes, depth):
    rng = np.random.default_rng(2)
    tree = Tree.leaves(codes.dtype)
    game_stats = 1 + 1j * rng.integers(2, size=len(GAME_INDICES))
    while tree.depth < depth:
        feature_mask = rng.random((tree.open_nodes, sum(layout))) < 0.7
        nodes = tree.nodes_of(codes, GAME_INDICES)
        active = nodes >= tree.first_open
        histograms = build_selected_histograms(
            layout,
            feature_mask,
            [
                (
                    codes,
                    GAME_INDICES[active],
                    nodes[active] - tree.first_open,
                    game_stats[active],
                )
            ],
        )
        tree, _ = tree.grown(layout, feature_mask, histograms, 3)
    return tree


def traverse_tree(tree, game_codes):
    node = 0
    while tree.child[node] != node:
        node = tree.child[node] + (
            0
            <= int(game_codes[tree.column[node]]) - int(tree.low[node])
            <= tree.span[node]
        )
    return node


@pytest.mark.parametrize("layout", [FeatureLayout(5, 4, 3), FeatureLayout(4, 3, 300)])
@pytest.mark.parametrize(("depth", "lookups"), [(0, 0), (1, 0), (5, 0), (9, 4)])
def test_routes_games_to_leaves_without_lookups_in_first_five_levels(
    layout, depth, lookups
):
    codes = make_random_codes(layout)
    tree = make_random_tree(layout, codes, depth)
    counting_codes = codes.view(LookupCountingCodes)
    expected = [traverse_tree(tree, game_codes) for game_codes in codes.T]
    assert tree.nodes_of(counting_codes, GAME_INDICES[::3]).tolist() == expected[::3]
    assert counting_codes.lookups == lookups
    assert tree.predict(codes, 0.5).tolist() == (tree.mean[expected] / 2).tolist()


@pytest.mark.parametrize(
    "layout", [FeatureLayout(5, 4, 300), FeatureLayout(4, 0, 0), FeatureLayout(0, 2, 2)]
)
@pytest.mark.parametrize("count", [3, 40])
def test_builds_one_histogram_per_column(layout, count):
    codes = make_random_codes(layout)
    games = GAME_INDICES[::2]
    cardinalities = [NUM_BINS] * layout.values + [layout.home + 1, layout.away + 1]
    expected = [np.zeros((count, num_bins), complex) for num_bins in cardinalities]
    for game in games:
        for histogram, code in zip(expected, codes[:, game]):
            histogram[game % count, code] += 1 + 1j * game
    assert (
        build_all_histograms(
            layout, count, [(codes, games, games % count, 1 + 1j * games)]
        )
        == np.hstack(expected)
    ).all()


def test_freeze_worker_gc_leaves_few_tracked_objects(spark):
    def count_tracked_objects(_):
        freeze_worker_gc()
        return [len(gc.get_objects())]

    assert (
        max(
            spark.sparkContext.parallelize(range(4), 4)
            .mapPartitions(count_tracked_objects)
            .collect()
        )
        <= 10_000
    )
