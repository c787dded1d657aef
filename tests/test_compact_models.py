"""Test compact models for large training sets against Spark ML, brute-force split search and the exact optimum."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD

from moundcast.models import ensembles
from moundcast.models.compact import FeatureLayout
from moundcast.models.encoding import Encoder
from moundcast.models.forecaster import COMPACT_THRESHOLD_SETTING, Forecaster
from moundcast.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    Logistic,
)
from moundcast.models.trees import (
    NUM_BINS,
    Tree,
    build_selected_histograms,
    get_code_dtype,
)
from moundcast.session import default_setting
from moundcast.storage.scratch import materialize
from tests.support.data import make_df
from tests.support.statistics import chances, fit_reference_logistic, pairwise_auc

INPUT_SCHEMA = """
    league_id bigint, season int, date_start timestamp_ntz, home string, away string, a double, b double,
    home_win int"""


@pytest.fixture(scope="module")
def games(spark):
    """Synthetic games whose outcomes depend on two low-cardinality features, one home team and one away team."""
    rng, rows = np.random.default_rng(3), []
    for index in range(2000):
        home, away = (["A", "B", "C", None][team] for team in rng.integers(4, size=2))
        a, b = rng.integers(12, size=2).astype(float).tolist()
        margin = 0.3 * (a - b) + (home == "B") - 1.5 * (away == "C") + rng.logistic()
        rows.append(
            (
                1,
                2025,
                datetime(2025, 4, 1) + timedelta(minutes=index),
                home,
                away,
                a,
                b,
                int(margin > 0),
            )
        )
    return materialize(make_df(spark, INPUT_SCHEMA, rows))


@pytest.fixture(scope="module")
def encoder(games):
    return Encoder.for_teams_of(games, ["a", "b"])


def fit_compact(learner, encoder, games):
    with default_setting(games.sparkSession, COMPACT_THRESHOLD_SETTING, "0"):
        forecaster = Forecaster.fit(learner, encoder, games)
    assert forecaster.compact is not None
    return forecaster


def column(df, column_name):
    return np.array(
        [value for _, value in sorted(df.select("date_start", column_name).collect())]
    )


def scores(forecaster, games):
    return column(forecaster.forecast(games), "score")


def test_boosting_without_sampling_matches_spark_ml_and_cleans_up_rdds(
    spark, games, encoder, monkeypatch
):
    learner = GradientBoostingLearner(4, 3, 0.3, 1.0, 1.0)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    monkeypatch.setattr(ensembles, "_ROUNDS_PER_CHECKPOINT", 2)

    def get_checkpoints_and_cached_rdds():
        return {*checkpoint_dir.glob("*/rdd-*"), *spark._jsc.getPersistentRDDs()}

    before_fit = get_checkpoints_and_cached_rdds()
    compact = fit_compact(learner, encoder, games)
    assert get_checkpoints_and_cached_rdds() <= before_fit
    assert scores(compact, games) == pytest.approx(
        scores(Forecaster.fit(learner, encoder, games), games), abs=1e-5
    )


@pytest.mark.parametrize(
    "layout",
    [
        FeatureLayout(3, 4, 300),
        FeatureLayout(0, 3, 2),
        FeatureLayout(4, 0, 0),
        FeatureLayout(0, 0, 0),
    ],
)
def test_splits_match_brute_force_search_over_selected_features(layout):
    rng = np.random.default_rng(5)
    games = np.arange(600)
    min_leaf_size = 10
    cardinalities = [NUM_BINS] * layout.values + [layout.home + 1, layout.away + 1]
    codes = np.array(
        [rng.integers(count, size=len(games)) for count in cardinalities],
        get_code_dtype(layout),
    )
    indicators = [
        side == team
        for side, count in zip(codes[-2:], layout[1:])
        for team in range(1, count + 1)
    ]
    features = [*codes[:-2], *indicators]
    targets = rng.random(len(games))

    def compute_split_error(node_mask, right_mask):
        child_targets = (
            targets[node_mask & right_mask],
            targets[node_mask & ~right_mask],
        )
        return (
            sum(len(child) * child.var() for child in child_targets)
            if min(map(len, child_targets)) >= min_leaf_size
            else np.inf
        )

    tree = Tree.leaves(codes.dtype)
    while tree.open_nodes and tree.depth < 4:
        feature_masks = rng.random((tree.open_nodes, sum(layout))) < 0.7
        nodes = tree.nodes_of(codes, games)
        nodes, is_active = nodes - tree.first_open, nodes >= tree.first_open
        histograms = build_selected_histograms(
            layout,
            feature_masks,
            [(codes, games[is_active], nodes[is_active], 1 + 1j * targets[is_active])],
        )
        tree, _ = tree.grown(layout, feature_masks, histograms, min_leaf_size)
        for node, feature_mask in enumerate(feature_masks):
            node_mask = nodes == node
            split_errors = [
                compute_split_error(node_mask, features[index] > threshold)
                for index in np.flatnonzero(feature_mask)
                for threshold in range(NUM_BINS)
            ]
            min_error = min([node_mask.sum() * targets[node_mask].var(), *split_errors])
            assert (
                (tree.predict(codes) - targets)[node_mask] ** 2
            ).sum() == pytest.approx(min_error)


def test_random_forest_builds_all_trees_and_matches_spark_ml(games, encoder):
    learner = RandomForestLearner(max_depth=4)
    compact = fit_compact(learner, encoder, games)
    expected = scores(Forecaster.fit(learner, encoder, games), games)
    assert len({tree.mean.tobytes() for tree in compact.compact.trees}) == 400
    assert np.abs(scores(compact, games) - expected).mean() < 0.02


@pytest.mark.parametrize(
    "learner",
    [
        RandomForestLearner(trees=5, max_depth=3),
        GradientBoostingLearner(rounds=2, max_depth=2),
        Logistic(),
    ],
)
def test_compact_scores_are_unchanged_by_partitioning_row_order_and_save_load(
    spark, games, encoder, learner, tmp_path, monkeypatch
):
    expected = scores(fit_compact(learner, encoder, games), games)
    assert pairwise_auc(expected, column(games, "home_win")) > 0.7
    monkeypatch.setattr(ensembles, "_MOST_ROWS_PER_TASK", 700)
    fit_compact(learner, encoder, games.repartition(5)).save(spark, str(tmp_path))
    assert scores(Forecaster.load(spark, str(tmp_path)), games) == pytest.approx(
        expected, abs=1e-12
    )


def test_logistic_regression_converges_to_optimum_in_six_iterations(games, encoder):
    vectors = sorted(encoder.encode(games).select("date_start", "features").collect())
    features = np.array([vector.toArray() for _, vector in vectors])
    weights = fit_reference_logistic(features, column(games, "home_win"))
    forecaster = fit_compact(Logistic(max_iterations=6), encoder, games)
    assert forecaster.compact.coefficients == pytest.approx(weights[:-1], abs=1e-4)
    assert scores(forecaster, games) == pytest.approx(
        chances(weights, features), abs=1e-4
    )


def test_boosting_persists_every_third_round_without_changing_scores(
    games, encoder, monkeypatch
):
    learner = GradientBoostingLearner(rounds=6, max_depth=2)
    persist_calls = []
    original_persist = RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persist_calls.append(level) or original_persist(rdd, level),
    )
    forecaster = fit_compact(learner, encoder, games)
    assert len(persist_calls) == 3
    monkeypatch.setattr(ensembles, "_ROUNDS_PER_STORE", 1)
    assert (
        scores(forecaster, games).tolist()
        == scores(fit_compact(learner, encoder, games), games).tolist()
    )
