"""Tests that approximate results match the exact values within their stated error bounds."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from moundcast.games import get_finished_games
from moundcast.models.baselines import random_scores
from moundcast.models.uncertainty import compute_monthly_auc
from moundcast.queries import features, market, models
from tests.support.compare import as_dicts, assert_same_rows
from tests.support.data import make_df
from tests.support.plain_jobs import get_row_key
from tests.support.statistics import compute_auc, pairwise_auc


def test_monthly_auc(data):
    games = [row for row in data.defined("final_games") if row["date_start"]]
    months = {row["src_row"]: row["date_start"].date().replace(day=1) for row in games}
    scored = [
        (months[row["src_row"]], row)
        for row in data.defined("market_baseline")
        if row["split"]
    ]
    estimates = data.run(market.approx_roc_auc).collect()
    assert sorted(row.month for row in estimates) == sorted(
        {month for month, _ in scored}
    )
    for row in estimates:
        month_games = [game for month, game in scored if month == row.month]
        assert (row.positives, row.positives + row.negatives) == (
            sum(game["label"] for game in month_games),
            len(month_games),
        )
        assert row.auc == pytest.approx(compute_auc(month_games), abs=0.005)
        games_to_date = [game for month, game in scored if month <= row.month]
        assert row.auc_to_date == pytest.approx(compute_auc(games_to_date), abs=0.005)


def test_monthly_auc_distinguishes_nearly_equal_scores(spark):
    april, may = date(2025, 4, 1), date(2025, 5, 1)
    rows = [(april, 0.5 + step * 1e-8, int(step > 9)) for step in range(20)] + [
        (may, 0.9, 1)
    ]
    estimates_df = compute_monthly_auc(
        make_df(spark, "month date, score double, label int", rows)
    )
    assert sorted(estimates_df.collect()) == [
        (april, 10, 10, 1.0, 1.0),
        (may, 1, 0, None, 1.0),
    ]


def test_bootstrap_intervals_match_reference_and_are_deterministic(sample):
    test_rows = [
        row for row in sample.defined("market_baseline") if row["split"] == "test"
    ]
    scores, labels, predictions = np.array(
        [get_row_key(row, "score", "label", "prediction") for row in test_rows]
    ).T
    sample_indices = [
        np.arange(len(test_rows)),
        *np.random.default_rng(0).integers(len(test_rows), size=(2000, len(test_rows))),
    ]
    reference_metrics = {
        "accuracy": [
            np.mean(labels[idx] == predictions[idx]) for idx in sample_indices
        ],
        "auc": [pairwise_auc(scores[idx], labels[idx]) for idx in sample_indices],
    }
    intervals = sample.run(market.market_bootstrap_intervals).collect()
    assert sorted(row.metric for row in intervals) == list(reference_metrics)
    for row in intervals:
        exact, *resampled = reference_metrics[row.metric]
        assert (row.games, row.estimate) == (len(test_rows), pytest.approx(exact))
        assert [row.low, row.high] == pytest.approx(
            np.percentile(resampled, [2.5, 97.5]), abs=np.std(resampled)
        )
    assert sorted(sample.run(market.market_bootstrap_intervals).collect()) == sorted(
        intervals
    )


def test_feature_quantiles(data):
    values_by_group = defaultdict(list)
    for row in data.defined("feature_values"):
        if row["split"]:
            values_by_group[row["split"], row["feature"]].append(row["value"])
    profile = data.run(features.approx_feature_quantiles).collect()
    assert sorted(row[:2] for row in profile) == sorted(values_by_group)
    for row in profile:
        values = np.array(
            [value for value in values_by_group[row[:2]] if value is not None]
        )
        assert (row.present, row.missing) == (
            len(values),
            values_by_group[row[:2]].count(None),
        )
        assert (row.lowest, row.highest) == pytest.approx((values.min(), values.max()))
        for percentile in (1, 25, 50, 75, 99):
            estimate = row[f"p{percentile:02d}"]
            quantile = percentile / 100
            assert (values < estimate - 1e-9).sum() <= (quantile + 0.005) * len(
                values
            ) + 1
            assert (values <= estimate + 1e-9).sum() >= (quantile - 0.005) * len(
                values
            ) - 1


def test_matchup_counts(data):
    sides = data.defined("game_sides")
    estimates = data.run(features.approx_matchup_counts).collect()
    assert {row.season for row in estimates} == {2024, 2025, None}
    for row in estimates:
        season_sides = [side for side in sides if row.season in (None, side["season"])]
        starters_by_game = defaultdict(set)
        for side in season_sides:
            starters_by_game[side["src_row"]].add(side["name"])
        distinct_values = {
            "starters": {(side["name"],) for side in season_sides},
            "starter_pairs": set(map(frozenset, starters_by_game.values())),
            "starter_opponents": {
                get_row_key(side, "name", "opponent") for side in season_sides
            },
            "team_pairs": {
                frozenset(get_row_key(side, "league_id", "team", "opponent"))
                for side in season_sides
            },
        }
        assert row.games == len(starters_by_game)
        for name, values in distinct_values.items():
            assert row[name] == pytest.approx(
                sum(None not in value for value in values), rel=0.05, abs=2
            )


def test_random_scores_are_uniform_for_each_label(sample):
    rows = as_dicts(sample.run(models.random_baseline))
    assert all(
        0 <= row["score"] < 1 and row["prediction"] == (row["score"] > 0.5)
        for row in rows
    )
    for labels in ({0}, {1}, {0, 1}):
        scores = np.sort([row["score"] for row in rows if row["label"] in labels])
        assert np.abs(
            scores - np.arange(len(scores)) / len(scores)
        ).max() < 3 / np.sqrt(len(scores))


def test_random_scores_are_unique_and_deterministic_per_game(awkward):
    games_df = get_finished_games(awkward.tables["game_schedule"])
    scores_df = random_scores(games_df).select("src_row", "score")
    assert scores_df.select("score").distinct().count() == games_df.count()
    modified_df = games_df.repartition(3).withColumn("home_score", F.lit(99))
    assert_same_rows(
        random_scores(modified_df).select("src_row", "score"), scores_df, tolerance=0
    )
