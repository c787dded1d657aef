"""Test fitted models against the exact optimum where one exists, and by held-out accuracy otherwise."""

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from moundcast.games import get_finished_games
from moundcast.models import recurrent, sequence, studies
from moundcast.models.encoding import PITCHER_INPUTS, Encoder
from moundcast.models.forecaster import (
    Forecaster,
    TrainingSet,
    fit_on_train,
    filter_split,
    predict_test_games,
)
from moundcast.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    Logistic,
)
from moundcast.plans import model_store, modelling
from moundcast.queries import models, streams
from moundcast.queries.features import build_games_with_features
from moundcast.storage.scratch import materialize
from tests.support.compare import as_dicts, assert_same_rows
from tests.support.data import DataSet
from tests.support.plain_jobs import get_row_key, select_columns
from tests.support.statistics import (
    compute_auc,
    chances,
    to_dense_inputs,
    fit_reference_logistic,
    pairwise_auc,
)
from tests.support.stops import stopped_before_its_record

# Small ensembles for integration tests, where ensemble size does not matter.
SMALL_FOREST = RandomForestLearner(trees=50, max_depth=3)
SMALL_BOOSTING = GradientBoostingLearner(rounds=5)


@pytest.fixture(scope="module")
def games(sample):
    return materialize(build_games_with_features(sample.tables, with_odds=True))


@pytest.fixture(scope="module")
def plain(sample):
    """Return the sample's feature matrix as arrays, with reference logistic weights fitted on the training split."""
    matrix = sample.defined("feature_matrix")
    games_by_src_row = {row["src_row"]: row for row in sample.defined("final_games")}
    market_by_src_row = {
        row["src_row"]: row for row in sample.defined("market_baseline")
    }
    rows = [
        games_by_src_row[row["src_row"]] | market_by_src_row[row["src_row"]] | row
        for row in matrix
    ]
    inputs = to_dense_inputs(matrix)
    labels = np.array([row["label"] for row in matrix])
    train_mask = np.array([row["split"] == "train" for row in matrix])
    weights = fit_reference_logistic(inputs[train_mask], labels[train_mask])
    return SimpleNamespace(
        rows=rows, inputs=inputs, labels=labels, train=train_mask, weights=weights
    )


def compute_reference_scores(reference, weights, feature_rows):
    """Score rows containing the 26 features and both teams using a logistic model with the given ``weights``."""
    team_positions = {
        (side, row[side]): row[f"{side}_position"]
        for row in reference.rows
        for side in ("home", "away")
    }
    matrix = [
        {
            "width": len(weights) - 1,
            "pitcher_values": [row[name] or 0 for name in PITCHER_INPUTS],
        }
        | {
            f"{side}_position": team_positions.get((side, row[side]))
            for side in ("home", "away")
        }
        for row in feature_rows
    ]
    return dict(
        zip(
            (row["src_row"] for row in feature_rows),
            chances(weights, to_dense_inputs(matrix)),
        )
    )


def get_scores_by_src_row(rows):
    assert all(row["prediction"] == (row["score"] > 0.5) for row in rows)
    return {row["src_row"]: row["score"] for row in rows}


def test_encoded_vectors_match_feature_matrix(awkward):
    features_df = materialize(build_games_with_features(awkward.tables))
    vectors = dict(
        Encoder.for_teams_of(features_df)
        .encode(features_df)
        .select("src_row", "features")
        .collect()
    )
    matrix = awkward.defined("feature_matrix")
    assert np.allclose(
        [vectors[row["src_row"]].toArray() for row in matrix], to_dense_inputs(matrix)
    )


def test_logistic_scores_match_reference_model(sample, plain):
    scores = zip(plain.rows, chances(plain.weights, plain.inputs))
    expected = {
        row["src_row"]: score for row, score in scores if row["split"] == "test"
    }
    assert get_scores_by_src_row(
        as_dicts(sample.run(models.logistic_regression))
    ) == pytest.approx(expected, abs=0.005)


def test_logistic_weights_match_reference_model(sample, plain):
    weights = sorted(sample.run(models.logistic_weights).collect())
    assert [row.weight for row in weights] == pytest.approx(
        plain.weights[:-1], abs=0.02
    )
    assert tuple(row.feature for row in weights[:26]) == PITCHER_INPUTS
    assert all(
        weights[row["away_position"]][1:3] == ("away_team", row["away"])
        for row in plain.rows
        if row["away"]
    )


def test_upcoming_games_are_scored_by_model_trained_on_all_games(sample, plain):
    forecasts = as_dicts(sample.run(models.score_upcoming_games))
    expected = compute_reference_scores(
        plain,
        fit_reference_logistic(plain.inputs, plain.labels),
        sample.defined("upcoming_game_features"),
    )
    assert get_scores_by_src_row(forecasts) == pytest.approx(expected, abs=0.005)
    assert all((row["fair_home_ml"] < 0) == row["prediction"] for row in forecasts)


def test_streaming_forecasts_match_reference_model(sample, plain):
    expected_games = [
        row
        for row in sample.defined("schedule_with_latest_form")
        if str(row["date_start"]) >= "2025-09-01"
    ]
    forecasts = as_dicts(sample.run(streams.stream_game_forecasts))
    columns = ("src_row", "date_start", "home_era_before", "away_era_before")
    assert_same_rows(
        [select_columns(row, *columns) for row in forecasts],
        [select_columns(row, *columns) for row in expected_games],
    )
    assert get_scores_by_src_row(forecasts) == pytest.approx(
        compute_reference_scores(plain, plain.weights, expected_games), abs=0.005
    )


def test_ablation_matches_reference_models(sample, plain):
    inputs = np.column_stack([plain.inputs, [row["score"] for row in plain.rows]])
    column_ranges = {
        "season": (0, 14),
        "last3": (14, 26),
        "teams": (26, -1),
        "pitchers": (0, 26),
        "all": (0, -1),
    }
    results = {
        row.feature_group: row
        for row in sample.run(models.feature_group_ablation).collect()
    }
    assert len(results) == 6
    for group, column_range in (column_ranges | {"all_and_market": (0, None)}).items():
        group_inputs = inputs[:, slice(*column_range)]
        labels = plain.labels[~plain.train]
        scores = chances(
            fit_reference_logistic(
                group_inputs[plain.train], plain.labels[plain.train]
            ),
            group_inputs[~plain.train],
        )
        assert results[group][1:4] == (
            group_inputs.shape[1],
            plain.train.sum(),
            len(labels),
        )
        expected = np.mean((scores > 0.5) == labels), pairwise_auc(scores, labels)
        assert results[group][4:] == pytest.approx(expected, abs=0.01)


def test_backtest_trains_only_on_prior_months(sample, plain):
    months = np.array([row["date_start"].date().replace(day=1) for row in plain.rows])
    results = sorted(sample.run(models.walk_forward_backtest).collect())
    assert [row.month for row in results] == sorted(set(months))[1:]
    for row in results:
        train_mask, test_mask = months < row.month, months == row.month
        scores = chances(
            fit_reference_logistic(plain.inputs[train_mask], plain.labels[train_mask]),
            plain.inputs[test_mask],
        )
        assert (row.train_games, row.test_games) == (train_mask.sum(), test_mask.sum())
        assert row.auc == pytest.approx(
            pairwise_auc(scores, plain.labels[test_mask]), abs=0.005
        )
        assert row.market_auc == pytest.approx(
            compute_auc(
                [game for game, is_test in zip(plain.rows, test_mask) if is_test]
            )
        )


@pytest.mark.parametrize(
    "learner", [Logistic(max_iterations=10), SMALL_FOREST, SMALL_BOOSTING]
)
def test_scores_are_unaffected_by_test_labels_runs_odds_row_order_and_reload(
    spark, games, learner, tmp_path
):
    label = F.when(F.col("split") == "test", 1 - F.col("home_win")).otherwise(
        F.col("home_win")
    )
    modified_df = games.repartition(5).withColumns(
        {"home_win": label, "home_score": F.lit(0), "home_ml": F.lit(1.0)}
    )
    fit_on_train(learner, modified_df).save(spark, f"{tmp_path}/model")
    predictions_df = Forecaster.load(spark, f"{tmp_path}/model").forecast(
        filter_split(modified_df, "test")
    )
    assert_same_rows(
        predictions_df.select("src_row", "score"),
        predict_test_games(learner, games).select("src_row", "score"),
    )


def test_fit_cleans_up_and_interrupted_save_can_be_retried(spark, games, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    model_dir = str(tmp_path)
    paths_before = set(checkpoint_dir.glob("*/*"))
    forecaster = Forecaster.fit(Logistic(max_iterations=2), Encoder(), games)
    assert set(checkpoint_dir.glob("*/*")) <= paths_before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    with stopped_before_its_record():
        forecaster.save(spark, model_dir)
    with pytest.raises(FileNotFoundError):
        Forecaster.load(spark, model_dir)
    forecaster.save(spark, model_dir)
    assert Forecaster.load(spark, model_dir).is_fitted
    with pytest.raises(FileExistsError):
        forecaster.save(spark, model_dir)


def test_only_strictly_better_model_is_promoted_and_interrupted_submit_has_no_effect(
    spark, games, tmp_path
):
    store_dir = str(tmp_path)
    weak_learner = GradientBoostingLearner(rounds=1, max_depth=0)
    strong_learner = Logistic(max_iterations=10)
    model_store.submit_model(games, store_dir, learner=weak_learner)
    serving_dir = model_store.model_folder(spark, store_dir)
    with stopped_before_its_record():
        model_store.submit_model(games, store_dir, learner=strong_learner)
    assert model_store.model_folder(spark, store_dir) == serving_dir
    model_store.submit_model(games, store_dir, learner=weak_learner)
    assert model_store.model_folder(spark, store_dir) == serving_dir
    versions_df = model_store.submit_model(
        games, store_dir, learner=strong_learner
    ).select("version", "learner", "in_service")
    assert versions_df.collect() == [
        (1, weak_learner.name, False),
        (2, weak_learner.name, False),
        (3, strong_learner.name, True),
    ]


@pytest.fixture
def asked_for(monkeypatch):
    """Record the learners a query requests and fit smaller ensembles instead. Full-size ones are tested separately."""
    requested_learners = []
    original_fit = TrainingSet.fit

    def fit_small_ensemble(self, learner):
        requested_learners.append(learner)
        return original_fit(
            self,
            {
                RandomForestLearner: SMALL_FOREST,
                GradientBoostingLearner: GradientBoostingLearner(
                    rounds=15, max_depth=2
                ),
            }.get(type(learner), learner),
        )

    monkeypatch.setattr(TrainingSet, "fit", fit_small_ensemble)
    return requested_learners


@pytest.mark.parametrize(
    ("query", "learner"),
    [
        (models.random_forest, RandomForestLearner(400, 12, 20, 42)),
        (models.gradient_boosting, GradientBoostingLearner(300, 5, 0.05, 0.8, 0.8, 42)),
    ],
)
def test_tree_query_fits_expected_learner_and_scores_all_test_games(
    sample, plain, asked_for, query, learner
):
    rows = as_dicts(sample.run(query))
    assert asked_for == [learner]
    assert get_scores_by_src_row(rows).keys() == {
        row["src_row"] for row in plain.rows if row["split"] == "test"
    }
    assert compute_auc(rows) > 0.53


def test_feature_importance_uses_gradient_boosting(sample, asked_for):
    rows = sorted(
        sample.run(models.feature_importance).collect(), key=lambda row: row.rank
    )
    assert asked_for == [GradientBoostingLearner()]
    assert rows[0].base_auc > 0.53
    assert rows[0].importance == pytest.approx(
        max(row.base_auc - row.shuffled_auc for row in rows)
    )
    assert rows[0].importance > 0


@pytest.mark.parametrize(
    "query", [models.train_and_compare_models, models.raw_files_to_model_report]
)
def test_report_compares_all_three_learners(sample, asked_for, query):
    report = {row.model: row for row in sample.run(query).collect()}
    assert set(asked_for) == {
        Logistic(),
        RandomForestLearner(),
        GradientBoostingLearner(),
    }
    assert all(
        row.tn + row.fp + row.fn + row.tp == row.test_games > 0
        for row in report.values()
    )
    assert len({row.auc for row in report.values()}) == 4
    assert report["logistic_regression"].auc > 0.53


def test_best_version_is_promoted_and_all_versions_score_upcoming_games(
    sample, plain, asked_for
):
    rows = as_dicts(sample.run(models.promote_model))
    assert asked_for == [Logistic(), RandomForestLearner(), GradientBoostingLearner()]
    expected = compute_reference_scores(
        plain, plain.weights, sample.defined("upcoming_game_features")
    )
    assert Counter(row["version"] for row in rows) == dict.fromkeys(
        [1, 2, 3], len(expected)
    )
    assert {
        row["src_row"]: row["score"] for row in rows if row["version"] == 1
    } == pytest.approx(expected, abs=0.005)
    assert {row["test_auc"] for row in rows if row["in_service"]} == {
        max(row["test_auc"] for row in rows)
    }


def test_playoff_probabilities_sum_to_field_size_and_favour_actual_qualifiers(sample):
    rows = as_dicts(sample.run(models.playoff_chances))
    probs_by_league_season = defaultdict(list)
    for row in rows:
        probs_by_league_season[
            get_row_key(row, "league_id", "season", "field_size")
        ].append(row["playoff_chance"])
    assert all(
        sum(probs) == pytest.approx(min(key[2], len(probs)))
        for key, probs in probs_by_league_season.items()
    )
    assert (
        pairwise_auc(
            [row["playoff_chance"] for row in rows],
            [int(row["actual"]) for row in rows],
        )
        > 0.8
    )


def test_single_class_training_data_yields_no_predictions(games):
    assert predict_test_games(
        Logistic(), games.withColumn("home_win", F.lit(1))
    ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        models.random_forest,
        models.total_runs_model,
        models.pitcher_sequence_model,
        models.feature_group_ablation,
    ],
)
def test_models_handle_three_games_with_missing_features(spark, tmp_path, query):
    base_game = {
        "league_id": 1,
        "season": 2025,
        "start_time": "19:05",
        "status": "Final",
        "away_score": 1,
    }
    home_scores = {date(2025, 4, 1): 0, date(2025, 4, 2): 2, date(2025, 9, 1): 2}
    rows = [
        base_game | {"src_row": day.toordinal(), "game_date": day, "home_score": runs}
        for day, runs in home_scores.items()
    ]
    assert DataSet.write(spark, tmp_path, {"game_schedule": rows}).run(query).collect()


def test_sub_forests_sum_to_total_tree_count_and_use_distinct_seeds():
    estimators = RandomForestLearner().estimators(1000)
    assert sum(estimator.getNumTrees() for estimator in estimators) == 400
    assert len({estimator.getSeed() for estimator in estimators}) == len(estimators)


def test_full_size_models_meet_auc_threshold_and_report_matches_predictions(
    spark, data_dir, tmp_path
):
    dataset = DataSet(spark, data_dir / "sf0.1")
    games_df = build_games_with_features(dataset.tables, with_odds=True)
    report = {
        row["model"]: row
        for row in as_dicts(modelling.compare_with_market(games_df, str(tmp_path)))
    }
    assert report.keys() == {
        "logistic_regression",
        "random_forest",
        "gradient_boosting",
        "market",
    }
    confusion_by_split = {
        row["split"]: row for row in dataset.defined("confusion_matrix")
    }
    confusion_columns = ("tn", "fp", "fn", "tp")
    assert get_row_key(report["market"], *confusion_columns) == get_row_key(
        confusion_by_split["test"], *confusion_columns
    )
    predictions = as_dicts(spark.read.parquet(f"{tmp_path}/predictions"))
    for model, row in report.items():
        model_predictions = [
            prediction for prediction in predictions if prediction["model"] == model
        ]
        counts = Counter(
            2 * prediction["label"] + prediction["prediction"]
            for prediction in model_predictions
        )
        assert get_row_key(row, "train_games", "test_games") == (
            confusion_by_split["train"]["games"],
            len(model_predictions),
        )
        assert get_row_key(row, *confusion_columns, "home_wins") == (
            *(counts[cell] for cell in range(4)),
            counts[2] + counts[3],
        )
        assert 0.60 < row["auc"] == pytest.approx(compute_auc(model_predictions))
        assert row["auc_gap"] == pytest.approx(row["auc"] - report["market"]["auc"])
    roc_curves_df = spark.read.parquet(f"{tmp_path}/roc_curves")
    assert dict(roc_curves_df.groupBy("model").count().collect()) == dict.fromkeys(
        report, 300
    )


def test_models_with_odds_features_beat_random_baseline(sample):
    report = {row.model: row for row in sample.run(models.odds_feature_study).collect()}
    assert min(report["logistic_regression"].auc, report["random_forest"].auc) > 0.53
    assert report["random"].auc == pytest.approx(
        0.5, abs=3 / report["random"].test_games ** 0.5
    )


def test_most_top_ranked_teams_made_playoffs(sample):
    model_rankings = as_dicts(sample.run(models.postseason_validation))
    columns = ("league_id", "season", "team", "field_size", "actual")
    market_rankings = sample.defined("rank_teams")
    assert_same_rows(
        [select_columns(row, *columns) for row in model_rankings],
        [select_columns(row, *columns) for row in market_rankings],
    )
    ranks_by_league_season = defaultdict(list)
    for row in sorted(model_rankings, key=lambda row: (-row["strength"], row["team"])):
        ranks_by_league_season[get_row_key(row, "league_id", "season")].append(
            row["rank"]
        )
    assert all(
        ranks == list(range(1, len(ranks) + 1))
        for ranks in ranks_by_league_season.values()
    )
    assert np.mean([row["actual"] for row in model_rankings if row["picked"]]) > 0.5


def test_tuning_selects_best_hyperparameters_on_august_validation_set(sample, plain):
    results = sample.run(models.tune_random_forest).collect()
    fit_count = sum(str(row["date_start"]) < "2025-08" for row in plain.rows)
    split_sizes = fit_count, plain.train.sum() - fit_count
    assert sorted(row[:4] for row in results) == [
        (depth, min_rows, *split_sizes)
        for depth in (4, 8, 12)
        for min_rows in (20, 200)
    ]
    (selected,) = [row for row in results if row.chosen]
    assert selected.validation_auc == max(row.validation_auc for row in results) > 0.53
    assert max(results, key=lambda row: row.fit_auc)[:2] == (12, 20)


def test_permutation_importance_distinguishes_predictive_and_constant_features(
    games, small_blocks
):
    synthetic_label = F.coalesce((F.col("away_k9_before") > 8).cast("int"), F.lit(0))
    synthetic_df = games.withColumns(
        {"home_win": synthetic_label, "home_fip_before": F.lit(3.0)}
    )
    importances = studies.permutation_importance(
        fit_on_train(SMALL_BOOSTING, synthetic_df), filter_split(synthetic_df, "test")
    ).collect()
    by_feature = {row.feature: row for row in importances}
    assert sorted(row.rank for row in importances) == list(range(1, 29))
    assert by_feature["away_k9_before"].rank == 1
    assert by_feature["away_k9_before"][2:4] == (
        pytest.approx(1, abs=0.01),
        pytest.approx(0.5, abs=0.1),
    )
    assert by_feature["home_fip_before"].importance == 0


def test_team_features_are_added_to_standard_inputs(sample, plain):
    results = sample.run(models.team_feature_study).collect()
    extra_input_counts = {
        row.feature_group: row.inputs - plain.inputs.shape[1] for row in results
    }
    assert extra_input_counts == {
        "standard": 0,
        "offense": 6,
        "bullpen": 4,
        "elo": 1,
        "all": 11,
    }
    assert min(row.auc for row in results) > 0.53
    aucs = {row.feature_group: row.auc for row in results}
    assert len(set(aucs.values())) == len(aucs)
    for group, query_name in {
        "offense": "team_offense_features",
        "bullpen": "bullpen_features",
    }.items():
        extra_features = {
            row.pop("src_row"): list(row.values())[-extra_input_counts[group] :]
            for row in sample.defined(query_name)
        }
        inputs = np.column_stack(
            [plain.inputs, [extra_features[row["src_row"]] for row in plain.rows]]
        )
        scores = chances(
            fit_reference_logistic(inputs[plain.train], plain.labels[plain.train]),
            inputs[~plain.train],
        )
        assert aucs[group] == pytest.approx(
            pairwise_auc(scores, plain.labels[~plain.train]), abs=0.002
        )


def test_calibration_covers_all_test_games_with_odds_for_model_and_market(
    sample, plain
):
    game_counts = Counter()
    for row in sample.run(models.model_calibration).collect():
        assert row.bin / 10 <= row.mean_score < (row.bin + 1) / 10
        game_counts[row.model] += row.games
    expected_count = sum(
        row["split"] == "test" and None not in get_row_key(row, "home_ml", "away_ml")
        for row in plain.rows
    )
    assert game_counts == dict.fromkeys(
        ["logistic_regression", "market"], expected_count
    )


def test_model_lead_intervals_match_paired_bootstrap(sample, plain):
    test_mask = ~plain.train
    labels = plain.labels[test_mask]
    model_scores = chances(plain.weights, plain.inputs[test_mask])
    market_scores = np.array([row["score"] for row in plain.rows])[test_mask]
    metrics = {
        "accuracy": lambda y_score, y_true: np.mean((y_score > 0.5) == y_true),
        "auc": pairwise_auc,
    }
    sample_indices = [
        np.arange(test_mask.sum()),
        *np.random.default_rng(0).integers(
            test_mask.sum(), size=(1000, test_mask.sum())
        ),
    ]
    intervals = {
        row.metric: row for row in sample.run(models.model_lead_intervals).collect()
    }
    for name, metric in metrics.items():
        observed_diff, *bootstrap_diffs = (
            metric(model_scores[idx], labels[idx])
            - metric(market_scores[idx], labels[idx])
            for idx in sample_indices
        )
        expected = observed_diff, *np.percentile(bootstrap_diffs, [2.5, 97.5])
        assert intervals[name][3:] == pytest.approx(
            expected, abs=0.3 * np.std(bootstrap_diffs)
        )


def test_total_runs_model_beats_mean_baseline(sample, plain):
    rows = sample.run(models.total_runs_model).collect()
    assert len(rows) == (~plain.train).sum()
    assert all(
        row.own_line % 0.5 == 0 and abs(row.own_line - row.predicted_runs) <= 0.25
        for row in rows
    )
    actual, predicted = np.array(
        [
            (row.total_runs, row.predicted_runs)
            for row in rows
            if row.total_runs is not None
        ]
    ).T
    assert np.sqrt(np.mean((actual - predicted) ** 2)) < 0.98 * actual.std()


def test_value_bets_maximize_expected_value_and_settle_on_final_score(
    spark, sample, plain, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "scratch_folder", lambda spark, label: str(tmp_path))
    bets = {bet.src_row: bet for bet in sample.run(models.model_value_bets).collect()}
    reference_scores = dict(
        zip(
            (game["src_row"] for game in plain.rows),
            chances(plain.weights, plain.inputs),
        )
    )
    assert all(
        bet.score == pytest.approx(reference_scores[bet.src_row], abs=0.005)
        for bet in bets.values()
    )
    profits = []
    for game in plain.rows:
        moneylines = {side: game[f"{side}_ml"] or 0 for side in ("home", "away")}
        has_final_score = None not in get_row_key(game, "home_score", "away_score")
        if (
            game["split"] == "train"
            or not has_final_score
            or min(map(abs, moneylines.values())) < 100
        ):
            assert game["src_row"] not in bets
            continue
        bet = bets[game["src_row"]]
        payouts = {
            side: odds / 100 if odds > 0 else -100 / odds
            for side, odds in moneylines.items()
        }
        expected_values = {
            "home": bet.score * (payouts["home"] + 1) - 1,
            "away": (1 - bet.score) * (payouts["away"] + 1) - 1,
        }
        side = (
            max(expected_values, key=expected_values.get)
            if max(expected_values.values()) > 0
            else "none"
        )
        winner = ["away", "tie", "home"][
            np.sign(game["home_score"] - game["away_score"]) + 1
        ]
        profit = (
            0
            if side == "none" or winner == "tie"
            else payouts[side] if side == winner else -1
        )
        assert (bet.bet, bet.winner, bet.profit) == (
            side,
            winner,
            pytest.approx(profit),
        )
        profits += [profit] * (side != "none")
    summary = spark.read.parquet(f"{tmp_path}/summary").first()
    assert tuple(summary) == pytest.approx(
        (len(profits), sum(profits), np.mean(profits))
    )


def test_recurrent_gradient_matches_finite_differences_regardless_of_block_split():
    rng = np.random.default_rng(7)
    outings = rng.poisson(3, (12, recurrent.INPUT_SIZE)).astype(float)
    outings[2, 0] = outings[5, 3] = np.nan
    weights = recurrent.initialize_weights(0) + rng.normal(
        0, 0.1, len(recurrent.initialize_weights(0))
    )

    def run_forward_pass(params, *block_lengths):
        boundary_states = recurrent.propagate_boundary_states(
            recurrent.compute_block_transitions(
                params, outings, np.array(block_lengths)
            )
        )
        return recurrent.ForwardPass(
            params, outings, np.array(block_lengths), boundary_states
        )

    def compute_loss(params):
        return run_forward_pass(params, 12).loss_and_gradient()[0]

    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    for block_lengths in ([12], [4, 1, 3, 4]):
        assert run_forward_pass(weights, *block_lengths).loss_and_gradient()[
            1
        ] == pytest.approx(numerical_gradient, abs=1e-6)
        assert np.allclose(
            run_forward_pass(weights, *block_lengths).states,
            run_forward_pass(weights, 12).states,
        )


@pytest.mark.parametrize("count", [1, 2, 16, 17, 5000])
def test_chunked_recurrence_scan_matches_sequential_loop(count):
    factors, addends = (
        np.random.default_rng(count).random((2, count, recurrent.HIDDEN_SIZE)) ** 0.01
    )
    factors[::700], expected = 0, addends.copy()
    for step in range(1, count):
        expected[step] += factors[step] * expected[step - 1]
    assert np.allclose(recurrent._scan_linear_recurrence(factors, addends), expected)


def test_mini_batches_read_disjoint_files(awkward):
    logs_df = awkward.tables["game_logs"]
    batches = [
        batch_df.select(F.input_file_name(), F.size("step")).collect()
        for batch_df, _ in sequence._build_mini_batches(logs_df)
    ]
    files_per_batch = [{file for file, _ in batch} for batch in batches]
    assert sum(map(len, files_per_batch)) == len(set.union(*files_per_batch))
    assert (
        sum(outing_count for batch in batches for _, outing_count in batch)
        == logs_df.count()
    )


def test_missing_stat_has_zero_gradient_and_state_does_not_leak_between_careers():
    outings = np.full((4, recurrent.INPUT_SIZE), 3.0)
    outings[:, 1] = np.nan
    forward_pass = recurrent.ForwardPass(
        recurrent.initialize_weights(0),
        outings,
        np.array([2, 2]),
        np.zeros((2, *recurrent.BOUNDARY_STATE_SHAPE)),
    )
    readout_bias_gradient = forward_pass.loss_and_gradient()[1][
        -recurrent.OUTPUT_SIZE :
    ]
    assert (readout_bias_gradient != 0).tolist() == [
        True,
        False,
        True,
        True,
        True,
        True,
    ]
    assert np.allclose(forward_pass.states[:2], forward_pass.states[2:])


def test_blocks_cover_all_outings_and_scores_are_independent_of_task_count_and_block_size(
    awkward, monkeypatch, request
):
    games_df = get_finished_games(awkward.tables["game_schedule"])
    logs_df = awkward.tables["game_logs"]

    def compute_scores(num_tasks):
        monkeypatch.setattr(
            "moundcast.operators.tasks.shuffle_tasks", lambda spark: num_tasks
        )
        return get_scores_by_src_row(
            as_dicts(sequence.predict_from_sequences(games_df, logs_df, epochs=1))
        )

    baseline_scores = compute_scores(2)
    request.getfixturevalue("small_blocks")
    step_stats = (
        sequence.build_career_blocks(logs_df)
        .agg(F.sum(F.size("step")), F.max(F.size("step")))
        .first()
    )
    assert tuple(step_stats) == (logs_df.count(), 20)
    assert compute_scores(8) == pytest.approx(baseline_scores, abs=1e-6)


def test_sequence_model_predicts_held_out_games(sample, plain):
    rows = as_dicts(sample.run(models.pitcher_sequence_model))
    assert get_scores_by_src_row(rows).keys() == {
        row["src_row"] for row in plain.rows if row["split"] == "test"
    }
    assert compute_auc(rows) > 0.58
    outlook_diffs = [
        row["away_er_outlook_before"] - row["home_er_outlook_before"] for row in rows
    ]
    assert pairwise_auc(outlook_diffs, [row["label"] for row in rows]) > 0.55


def test_outlook_has_no_leakage_from_same_day_or_future_logs(awkward):
    games_df = materialize(
        get_finished_games(awkward.tables["game_schedule"]).filter(
            "date(date_start) <= '2025-09-10'"
        )
    )
    logs_df = awkward.tables["game_logs"]
    modified_logs_df = logs_df.withColumn(
        "er", F.when(F.col("game_date") >= "2025-09-10", 30).otherwise(F.col("er"))
    )
    assert_same_rows(
        sequence.with_outlook(games_df, modified_logs_df, epochs=1),
        sequence.with_outlook(games_df, logs_df, epochs=1),
    )
