"""Model experiments: walk-forward evaluation, feature ablation, hyperparameter tuning and feature importance.

Each takes a materialized feature table with ``split`` and ``home_win``. Independent fits run concurrently.
Unpartitioned windows only run over small aggregates, with one row per month, hyperparameter set or feature.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import chain, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundcast.features.starters import FEATURES
from moundcast.features.teams import BULLPEN_FEATURES, OFFENSE_FEATURES
from moundcast.functions.clock import month_of
from moundcast.functions.numbers import uniform_hash
from moundcast.games import GAME_KEY, SIDES, timestamp_literal
from moundcast.models.baselines import market_scores
from moundcast.models.encoding import (
    PITCHER_INPUTS,
    RECENT_INPUTS,
    SEASON_INPUTS,
    Encoder,
)
from moundcast.models.ensembles import truncate_forest
from moundcast.models.evaluation import (
    select_predictions,
    compute_model_metrics,
    compute_metrics,
    split_sizes,
    union_predictions,
)
from moundcast.models.forecaster import (
    Forecaster,
    TrainingSet,
    fit_on_train,
    filter_split,
    training_set,
)
from moundcast.models.learners import SEED, RandomForestLearner, Learner, Logistic
from moundcast.operators import roc
from moundcast.operators.joins import null_safe_join
from moundcast.operators.ordered import number_rows
from moundcast.operators.tasks import run_concurrently, repartition_small_scan
from moundcast.storage.scratch import materialize

VALIDATE_FROM = "2025-08-01"

_MAX_CONCURRENT_FORESTS = 2


def evaluate_walk_forward(games: DataFrame, learner: Learner = Logistic()) -> DataFrame:
    """Evaluate each month with a model trained on all earlier games, alongside the market baseline's metrics."""
    encoder = Encoder.for_teams_of(games)
    games = games.filter(F.col("date_start").isNotNull()).withColumn(
        "month", month_of("date_start")
    )
    prior_months = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months_df = materialize(
        games.groupBy("month")
        .agg(F.count("*").alias("test_games"), F.sum("home_win").alias("wins"))
        .withColumns(
            {
                "train_games": F.sum("test_games").over(prior_months),
                "wins": F.sum("wins").over(prior_months),
            }
        )
        .filter((F.col("wins") > 0) & (F.col("wins") < F.col("train_games")))
        .select("month", "train_games", "test_games")
    )

    month_starts = [row.month.isoformat() for row in months_df.collect()]
    with training_set(encoder, games) as examples:
        forecasters = run_concurrently(
            games.sparkSession, partial(examples.fit, learner), month_starts
        )
    prediction_dfs = [
        union_predictions(
            {
                "model": forecaster.score(
                    games.filter(F.col("month") == timestamp_literal(month_start))
                )
            },
            "month",
        )
        for forecaster, month_start in zip(forecasters, month_starts)
    ]
    market_df = union_predictions({"market": market_scores(games)}, "month")
    metrics_df = compute_metrics(
        materialize(reduce(DataFrame.unionByName, prediction_dfs, market_df)),
        ["month", "model"],
    )
    pivoted_metrics = [
        F.max(F.when(F.col("model") == model, F.col(metric))).alias(prefix + metric)
        for (model, prefix), metric in product(
            [("model", ""), ("market", "market_")], ["accuracy", "auc"]
        )
    ]
    return months_df.join(metrics_df.groupBy("month").agg(*pivoted_metrics), "month")


def compare_feature_sets(
    games: DataFrame, encoders: Mapping[str, Encoder], learner: Learner = Logistic()
) -> DataFrame:
    """Return a learner's test accuracy and AUC for each feature set, identified by ``feature_group``."""
    train_df = filter_split(games, "train")
    test_df = filter_split(games, "test")

    def fit_and_predict(encoder: Encoder) -> DataFrame:
        return Forecaster.fit(learner, encoder, train_df).forecast(test_df)

    predictions_by_group = dict(
        zip(
            encoders,
            run_concurrently(games.sparkSession, fit_and_predict, encoders.values()),
        )
    )
    feature_counts = F.create_map(
        *[
            F.lit(item)
            for name, encoder in encoders.items()
            for item in (name, encoder.width)
        ]
    )
    return (
        compute_model_metrics(
            materialize(union_predictions(predictions_by_group)), list(encoders)
        )
        .withColumns({"inputs": feature_counts[F.col("model")], **split_sizes(games)})
        .select(
            F.col("model").alias("feature_group"),
            "inputs",
            "train_games",
            "test_games",
            "accuracy",
            "auc",
        )
    )


def ablation(games: DataFrame, learner: Learner = Logistic()) -> DataFrame:
    """Measure the contributions of season form, recent form, team identity and the market score."""
    full_encoder = Encoder.for_teams_of(games)
    encoders = {
        "season": Encoder(SEASON_INPUTS),
        "last3": Encoder(RECENT_INPUTS),
        "teams": full_encoder.with_values(()),
        "pitchers": Encoder(PITCHER_INPUTS),
        "all": full_encoder,
        "all_and_market": full_encoder.with_values((*PITCHER_INPUTS, "market_score")),
    }
    with_market_df = market_scores(games).select(
        *games.columns, F.col("score").alias("market_score")
    )
    return compare_feature_sets(with_market_df, encoders, learner)


def team_feature_gains(games: DataFrame, learner: Learner = Logistic()) -> DataFrame:
    """Measure the gain from adding offense, bullpen and Elo features to the standard set. Requires all three in ``games``."""
    base_encoder = Encoder.for_teams_of(games)
    extra_features = {
        "standard": (),
        "offense": OFFENSE_FEATURES,
        "bullpen": BULLPEN_FEATURES,
        "elo": ("elo_lead",),
    }
    extra_features["all"] = tuple(chain(*extra_features.values()))
    encoders = {
        name: base_encoder.with_values((*PITCHER_INPUTS, *features))
        for name, features in extra_features.items()
    }
    return compare_feature_sets(
        games.withColumn("elo_lead", F.col("home_rating") - F.col("away_rating")),
        encoders,
        learner,
    )


def compute_linear_weights(
    games: DataFrame, learner: Logistic = Logistic()
) -> DataFrame:
    """Return each feature's linear model ``weight`` and its home win odds ratio per unit increase."""
    forecaster = fit_on_train(learner, games)
    linear_model = (
        forecaster.models.stages[0] if forecaster.models.stages else forecaster.compact
    )
    weights = (
        list(map(float, linear_model.coefficients)) if forecaster.is_fitted else []
    )
    weight = F.get(F.lit(weights).cast("array<double>"), F.col("position"))
    return forecaster.encoder.inputs(games.sparkSession).withColumns(
        {"weight": weight, "odds_ratio": F.exp(weight)}
    )


def _forests_by_depth(
    examples: TrainingSet, depths: Sequence[int], forest: RandomForestLearner
) -> list[Forecaster]:
    """Return a fitted forest per depth. Compact forests are trained once at the maximum depth, then truncated."""
    deepest_forecaster = examples.fit(replace(forest, max_depth=max(depths)))

    def build_at_depth(depth: int) -> Forecaster:
        if deepest_forecaster.compact is not None:
            return replace(
                deepest_forecaster,
                compact=truncate_forest(deepest_forecaster.compact, depth),
            )
        return (
            deepest_forecaster
            if depth == max(depths)
            else examples.fit(replace(forest, max_depth=depth))
        )

    return list(map(build_at_depth, depths))


def tune_forest(
    games: DataFrame,
    depths: Sequence[int] = (4, 8, 12),
    min_splits: Sequence[int] = (20, 200),
    forest: RandomForestLearner = RandomForestLearner(trees=50),
    validation_start: str = VALIDATE_FROM,
) -> DataFrame:
    """Grid search a forest, validating on the latest training games. A large fit/validation AUC gap means overfitting."""
    encoder = Encoder.for_teams_of(games)
    subset = F.when(
        F.col("date_start") < timestamp_literal(validation_start), "fit"
    ).otherwise("validation")
    train_df = filter_split(games, "train").withColumn("part", subset)
    param_names = ["max_depth", "min_split"]
    subset_names = ["fit", "validation"]
    param_grid = [
        dict(zip(param_names, values)) for values in product(depths, min_splits)
    ]

    with training_set(encoder, train_df.filter(F.col("part") == "fit")) as examples:
        forests = [replace(forest, min_split=min_split) for min_split in min_splits]
        fit_all_depths = partial(_forests_by_depth, examples, depths)
        forecasters = chain(
            *zip(
                *run_concurrently(
                    games.sparkSession, fit_all_depths, forests, _MAX_CONCURRENT_FORESTS
                )
            )
        )
    prediction_dfs = [
        select_predictions(forecaster.forecast(train_df), "part").withColumns(
            {name: F.lit(params[name]) for name in param_names}
        )
        for forecaster, params in zip(forecasters, param_grid)
    ]
    all_predictions_df = reduce(DataFrame.unionByName, prediction_dfs)
    auc_cols = [
        F.max(F.when(F.col("part") == name, F.col("auc"))).alias(f"{name}_auc")
        for name in subset_names
    ]
    metrics_df = (
        roc.compute_auc_by_group(all_predictions_df, [*param_names, "part"])
        .groupBy(*param_names)
        .agg(*auc_cols)
    )
    param_structs = F.array(
        *[
            F.struct(*[F.lit(params[name]).alias(name) for name in param_names])
            for params in param_grid
        ]
    )
    counts_df = train_df.agg(
        *[
            F.count_if(F.col("part") == name).alias(f"{name}_games")
            for name in subset_names
        ]
    )
    rank_window = Window.orderBy(
        F.desc_nulls_last("validation_auc"), "max_depth", F.desc("min_split")
    )
    results_df = null_safe_join(
        counts_df.select(F.inline(param_structs), "*"), metrics_df, param_names
    )
    return results_df.withColumn("chosen", F.row_number().over(rank_window) == 1)


def _with_random_position(games: DataFrame, seed: int) -> DataFrame:
    """Assign row numbers to games in a deterministic pseudorandom order."""
    return number_rows(
        games.withColumn("draw", uniform_hash(seed, *GAME_KEY)), [], ["draw", "src_row"]
    )


def permutation_importance(
    forecaster: Forecaster, games: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the drop in AUC on materialized ``games`` when each feature is permuted.

    Joining on two independent random row numbers pairs each game with a donor row, which permutes values across
    the whole table rather than within partitions. All variants of a game are then scored in one pass.
    """
    feature_columns = {name: name for name in FEATURES} | {
        f"{side}_team": side for side in SIDES
    }
    donors_df = _with_random_position(games, seed + 1).select(
        "position", F.struct(*feature_columns.values()).alias("donor")
    )
    paired_df = materialize(
        _with_random_position(games, seed)
        .join(donors_df, "position")
        .select(*feature_columns.values(), "home_win", "donor")
    )
    permuted_feature = F.explode(F.lit(["none", *feature_columns]))
    permuted_cols = {
        column: F.when(F.col("feature") == feature, F.col("donor")[column]).otherwise(
            F.col(column)
        )
        for feature, column in feature_columns.items()
    }
    variants_df = (
        repartition_small_scan(paired_df)
        .withColumn("feature", permuted_feature)
        .withColumns(permuted_cols)
    )
    auc_df = roc.compute_auc_by_group(
        select_predictions(forecaster.forecast(variants_df), "feature"), ["feature"]
    )
    features_df = games.agg(F.count("*").alias("test_games")).withColumn(
        "feature", permuted_feature
    )
    base_auc = F.max(F.when(F.col("feature") == "none", F.col("auc"))).over(
        Window.partitionBy()
    )
    return (
        null_safe_join(features_df, auc_df, ["feature"])
        .select(
            "feature",
            "test_games",
            base_auc.alias("base_auc"),
            F.col("auc").alias("shuffled_auc"),
        )
        .filter(F.col("feature") != "none")
        .withColumn("importance", F.col("base_auc") - F.col("shuffled_auc"))
        .withColumn(
            "rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
        )
    )
