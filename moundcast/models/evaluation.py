"""Model evaluation. Predictions are stored in long format, so any number of models can be evaluated in one pass."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.operators import roc
from moundcast.operators.joins import null_safe_join

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")


def select_predictions(scored: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, then ``label``, ``score`` and ``prediction``, from scored games."""
    return scored.select(
        *passthrough_cols, F.col("home_win").alias("label"), "score", "prediction"
    )


def union_predictions(
    scored: Mapping[str, DataFrame], *passthrough_cols: str
) -> DataFrame:
    """Union the ``select_predictions`` output of several models, identified by a ``model`` column."""
    dfs = [
        select_predictions(
            games.withColumn("model", F.lit(name)), "model", *passthrough_cols
        )
        for name, games in scored.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def compute_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts, ``accuracy`` and ``auc`` for each group of predictions."""
    return null_safe_join(
        predictions.groupBy(*keys).agg(*roc.build_confusion_aggregates()),
        roc.compute_auc_by_group(predictions, keys),
        keys,
    )


def split_sizes(games: DataFrame, **extra_conditions: Column) -> dict[str, Column]:
    """Return row counts for ``train_games``, ``test_games`` and any ``extra_conditions`` as literal columns."""
    conditions = {
        "train_games": F.col("split") == "train",
        "test_games": F.col("split") == "test",
        **extra_conditions,
    }
    counts = games.agg(
        *[F.count_if(condition) for condition in conditions.values()]
    ).first()
    return {name: F.lit(count).cast("long") for name, count in zip(conditions, counts)}


def compute_model_metrics(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Run ``compute_metrics`` per ``model``, including a row for each model with no predictions."""
    models_df = predictions.sparkSession.range(1).select(
        F.explode(F.lit(list(models))).alias("model")
    )
    return null_safe_join(
        models_df, compute_metrics(predictions, ["model"]), ["model"]
    ).fillna(0, list(CONFUSION_COLUMNS))


def comparison(
    predictions: DataFrame,
    models: Sequence[str],
    games: DataFrame,
    **extra_conditions: Column
) -> DataFrame:
    """Combine ``compute_model_metrics`` with the ``split_sizes`` of the games and the test set's home win count."""
    sizes = split_sizes(
        games,
        home_wins=(F.col("split") == "test") & (F.col("home_win") == 1),
        **extra_conditions,
    )
    return (
        compute_model_metrics(predictions, models)
        .withColumns(sizes)
        .select("model", *sizes, *CONFUSION_COLUMNS, "accuracy", "auc")
    )


def resample_roc_curves(predictions: DataFrame) -> DataFrame:
    """Interpolate each model's ROC curve at 300 evenly spaced points."""
    return roc.interpolate_roc_curve(
        roc.count_labels_by_score(predictions, ["model"]), ["model"]
    )


def auc_by_league(predictions: DataFrame) -> DataFrame:
    """Compute each split's exact AUC, per league and overall, from ``select_predictions`` output."""
    scope = F.explode(F.lit(["league", "all"]))
    league = F.when(F.col("scope") == "league", F.col("league_id"))
    keys = ["split", "scope", "league_id"]
    scoped_df = predictions.withColumn("scope", scope).withColumn("league_id", league)
    return roc.compute_auc_from_counts(roc.count_labels_by_score(scoped_df, keys), keys)


def summarise_picks(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts, accuracy, and predicted and actual home win rates for each group."""
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("games"),
        *roc.build_confusion_aggregates(),
        F.avg("prediction").alias("home_pick_share"),
        F.avg("label").alias("home_win_share"),
    )


def compute_calibration(
    predictions: DataFrame, keys: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the observed home win rate, Brier score and log loss for each equal-width score bin."""
    score, label = F.col("score"), F.col("label")
    bin_index = F.least(F.floor(roc.round_score(score) * bins), F.lit(bins - 1)).cast(
        "int"
    )
    return predictions.groupBy(*keys, bin_index.alias("bin")).agg(
        F.count("*").alias("games"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("home_win_share"),
        F.avg((score - label) ** 2).alias("brier"),
        F.avg(-F.log(F.when(label == 1, score).otherwise(1 - score))).alias("log_loss"),
    )
