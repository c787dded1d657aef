"""Confidence intervals and monthly trends for model evaluation metrics."""

from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.models.draws import poisson, generate_uniforms
from moundcast.models.learners import SEED
from moundcast.operators import roc
from moundcast.operators.joins import null_safe_join
from moundcast.operators.tasks import map_column, repartition_by_keys
from moundcast.storage.scratch import materialize


def _resample_cell_sizes(resamples: int, cells: pa.Array) -> pa.Array:
    """Return the observed count of each (score, label, prediction) cell, followed by its count in every resample."""
    keys, counts = (column.to_numpy() for column in cells.flatten())
    sizes = np.column_stack(
        [counts, poisson(counts, generate_uniforms(keys, np.arange(resamples)))]
    )
    return pa.ListArray.from_arrays(
        np.arange(0, sizes.size + 1, resamples + 1, np.int32), sizes.ravel()
    )


def compute_bootstrap_intervals(
    predictions: DataFrame,
    resamples: int = 400,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute exact accuracy and AUC with percentile bootstrap intervals from ``select_predictions`` output.

    Uses a Poisson bootstrap, which gives each game a Poisson(1) weight. The n games that share a score,
    label and prediction have a combined Poisson(n) weight, so the cost of resampling scales with the
    number of distinct scores rather than the number of games. Resample 0 is the original data.
    """
    cells = predictions.groupBy(
        roc.round_score(F.col("score")).alias("score"), "label", "prediction"
    ).count()
    cell = F.struct(
        F.xxhash64(F.lit(seed), "score", "label", "prediction").alias("key"), "count"
    )
    resampled_sizes = map_column(
        cell, partial(_resample_cell_sizes, resamples), "array<bigint>"
    )
    resampled = materialize(
        repartition_by_keys(cells, "score").withColumn("sizes", resampled_sizes)
    )
    resampled = resampled.select(
        "score", "label", "prediction", F.posexplode("sizes").alias("resample", "games")
    )

    label, games = F.col("label"), F.col("games")
    counts = resampled.groupBy("resample", "score").agg(
        F.sum(games * label).alias("positives"),
        F.sum(games * (1 - label)).alias("negatives"),
    )
    accuracy = F.try_divide(
        F.sum(games * (label == F.col("prediction")).cast("int")), F.sum(games)
    )
    accuracy_df = resampled.groupBy("resample").agg(
        F.sum(games).alias("games"), accuracy.alias("accuracy")
    )
    metrics = null_safe_join(
        accuracy_df, roc.compute_auc_from_counts(counts, ["resample"]), ["resample"]
    )

    is_original = F.col("resample") == 0
    tail_prob = (1 - confidence) / 2
    intervals = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.coalesce(F.max(F.when(is_original, games)), F.lit(0)).alias("games"),
            F.max(F.when(is_original, F.col(metric))).alias("estimate"),
            F.percentile(F.when(~is_original, F.col(metric)), tail_prob).alias("low"),
            F.percentile(F.when(~is_original, F.col(metric)), 1 - tail_prob).alias(
                "high"
            ),
        )
        for metric in ("accuracy", "auc")
    ]
    return metrics.agg(F.array(*intervals).alias("rows")).select(F.inline("rows"))


def compute_paired_difference_intervals(
    predictions: DataFrame, baseline: str = "market", confidence: float = 0.95
) -> DataFrame:
    """Compute each model's accuracy and AUC difference (``lead``) from ``baseline``, with confidence intervals.

    ``predictions`` is a materialized union of all models' predictions. The models score the same games, so
    ``lead`` is a mean of paired differences and is far more precise than two separate intervals suggest.
    For AUC, this is the DeLong test (DeLong, DeLong and Clarke-Pearson, 1988).
    """
    correct = (F.col("label") == F.col("prediction")).cast("double")
    game_metrics = materialize(
        roc.with_placement_values(predictions, ["model"]).withColumn("correct", correct)
    )
    is_baseline = F.col("model") == baseline
    baseline_metrics = game_metrics.filter(is_baseline).select(
        "src_row", F.struct("correct", "placement").alias("rival")
    )
    accuracy_diff, placement_diff = (
        F.col(name) - F.col("rival")[name] for name in ("correct", "placement")
    )

    def build_interval(metric: str, *samples: Column) -> Column:
        mean_diff = F.avg(samples[0])
        variance = sum(F.var_samp(sample) / F.count(sample) for sample in samples)
        margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.sqrt(variance)
        fields = {
            "games": F.count("*"),
            "lead": mean_diff,
            "low": mean_diff - margin,
            "high": mean_diff + margin,
        }
        return F.struct(
            F.lit(metric).alias("metric"),
            *[value.alias(name) for name, value in fields.items()]
        )

    diffs_by_label = [
        F.when(F.col("label") == label, placement_diff) for label in (1, 0)
    ]
    intervals = F.array(
        build_interval("accuracy", accuracy_diff),
        build_interval("auc", *diffs_by_label),
    ).alias("metrics")
    differences = (
        game_metrics.filter(~is_baseline)
        .join(baseline_metrics, "src_row")
        .groupBy("model")
        .agg(intervals)
    )
    return differences.select("model", F.inline("metrics"))


def _compute_binned_auc(predictions: DataFrame, num_bins: int) -> DataFrame:
    """Approximate monthly and cumulative (``to_date``) AUC from a score histogram, with an ``error`` bound."""
    score = roc.round_score(F.col("score"))
    label = F.col("label")
    histogram = materialize(
        predictions.groupBy(
            "month", (F.rint(score * num_bins) / num_bins).alias("bin")
        ).agg(
            F.sum(label).alias("positives"),
            F.sum(1 - label).alias("negatives"),
            F.min(score).alias("lowest"),
            F.max(score).alias("highest"),
        )
    )
    months = F.lit(
        [str(row.month) for row in histogram.select("month").distinct().collect()]
    ).cast("array<date>")
    as_of_month = F.explode(F.filter(months, lambda month: month >= F.col("month")))
    cumulative = histogram.withColumn("month", as_of_month).withColumn(
        "to_date", F.lit(True)
    )
    period_keys = ["month", "to_date"]
    merged = (
        cumulative.unionByName(histogram.withColumn("to_date", F.lit(False)))
        .groupBy(*period_keys, F.col("bin").alias("score"))
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            (F.min("lowest") < F.max("highest")).alias("mixed"),
        )
    )
    # Pairs within a bin count as ties (0.5). This is off by up to 0.5 per pair, but only in bins with multiple scores.
    ambiguous_pairs = F.sum(
        F.col("mixed").cast("double") * F.col("positives") * F.col("negatives")
    )
    error_bound = F.try_divide(
        ambiguous_pairs / 2, F.sum("positives").cast("double") * F.sum("negatives")
    )
    return null_safe_join(
        roc.compute_auc_from_counts(merged, period_keys),
        merged.groupBy(*period_keys).agg(error_bound.alias("error")),
        period_keys,
    )


def compute_monthly_auc(predictions: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compute per-``month`` and cumulative AUC from ``select_predictions`` output, to within ``tolerance``.

    Only a small histogram per month is shuffled. In the rare case that tightly clustered scores push
    its error bound above the tolerance, the histogram is recomputed with more bins.
    """
    for num_bins in (10**3, 10**6, 10**roc.SCORE_DECIMALS):
        auc_by_period = materialize(_compute_binned_auc(predictions, num_bins))
        if auc_by_period.filter(F.col("error") > tolerance).isEmpty():
            break
    monthly_aggs = [
        F.max(F.when(~F.col("to_date"), F.col(name))).alias(name)
        for name in ("positives", "negatives", "auc")
    ]
    return auc_by_period.groupBy("month").agg(
        *monthly_aggs,
        F.max(F.when(F.col("to_date"), F.col("auc"))).alias("auc_to_date")
    )
