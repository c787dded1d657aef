"""Exact ROC curves, AUC and confusion matrices for any number of models at once.

Rows are first aggregated by group and distinct score. Scores are then processed in narrow range buckets (bands),
which are merged using their totals, so no single task sorts all of a group's scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundcast.functions.numbers import round_half_up
from moundcast.operators.joins import skew_aware_join, null_safe_join
from moundcast.operators.ordered import OrderedGroups
from moundcast.storage.scratch import materialize

# Scores that are equal to this many decimal places count as ties, which ignores floating-point noise.
SCORE_DECIMALS = 9

# At nine decimal places, a band holds at most a million distinct scores.
_BANDS_PER_UNIT = 1000


def build_confusion_aggregates() -> list[Column]:
    """Build tn, fp, fn, tp and accuracy aggregates over the 0/1 columns ``label`` and ``prediction``."""
    label = F.col("label")
    prediction = F.col("prediction")
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    counts = [
        F.count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in cells.items()
    ]
    return [
        *counts,
        F.try_divide(F.count_if(label == prediction), F.count(prediction)).alias(
            "accuracy"
        ),
    ]


def round_score(score: Column) -> Column:
    """Round ``score`` to the precision used for comparisons."""
    return round_half_up(score, SCORE_DECIMALS)


def count_labels_by_score(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``, from rows with a 0/1 ``label``."""
    return predictions.groupBy(*keys, round_score(F.col("score")).alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def _merge_partial_rankings(
    partials: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial concordant pair counts. Each score range's positives also outrank all negatives in lower ranges."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(F.sum("negatives").over(window), F.lit(0)).cast(
        "double"
    )
    merged = partials.withColumn(
        "pairs_won", F.col("pairs_won") + F.col("positives") * negatives_below
    )
    return merged.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("positives", "negatives", "pairs_won")]
    )


def compute_auc_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group from ``count_labels_by_score`` output.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counted
    as 0.5. It is null for single-class groups.
    """
    num_pairs = F.col("positives").cast("double") * F.col("negatives")
    scores = counts.withColumns(
        {"pairs_won": num_pairs / 2, "band": F.floor(F.col("score") * _BANDS_PER_UNIT)}
    )
    group_totals = _merge_partial_rankings(
        _merge_partial_rankings(scores, [*keys, "band"], "score"), keys, "band"
    )
    return group_totals.select(
        *keys,
        "positives",
        "negatives",
        F.try_divide("pairs_won", num_pairs).alias("auc")
    )


def compute_auc_by_group(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``auc`` per group from rows with a ``score`` and a 0/1 ``label``."""
    return compute_auc_from_counts(
        count_labels_by_score(predictions, keys), keys
    ).select(*keys, "auc")


def _compute_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cumulative ``tp`` and ``fp`` in descending score order, dropping single-class groups."""
    with_sort_key = counts.withColumn("rank_score", -F.col("score"))
    groups = OrderedGroups(
        keys, ["rank_score"], [F.floor(F.col("rank_score") * _BANDS_PER_UNIT)]
    )
    cumulative = groups.accumulate(
        with_sort_key, {"tp": F.col("positives"), "fp": F.col("negatives")}
    )
    class_totals = counts.groupBy(*keys).agg(
        F.sum("positives").alias("all_tp"), F.sum("negatives").alias("all_fp")
    )
    return null_safe_join(
        cumulative, class_totals.filter("all_tp > 0 AND all_fp > 0"), keys, "inner"
    )


def with_placement_values(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's DeLong ``placement`` value: the fraction of its opposite-class pairs that are concordant.

    The mean placement of either class equals the AUC. It is null for single-class groups.
    """
    positive_placement = 1 - (F.col("fp") - F.col("negatives") / 2) / F.col("all_fp")
    negative_placement = (F.col("tp") - F.col("positives") / 2) / F.col("all_tp")
    placement_cols = F.array(negative_placement, positive_placement).alias("shares"), (
        F.col("positives") + F.col("negatives")
    ).alias("tied")
    placements = materialize(
        _compute_cumulative_counts(
            count_labels_by_score(predictions, keys), keys
        ).select(*keys, "score", *placement_cols)
    )
    joined = skew_aware_join(
        predictions.withColumn("score", round_score(F.col("score"))),
        placements,
        [*keys, "score"],
        "tied",
    )
    return joined.withColumn("placement", F.get("shares", F.col("label"))).drop(
        "shares", "tied"
    )


def compute_roc_curve(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve from ``count_labels_by_score`` output: the origin, then one point per score."""
    point = F.struct(
        F.col("position").alias("point_no"),
        F.col("score").alias("threshold"),
        "tp",
        "fp",
    )
    origin = F.expr(
        "named_struct('point_no', 0L, 'threshold', double(NULL), 'tp', 0L, 'fp', 0L)"
    )
    points = F.when(F.col("position") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return (
        _compute_cumulative_counts(counts, keys)
        .select(*keys, F.inline(points), "all_tp", "all_fp")
        .withColumns(
            {"tpr": F.col("tp") / F.col("all_tp"), "fpr": F.col("fp") / F.col("all_fp")}
        )
        .drop("all_tp", "all_fp")
    )


def interpolate_roc_curve(
    counts: DataFrame, keys: Sequence[str], num_points: int = 300
) -> DataFrame:
    """Interpolate each group's ROC curve on an evenly spaced FPR grid, taking the highest TPR on vertical segments.

    Each segment of the curve emits the grid points it covers. Rates are compared using integer arithmetic,
    so a grid point exactly on a vertex is assigned to the correct segment.
    """
    last_idx = num_points - 1
    fp_start = F.col("fp") - F.col("negatives")
    tp_start = F.col("tp") - F.col("positives")

    def ceil_to_grid_index(fp: Column) -> Column:
        return F.call_function(
            "div", fp * last_idx + F.col("all_fp") - 1, F.col("all_fp")
        ).cast("int")

    is_last_segment = (F.col("fp") == F.col("all_fp")) & (
        F.col("tp") == F.col("all_tp")
    )
    start_idx = ceil_to_grid_index(fp_start)
    end_idx = F.when(is_last_segment, last_idx).otherwise(
        ceil_to_grid_index(F.col("fp")) - 1
    )
    fraction = F.try_divide(
        F.col("point_no") * F.col("all_fp") - fp_start * last_idx,
        F.col("negatives") * last_idx,
    )
    tp = F.when(F.col("point_no") == last_idx, F.col("all_tp")).otherwise(
        tp_start + F.col("positives") * fraction
    )
    return (
        _compute_cumulative_counts(counts, keys)
        .withColumn(
            "point_no",
            F.explode(F.when(start_idx <= end_idx, F.sequence(start_idx, end_idx))),
        )
        .select(
            *keys,
            "point_no",
            (F.col("point_no") / last_idx).alias("fpr"),
            (tp / F.col("all_tp")).alias("tpr")
        )
    )
