"""Feature profiling reports, computed before any model is trained."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.features.starters import FEATURES
from moundcast.games import explode_sides, opponent_column, team_column
from moundcast.operators import roc
from moundcast.operators.joins import null_safe_join

PERCENTILES = (1, 25, 50, 75, 99)

# The rank error of an approximate percentile is at most the number of values divided by this accuracy.
_PERCENTILE_ACCURACY = 1000

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def _unpivot_features(
    games: DataFrame, features: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    return games.select(
        *id_cols, F.posexplode(F.array(*features)).alias("feature", "value")
    )


def _with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("feature", F.lit(list(features))[F.col("feature")])


def compute_feature_signal(
    games: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute class means, correlation and AUC against ``home_win`` per feature of a materialized table. Nulls count as 0."""
    unpivoted = _unpivot_features(games, features, F.col("home_win").alias("label"))
    unpivoted = unpivoted.withColumn("score", F.coalesce("value", F.lit(0.0)))
    score, label = F.col("score"), F.col("label")
    has_variance = (F.min(score) < F.max(score)) & (F.min(label) < F.max(label))
    correlation = F.try_divide(
        F.covar_pop(score, label), F.stddev_pop(score) * F.stddev_pop(label)
    )
    moments = unpivoted.groupBy("feature").agg(
        F.avg(F.when(label == 1, score)).alias("mean_if_win"),
        F.avg(F.when(label == 0, score)).alias("mean_if_loss"),
        F.when(has_variance, correlation).alias("correlation"),
    )
    feature_index = F.explode(F.lit(list(range(len(features))))).alias("feature")
    all_features = games.agg(F.count("*").alias("games")).select(feature_index, "games")
    return _with_feature_names(
        null_safe_join(
            null_safe_join(all_features, moments, ["feature"]),
            roc.compute_auc_by_group(unpivoted, ["feature"]),
            ["feature"],
        ),
        features,
    )


def compute_feature_quantiles(
    games: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute exact counts, min and max per split and feature, and approximate ``PERCENTILES`` from a mergeable sketch."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    unpivoted = _unpivot_features(
        games.filter(F.col("split").isNotNull()), features, "split"
    )
    summary = unpivoted.groupBy("split", "feature").agg(
        F.count("value").alias("present"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.min("value").alias("lowest"),
        F.percentile_approx("value", quantiles, _PERCENTILE_ACCURACY).alias(
            "estimates"
        ),
        F.max("value").alias("highest"),
    )
    estimates = [
        F.get("estimates", index).alias(f"p{percent:02d}")
        for index, percent in enumerate(PERCENTILES)
    ]
    return _with_feature_names(summary, features).select(
        "split", "feature", "present", "missing", "lowest", *estimates, "highest"
    )


def estimate_matchup_counts(games: DataFrame) -> DataFrame:
    """Return approximate distinct counts of starters and matchups, per season and overall (null ``season``)."""

    def hash_pair(left: Column, right: Column, *scope_cols: str) -> Column:
        return F.when(
            left.isNotNull() & right.isNotNull(), F.xxhash64(*scope_cols, left, right)
        )

    def hash_unordered_pair(name: str, *scope_cols: str) -> Column:
        return F.when(
            team_column(name) <= opponent_column(name),
            hash_pair(team_column(name), opponent_column(name), *scope_cols),
        )

    hash_cols = {
        "starters": F.when(
            team_column("starter").isNotNull(), F.xxhash64(team_column("starter"))
        ),
        "starter_pairs": hash_unordered_pair("starter"),
        "starter_opponents": hash_pair(team_column("starter"), opponent_column("team")),
        "team_pairs": hash_unordered_pair("team", "league_id"),
    }
    sketches = [F.hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in hash_cols]
    sides = explode_sides(games).withColumns(hash_cols)
    seasons = sides.groupBy("season").agg(
        F.count_if("at_home").alias("games"), *sketches
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in hash_cols
    ]
    return (
        seasons.rollup("season")
        .agg(F.sum("games").alias("games"), *estimates)
        .filter(F.col("games") > 0)
    )
