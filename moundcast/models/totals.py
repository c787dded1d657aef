"""Predict the over/under line for total runs using only pre-game features."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundcast.features.starters import feature_name
from moundcast.games import SIDES
from moundcast.models.encoding import PITCHER_INPUTS, Encoder
from moundcast.models.forecaster import filter_split

# Rates computed from only a few outs can be extreme, so clip each feature to these quantiles of its non-missing values.
_CLIP_QUANTILES = (0.02, 0.98)

# Divided by the number of training games, so regularization weakens as the training set grows.
_RIDGE_PENALTY = 1000

# These features are 0 only when a starter has no season-to-date stats or fewer than three outings.
_MISSING_INDICATORS = {
    f"{side}_no_{stat}": feature_name(side, stat)
    for side in SIDES
    for stat in ("fip", "ip_last3")
}


def _flag_missing_and_clip(
    games: DataFrame, bounds: dict[str, list[float] | None]
) -> DataFrame:
    """Add missing-value indicators for the starters and clip the pitcher features to ``bounds``."""
    columns = {
        flag: (F.col(name) == 0).cast("double")
        for flag, name in _MISSING_INDICATORS.items()
    }
    for name in PITCHER_INPUTS:
        low, high = bounds[name] or (0.0, 0.0)
        columns[name] = F.least(F.greatest(name, F.lit(low)), F.lit(high))
    return games.fillna(0.0, list(PITCHER_INPUTS)).withColumns(columns)


def predict_total_runs(games: DataFrame) -> DataFrame:
    """Fit a ridge regression on the ``train`` split of a materialized feature table and score the ``test`` split.

    Adds ``total_runs``, ``predicted_runs`` and ``own_line``, the prediction rounded to the nearest half run.
    """
    encoder = Encoder.for_teams_of(games, (*PITCHER_INPUTS, *_MISSING_INDICATORS))
    games = games.withColumn("total_runs", F.col("home_score") + F.col("away_score"))
    train = filter_split(games, "train").dropna(subset=["total_runs"])
    test = filter_split(games, "test")
    quantile_aggs = [
        F.percentile_approx(F.nullif(name, F.lit(0.0)), _CLIP_QUANTILES, 1000).alias(
            name
        )
        for name in PITCHER_INPUTS
    ]
    summary = train.agg(F.count("*").alias("games"), *quantile_aggs).first().asDict()
    if summary["games"] == 0:
        predictions = test.filter(F.lit(False)).withColumn("prediction", F.lit(0.0))
    else:
        ridge = LinearRegression(
            labelCol="total_runs", regParam=_RIDGE_PENALTY / summary["games"]
        )
        predictions = ridge.fit(
            encoder.encode(_flag_missing_and_clip(train, summary))
        ).transform(encoder.encode(_flag_missing_and_clip(test, summary)))
    runs = F.greatest("prediction", F.lit(0.0))
    passthrough_cols = [name for name in games.columns if name not in PITCHER_INPUTS]
    return predictions.select(
        *passthrough_cols,
        runs.alias("predicted_runs"),
        (F.floor(2 * runs + 0.5) / 2).alias("own_line"),
    )
