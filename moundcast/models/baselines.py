"""Baseline forecasters that require no training: the betting market and a random control."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.functions.numbers import uniform_hash
from moundcast.functions.odds import implied_probability, remove_margin
from moundcast.games import GAME_KEY, SIDES
from moundcast.models.forecaster import score_to_prediction
from moundcast.models.learners import SEED


def market_pick(home_ml: Column, away_ml: Column) -> Column:
    """Return 1 if the moneylines favour the home team. Ties go to the away team."""
    return (implied_probability(home_ml) > implied_probability(away_ml)).cast("int")


def market_scores(games: DataFrame) -> DataFrame:
    """Add ``p_home``, ``p_away``, ``book_total``, ``score`` and ``prediction``, derived from numeric moneylines."""
    implied_df = games.withColumns(
        {f"p_{side}": implied_probability(F.col(f"{side}_ml")) for side in SIDES}
    )
    return implied_df.withColumns(
        {
            "book_total": F.col("p_home") + F.col("p_away"),
            "score": remove_margin(F.col("p_home"), F.col("p_away")),
            "prediction": market_pick(F.col("home_ml"), F.col("away_ml")),
        }
    )


def random_scores(games: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a uniform random ``score`` and its ``prediction``, determined only by the seed and the game key."""
    return games.withColumn("score", uniform_hash(seed, *GAME_KEY)).withColumn(
        "prediction", score_to_prediction(F.col("score"))
    )
