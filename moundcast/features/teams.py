"""Team scoring, win rate and bullpen features, aggregated over the days before each game.

Games on the same day are excluded from each other's features.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.functions.clock import day_of
from moundcast.functions.pitching import innings_to_outs
from moundcast.games import (
    LEAGUE_SEASON_KEY,
    SIDES,
    TEAM_SEASON_KEY,
    opponent_column,
    team_column,
    explode_team_sides,
)
from moundcast.operators.as_of import sum_prior_days

OFFENSE_FEATURES = tuple(
    f"{side}_{name}_before" for side in SIDES for name in ("games", "runs", "win_share")
)
BULLPEN_FEATURES = tuple(
    f"{side}_{name}" for side in SIDES for name in ("relief_outs", "bullpen_era")
)


def _get_team_game_days(games: DataFrame) -> DataFrame:
    return (
        explode_team_sides(games)
        .withColumn("day", day_of("date_start"))
        .filter(F.col("day").isNotNull())
    )


def _join_team_features(
    games: DataFrame, totals: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Compute ``features`` from team ``totals`` and left-join them for both sides, filling nulls with 0."""
    joined = games.withColumn("day", day_of("date_start"))
    feature_names = []
    for side in SIDES:
        feature_columns = [
            feature.alias(f"{side}_{name}") for name, feature in features.items()
        ]
        team_features = totals.select(
            *LEAGUE_SEASON_KEY, F.col("team").alias(side), "day", *feature_columns
        )
        joined = joined.join(
            team_features.hint("merge"), [*LEAGUE_SEASON_KEY, side, "day"], "left"
        )
        feature_names += [f"{side}_{name}" for name in features]
    return joined.select(*games.columns, *feature_names).fillna(0, feature_names)


def with_offense(games: DataFrame) -> DataFrame:
    """Add each side's game count, average runs and win rate over the prior days of the season."""
    has_scores = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    game_stats = {
        "games": has_scores.cast("long"),
        "runs": F.when(has_scores, team_column("score")),
        "wins": (team_column("score") > opponent_column("score")).cast("long"),
    }
    totals = sum_prior_days(
        _get_team_game_days(games).withColumns(game_stats),
        TEAM_SEASON_KEY,
        "day",
        list(game_stats),
    )
    features = {
        "games_before": F.col("games"),
        "runs_before": F.try_divide("runs", "games"),
        "win_share_before": F.try_divide("wins", "games"),
    }
    return _join_team_features(games, totals, features)


def with_bullpen_features(games: DataFrame, logs: DataFrame) -> DataFrame:
    """Add each side's relief outs and bullpen ERA over the prior days of the season."""
    relief_outings = logs.filter((F.col("gs") == 0) & F.col("er").isNotNull()).select(
        *TEAM_SEASON_KEY,
        F.col("game_date").alias("day"),
        innings_to_outs(F.col("ip")).alias("outs"),
        "er",
    )
    events = relief_outings.unionByName(
        _get_team_game_days(games).select(*TEAM_SEASON_KEY, "day"),
        allowMissingColumns=True,
    )
    totals = sum_prior_days(events, TEAM_SEASON_KEY, "day", ["outs", "er"])
    return _join_team_features(
        games,
        totals,
        {
            "relief_outs": F.col("outs"),
            "bullpen_era": F.try_divide(27 * F.col("er"), "outs"),
        },
    )
