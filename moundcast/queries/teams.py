"""Queries for team strength ratings and rankings by season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundcast.games import TEAM_SEASON_KEY, get_finished_games
from moundcast.models.baselines import market_scores
from moundcast.operators.roc import round_score
from moundcast.queries.games import final_games
from moundcast.reports import bradley_terry, teams
from moundcast.sources.tables import Tables


def team_avg_moneyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean moneyline per season as a measure of how bookmakers rated it."""
    return teams.compute_average_moneyline(final_games(spark, data_dir))


def winner_avg_moneyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean moneyline in its wins as a simple power rating."""
    return teams.compute_winning_moneyline(final_games(spark, data_dir))


def wins_by_team_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's home and away wins to measure home advantage."""
    return teams.count_wins_by_venue(
        get_finished_games(Tables(spark, data_dir)["game_schedule"])
    )


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's expected wins and mean win probability from market-implied probabilities."""
    return teams.compute_season_strength(market_scores(final_games(spark, data_dir)))


def rank_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by market strength in descending and ascending order, and count top teams that made the playoffs."""
    strengths = team_strength(spark, data_dir).select(*TEAM_SEASON_KEY, "strength")
    playoff_teams = Tables(spark, data_dir)["playoff_teams"]
    return teams.rank_against_playoffs(
        strengths, playoff_teams, round_score(F.col("strength"))
    )


def opponent_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit season power ratings adjusted for opponent strength."""
    return bradley_terry.fit_team_strengths(
        get_finished_games(Tables(spark, data_dir)["game_schedule"])
    )
