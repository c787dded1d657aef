"""Season statistics per team. Sides are pre-aggregated before the shuffle, so a large league only adds scan cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.games import (
    LEAGUE_SEASON_KEY,
    TEAM_SEASON_KEY,
    opponent_column,
    team_column,
    explode_team_sides,
)
from moundcast.operators.joins import null_safe_join
from moundcast.operators.ordered import number_rows
from moundcast.storage.scratch import materialize


def _is_win() -> Column:
    return team_column("score") > opponent_column("score")


def compute_average_moneyline(games: DataFrame) -> DataFrame:
    """Compute each team's average moneyline and the number of games in which it was the favourite."""
    teams = explode_team_sides(games).groupBy(*TEAM_SEASON_KEY)
    return teams.agg(
        F.count("*").alias("games"),
        F.count(team_column("ml")).alias("priced_games"),
        F.count_if(team_column("ml") < opponent_column("ml")).alias("favored_games"),
        F.avg(team_column("ml")).alias("avg_ml"),
    )


def compute_winning_moneyline(games: DataFrame) -> DataFrame:
    """Compute each team's average moneyline in its wins. Strong teams win as favourites, so theirs is negative."""
    winners = explode_team_sides(games).filter(_is_win()).groupBy(*TEAM_SEASON_KEY)
    return winners.agg(
        F.count("*").alias("wins"),
        F.count(team_column("ml")).alias("priced_wins"),
        F.count_if(team_column("ml") > 0).alias("underdog_wins"),
        F.avg(team_column("ml")).alias("avg_winning_ml"),
    )


def count_wins_by_venue(games: DataFrame) -> DataFrame:
    """Count each team's home and away games and wins, and compute the share of its wins that came at home."""
    at_home = F.col("at_home")
    teams = explode_team_sides(games).groupBy(*TEAM_SEASON_KEY)
    counts = teams.agg(
        F.count_if(at_home).alias("home_games"),
        F.count_if(~at_home).alias("away_games"),
        F.count_if(at_home & _is_win()).alias("home_wins"),
        F.count_if(~at_home & _is_win()).alias("away_wins"),
    )
    return counts.withColumn(
        "home_share", F.try_divide("home_wins", F.col("home_wins") + F.col("away_wins"))
    )


def compute_season_strength(predictions: DataFrame) -> DataFrame:
    """Aggregate any model's per-game ``score`` into each team's expected wins and mean win probability."""
    win_prob = F.when(F.col("at_home"), F.col("score")).otherwise(1 - F.col("score"))
    teams = explode_team_sides(predictions).groupBy(*TEAM_SEASON_KEY)
    return teams.agg(
        F.count("*").alias("games"),
        F.count_if(_is_win()).alias("wins"),
        F.sum(win_prob).alias("expected_wins"),
        F.avg(win_prob).alias("strength"),
    )


def with_playoff_field(teams: DataFrame, playoff_teams: DataFrame) -> DataFrame:
    """Add ``actual`` (whether the team made the playoffs) and ``field_size`` (its league-season's playoff team count)."""
    qualifiers = (
        playoff_teams.dropna(subset=["team"]).select(*TEAM_SEASON_KEY).distinct()
    )
    field_sizes = qualifiers.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.count("*").cast("int").alias("field_size")
    )
    joined = null_safe_join(
        null_safe_join(
            teams, qualifiers.withColumn("actual", F.lit(True)), TEAM_SEASON_KEY
        ),
        field_sizes,
        LEAGUE_SEASON_KEY,
    )
    return joined.fillna({"field_size": 0, "actual": False})


def rank_against_playoffs(
    strengths: DataFrame, playoff_teams: DataFrame, metric: Column
) -> DataFrame:
    """Rank teams by descending ``metric`` per league-season, pick the top ``field_size``, and count the correct picks."""
    teams = materialize(
        with_playoff_field(strengths, playoff_teams).withColumn("demerit", -metric)
    )

    rank = F.col("position").cast("int")
    ranked = number_rows(teams, LEAGUE_SEASON_KEY, ["demerit", "team"])
    ranked = ranked.withColumns({"rank": rank, "picked": rank <= F.col("field_size")})
    hits = F.count_if(F.col("picked") & F.col("actual")).cast("int")
    league_stats = ranked.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.max("rank").alias("last_rank"), hits.alias("hits")
    )
    rank_from_bottom = (F.col("last_rank") + 1 - F.col("rank")).alias(
        "rank_from_bottom"
    )
    columns = (
        *strengths.columns,
        "rank",
        rank_from_bottom,
        "field_size",
        "picked",
        "actual",
        "hits",
    )
    return null_safe_join(ranked, league_stats, LEAGUE_SEASON_KEY).select(*columns)
