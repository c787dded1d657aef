"""Running totals over a results stream that may contain duplicate games."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundcast.functions.clock import week_of
from moundcast.games import (
    GAME_KEY,
    TEAM_SEASON_KEY,
    get_finished_games,
    opening_odds,
    opponent_column,
    team_column,
    quotes,
    explode_team_sides,
)
from moundcast.models.baselines import market_scores
from moundcast.operators.joins import null_safe_join
from moundcast.storage.keyed_table import KeyedTable
from moundcast.storage.scratch import materialize, scratch_folder
from moundcast.streaming.feed_job import UpsertJob

_RESULT_COLUMNS = ("src_row", "away_score", "home_score", "home_win")
_GAME_KEY_SCHEMA = (
    "league_id bigint, season int, date_start timestamp_ntz, away string, home string"
)
_LEDGER_SCHEMA = f"{_GAME_KEY_SCHEMA}, src_row bigint, away_score bigint, home_score bigint, home_win int"
_OPENING_ODDS_SCHEMA = f"{_GAME_KEY_SCHEMA}, away_ml double, home_ml double"
_MONTH_PARTITION_EXPR = "trunc(date_start, 'month')"


class ResultTotalsJob(UpsertJob):
    """Aggregates finished games from a ``game_schedule`` stream, deduplicated to each game's earliest row.

    A ledger table tracks which row was counted. If an earlier row arrives late, the previously counted row
    is retracted from the totals, so a batch only needs to aggregate its own games.
    """

    measures: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ledger = KeyedTable(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, GAME_KEY, _MONTH_PARTITION_EXPR
        )

    @abstractmethod
    def contributions(self, games_df: DataFrame) -> DataFrame:
        """Add the ``key`` and ``measures`` columns to ``games_df``. A game may produce any number of rows."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            get_finished_games(batch_df).select(*GAME_KEY, *_RESULT_COLUMNS)
        )
        counted_df = self.ledger.rows_for(incoming_df, batch_id).select(
            *GAME_KEY, F.struct(*_RESULT_COLUMNS).alias("counted")
        )
        is_earliest = F.col("counted").isNull() | (
            F.col("src_row") < F.col("counted.src_row")
        )
        earliest_df = materialize(
            null_safe_join(incoming_df, counted_df, GAME_KEY).filter(is_earliest)
        )
        entries = F.array(
            F.struct(*_RESULT_COLUMNS, F.lit(1).alias("sign")),
            F.col("counted").withField("sign", F.lit(-1)),
        )
        signed_df = self.contributions(
            earliest_df.select(*GAME_KEY, F.inline(entries)).filter(
                F.col("sign").isNotNull()
            )
        )
        delta_exprs = [
            F.sum(F.col("sign") * F.col(name)).alias(name) for name in self.measures
        ]
        deltas_df = materialize(signed_df.groupBy(*self.key).agg(*delta_exprs))

        grouped = deltas_df.unionByName(
            self.table.rows_for(deltas_df, batch_id)
        ).groupBy(*self.key)
        self.table.upsert(
            grouped.agg(*[F.sum(name).alias(name) for name in self.measures]), batch_id
        )
        self.ledger.upsert(earliest_df, batch_id)


class StandingsJob(ResultTotalsJob):
    """Maintains each team's wins, losses, ties and runs per season."""

    key = TEAM_SEASON_KEY
    measures = ("wins", "losses", "ties", "runs_for", "runs_against")
    schema = "league_id bigint, season int, team string, " + ", ".join(
        f"{name} bigint" for name in measures
    )

    def contributions(self, games_df: DataFrame) -> DataFrame:
        scored = team_column("score")
        allowed = opponent_column("score")
        values = (
            scored > allowed,
            scored < allowed,
            scored == allowed,
            scored,
            allowed,
        )
        team_games_df = explode_team_sides(
            games_df.dropna(subset=["home_score", "away_score"])
        )
        return team_games_df.withColumns(
            {name: value.cast("long") for name, value in zip(self.measures, values)}
        )

    def read(self) -> DataFrame:
        # Exclude teams left with zero games after their only result was retracted.
        return self.table.read().filter(
            F.col("wins") + F.col("losses") + F.col("ties") > 0
        )


class MarketAccuracyJob(ResultTotalsJob):
    """Maintains the market's weekly accuracy and Brier score, using a static ``betting_odds`` table.

    Opening odds are stored at initialization, partitioned by month, so each batch reads only the months it needs.
    """

    key = ("week_start",)
    period = "year(week_start)"
    measures = ("games", "correct", "squared_error")
    # Decimal addition is exact, which avoids rounding differences that depend on arrival order.
    schema = (
        "week_start date, games bigint, correct bigint, squared_error decimal(38, 16)"
    )

    def __init__(
        self, spark: SparkSession, folder: str, betting_odds: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.odds = KeyedTable(
            spark,
            scratch_folder(spark, "odds"),
            _OPENING_ODDS_SCHEMA,
            GAME_KEY,
            _MONTH_PARTITION_EXPR,
        )
        self.odds.upsert(opening_odds(quotes(betting_odds)))

    def contributions(self, games_df: DataFrame) -> DataFrame:
        dated_games_df = games_df.filter(F.col("date_start").isNotNull())
        games_with_odds_df = null_safe_join(
            dated_games_df, self.odds.rows_for(dated_games_df), GAME_KEY
        )
        return market_scores(games_with_odds_df).withColumns(
            {
                "week_start": week_of("date_start"),
                "games": F.lit(1),
                "correct": (F.col("prediction") == F.col("home_win")).cast("int"),
                "squared_error": ((F.col("score") - F.col("home_win")) ** 2).cast(
                    "decimal(17, 16)"
                ),
            }
        )

    def read(self) -> DataFrame:
        n_games = F.col("games")
        metrics = {
            "accuracy": F.col("correct") / n_games,
            "brier": F.col("squared_error").cast("double") / n_games,
        }
        return self.table.read().withColumns(metrics).drop("squared_error")
