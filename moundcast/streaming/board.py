"""Streaming jobs that maintain per-game odds and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moundcast.features.pitchers import build_outing_history
from moundcast.features.starters import get_end_of_day_form, starts, with_latest_form
from moundcast.games import (
    GAME_KEY,
    TEST_FROM,
    timestamp_literal,
    quotes,
    with_numeric_odds,
    with_start_timestamp,
)
from moundcast.models.forecaster import Forecaster
from moundcast.session import default_setting
from moundcast.sources.outings import LOG_KEY
from moundcast.storage.files import exists
from moundcast.storage.keyed_table import KeyedTable
from moundcast.storage.scratch import materialize, scratch_folder
from moundcast.storage.stages import resume
from moundcast.streaming.feed_job import FeedJob, UpsertJob

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def board_updates(schedule_feed: DataFrame, odds_feed: DataFrame) -> DataFrame:
    """Return each game's latest schedule row with its opening and latest moneylines.

    The two streams are unioned and aggregated rather than joined. This keeps the state at one small row per
    game regardless of duplicates or quote count, and lets odds arrive before their game or long after it.
    """
    state_columns = ("src_row", "away_score", "home_score", "status")
    games_df = with_start_timestamp(schedule_feed).select(*GAME_KEY, *state_columns)
    odds_df = with_numeric_odds(
        quotes(odds_feed).select(*GAME_KEY, "odds_row", "away_ml", "home_ml")
    )
    events_df = games_df.unionByName(odds_df, allowMissingColumns=True)
    board_df = events_df.groupBy(*GAME_KEY).agg(
        *[F.max_by(name, "src_row").alias(name) for name in state_columns],
        F.count("odds_row").alias("quotes"),
        *[
            F.min_by(name, "odds_row").alias(f"open_{name}")
            for name in ("away_ml", "home_ml")
        ],
        *[
            F.max_by(name, "odds_row").alias(f"last_{name}")
            for name in ("away_ml", "home_ml")
        ],
    )
    return board_df.filter(F.col("src_row").isNotNull())


class OddsBoardJob(UpsertJob):
    """Upserts changed games from a ``board_updates`` stream."""

    schema = """
        src_row bigint, league_id bigint, season int, date_start timestamp_ntz, away string, away_score bigint,
        home string, home_score bigint, status string, quotes bigint,
        open_away_ml double, open_home_ml double, last_away_ml double, last_home_ml double"""
    key = GAME_KEY

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # State is never evicted, so use RocksDB to let it grow beyond executor memory.
        with default_setting(
            self.spark,
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        ):
            return super().start(stream_df, every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only when a batch is evaluated, so replayed batches must be materialized too.
        self.table.upsert(materialize(batch_df), batch_id)


class GameForecastsJob(FeedJob):
    """Uses a saved model to score each row of a ``game_schedule`` stream that starts at or after ``cutoff``.

    ``game_logs`` is static, so pitcher form is precomputed once and each batch looks up only its starters.
    Forecasts are immutable, so each batch is appended as a new partition.
    """

    schema = """
        src_row bigint, date_start timestamp_ntz, home_era_before double, away_era_before double,
        score double, prediction int"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: str,
        game_logs: DataFrame,
        cutoff: str = TEST_FROM,
    ) -> None:
        super().__init__(spark, folder)
        self.forecaster = Forecaster.load(spark, model)
        self.cutoff = cutoff
        form_df = get_end_of_day_form(build_outing_history(game_logs), cutoff)
        form_schema = form_df.schema.toNullable().toDDL()
        self.form = KeyedTable(
            spark, scratch_folder(spark, "form"), form_schema, LOG_KEY, "season"
        )
        self.form.upsert(form_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def build_forecasts() -> DataFrame:
            eligible_df = with_start_timestamp(batch_df).filter(
                F.col("date_start") >= timestamp_literal(self.cutoff)
            )
            games_df = materialize(
                eligible_df.select("src_row", *GAME_KEY, "away_starter", "home_starter")
            )
            scored_df = self.forecaster.forecast(
                with_latest_form(games_df, self.form.rows_for(starts(games_df)))
            )
            return scored_df.select(*StructType.fromDDL(self.schema).names)

        resume(self.spark, f"{self.folder}/table", f"batch={batch_id}", build_forecasts)

    def read(self) -> DataFrame:
        if not exists(self.spark, f"{self.folder}/table"):
            return self.spark.createDataFrame([], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.folder}/table")
            .drop("batch")
        )
