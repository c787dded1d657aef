"""Test that streaming jobs match batch results regardless of arrival order or interruptions."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moundcast.features.starters import FEATURES
from moundcast.models.forecaster import Forecaster
from moundcast.models.learners import Logistic
from moundcast.plans.modelling import train_model
from moundcast.queries import streams
from moundcast.queries.features import build_games_with_features
from moundcast.sources.tables import Tables
from moundcast.storage import stages
from moundcast.storage.keyed_table import KeyedTable
from moundcast.streaming.board import GameForecastsJob, OddsBoardJob, board_updates
from moundcast.streaming.logs import PageHarvestJob, PitcherFormJob
from moundcast.streaming.results import MarketAccuracyJob, StandingsJob
from tests.support.compare import assert_same_rows
from tests.support.data import make_arrow_table, make_df, make_input_df
from tests.support.plain_jobs import (
    OUTING_COLUMNS,
    get_row_key,
    get_latest_page_rows,
    select_columns,
)


@pytest.fixture
def rough_ride(spark, awkward, tmp_path, monkeypatch):
    """Run a job on three batches of shuffled rows, injecting a failure after its first write in the second batch."""
    sources = Tables(spark, str(tmp_path / "feeds"))

    def write_input_batch(table_names, batch_index):
        for table_name in table_names:
            rows = awkward.rows(table_name)
            Random(8).shuffle(rows)
            source_dir = tmp_path / "feeds" / f"{table_name}.parquet"
            source_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table_name, rows[batch_index::3]),
                source_dir / f"{batch_index}.parquet",
            )

    def fail_after_write(write_fn):
        def write_and_fail(*args):
            write_fn(*args)
            raise RuntimeError("made-up failure")

        return write_and_fail

    def run_with_failure(job, *table_names, combine=lambda stream_df: stream_df):
        write_input_batch(table_names, 0)
        job.catch_up(combine(*map(sources.feed, table_names)))
        write_input_batch(table_names, 1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(KeyedTable, "upsert", fail_after_write(KeyedTable.upsert))
            patch.setattr(stages, "publish", fail_after_write(stages.publish))
            job.catch_up(combine(*map(sources.feed, table_names)))
        write_input_batch(table_names, 2)
        return job.catch_up(combine(*map(sources.feed, table_names)))

    return run_with_failure


def get_latest_logs(data):
    urls = {row["url"] for row in data.rows("player_pages")}
    columns = ("url", "row_idx", "page_id", "fetched_at", *OUTING_COLUMNS)
    return [
        select_columns(row, *columns)
        for url in urls
        for row in get_latest_page_rows(data, {url})
    ]


def test_page_harvest_returns_latest_logs_in_single_batch(sample):
    assert_same_rows(sample.run(streams.stream_page_harvest), get_latest_logs(sample))


def test_page_harvest_recovers_from_failure(spark, awkward, tmp_path, rough_ride):
    job = PageHarvestJob(spark, str(tmp_path))
    assert_same_rows(rough_ride(job, "player_pages"), get_latest_logs(awkward))
    validation_report = awkward.read_plainly["validate_log_pages"]
    rejected_pages = sorted(
        get_row_key(row, "page_id", "status")
        for row in validation_report
        if row["status"] != "ok"
    )
    assert (
        sorted(job.quarantine.read().select("page_id", "reason").collect())
        == rejected_pages
    )


def test_pitcher_form_recovers_from_failure(spark, awkward, tmp_path, rough_ride):
    result_df = rough_ride(PitcherFormJob(spark, str(tmp_path)), "game_logs")
    assert_same_rows(result_df, awkward.defined("stream_pitcher_form"))


def test_odds_board_recovers_from_failure(spark, awkward, tmp_path, rough_ride):
    result_df = rough_ride(
        OddsBoardJob(spark, str(tmp_path)),
        "game_schedule",
        "betting_odds",
        combine=board_updates,
    )
    assert_same_rows(result_df, awkward.defined("stream_games_with_odds"))


def test_standings_recover_from_failure(spark, awkward, tmp_path, rough_ride):
    result_df = rough_ride(StandingsJob(spark, str(tmp_path)), "game_schedule")
    assert_same_rows(result_df, awkward.defined("stream_standings"))


def test_market_accuracy_recovers_from_failure(spark, awkward, tmp_path, rough_ride):
    result_df = rough_ride(
        MarketAccuracyJob(spark, str(tmp_path), awkward.tables["betting_odds"]),
        "game_schedule",
    )
    assert_same_rows(result_df, awkward.defined("stream_market_accuracy"))


def test_game_forecasts_recover_from_failure(spark, awkward, tmp_path, rough_ride):
    model_path = f"{tmp_path}/model"
    train_model(
        build_games_with_features(awkward.tables),
        model_path,
        "2025-09-01",
        Logistic(max_iterations=5),
    )
    result_df = rough_ride(
        GameForecastsJob(spark, str(tmp_path), model_path, awkward.tables["game_logs"]),
        "game_schedule",
    )

    schema = {
        "src_row": "bigint",
        "date_start": "timestamp_ntz",
        "away": "string",
        "home": "string",
    }
    schema |= dict.fromkeys(FEATURES, "double")
    rows = [
        get_row_key(row, *schema)
        for row in awkward.defined("schedule_with_latest_form")
    ]
    scoring_df = make_df(spark, ", ".join(map(" ".join, schema.items())), rows).filter(
        "date_start >= '2025-09-01'"
    )
    assert_same_rows(
        result_df,
        Forecaster.load(spark, model_path).score(scoring_df).select(*result_df.columns),
    )


def test_late_arriving_earlier_row_retracts_counted_result(spark, tmp_path):
    game = {
        "league_id": 1,
        "season": 2025,
        "away": "Otters",
        "home": "Herons",
        "status": "Final",
    }
    job = StandingsJob(spark, str(tmp_path))
    job.apply(
        make_input_df(
            spark,
            "game_schedule",
            [game | {"src_row": 2, "away_score": 1, "home_score": 4}],
        ),
        0,
    )
    assert sorted(job.read().select("team", "wins", "runs_for").collect()) == [
        ("Herons", 1, 4),
        ("Otters", 0, 1),
    ]
    job.apply(make_input_df(spark, "game_schedule", [game | {"src_row": 1}]), 1)
    assert job.read().isEmpty()


def test_running_stream_processes_new_files(spark, awkward, tmp_path):
    rows = awkward.rows("game_logs")
    source_dir = tmp_path / "game_logs.parquet"
    source_dir.mkdir()
    job = PitcherFormJob(spark, str(tmp_path))
    query = job.start(
        Tables(spark, str(tmp_path)).feed("game_logs", files_per_batch=1),
        every="100 milliseconds",
    )
    try:
        for batch_index in range(2):
            pq.write_table(
                make_arrow_table("game_logs", rows[batch_index::2]), tmp_path / "draft"
            )
            (tmp_path / "draft").rename(source_dir / f"{batch_index}.parquet")
        while (
            len(
                [progress for progress in query.recentProgress if progress.numInputRows]
            )
            < 2
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), awkward.defined("stream_pitcher_form"))


def test_micro_batches_leave_no_temporary_checkpoints(spark, awkward, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    StandingsJob(spark, str(tmp_path)).catch_up(awkward.tables.feed("game_schedule"))
    assert set(checkpoint_dir.iterdir()) == paths_before
