"""Tests for the command-line interface."""

import pytest

from moundcast.cli import JOBS, build_parser, main
from moundcast.models.forecaster import Forecaster
from moundcast.plans.model_store import model_folder
from moundcast.streaming.results import StandingsJob
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("command", [*JOBS, "query", "follow"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert "usage: moundcast" in capsys.readouterr().out


def test_forecast_pipeline_runs_end_to_end(spark, awkward, tmp_path):
    path_args = ["--tables", awkward.folder, "--output", str(tmp_path)]
    main(["features", *path_args])
    main(
        [
            "train",
            "--features",
            f"{tmp_path}/game_features",
            "--model",
            f"{tmp_path}/model",
        ]
    )
    main(["forecast", *path_args, "--model", f"{tmp_path}/model"])
    assert spark.read.parquet(f"{tmp_path}/forecasts").count() == len(
        awkward.defined("upcoming_game_features")
    )


def test_submit_model_applies_learner_and_hyperparameters(spark, awkward, tmp_path):
    path_args = ["--tables", awkward.folder, "--output", str(tmp_path)]
    store_path = f"{tmp_path}/store"
    submit_args = [
        "submit-model",
        "--features",
        f"{tmp_path}/game_features",
        "--store",
        store_path,
    ]
    main(["features", *path_args])
    main(
        [
            *submit_args,
            "--learner",
            "gradient_boosting",
            "--trees",
            "2",
            "--depth",
            "3",
            "--rate",
            "0.5",
        ]
    )
    (gbt_model,) = Forecaster.load(spark, model_folder(spark, store_path)).models.stages
    assert (
        gbt_model.getNumTrees,
        gbt_model.getMaxDepth(),
        gbt_model.getStepSize(),
    ) == (2, 3, 0.5)
    main(["forecast-from-store", *path_args, "--store", store_path, "--version", "1"])
    assert not spark.read.parquet(f"{tmp_path}/forecasts").isEmpty()
    with pytest.raises(SystemExit, match="random_forest has no setting rate"):
        main([*submit_args, "--learner", "random_forest", "--rate", "0.5"])


def test_job_accepts_folder_of_raw_files(spark, tmp_path):
    (tmp_path / "starters" / "2025").mkdir(parents=True)
    (tmp_path / "starters" / "2025" / "_Empty.csv").touch()
    main(
        [
            "check-log-files",
            "--log-files-folder",
            str(tmp_path),
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine/log_files").first()[:2] == (
        "starters/2025/_Empty.csv",
        "empty",
    )


def test_missing_input_error_names_required_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="--game-schedule"):
        main(["games", "--output", str(tmp_path)])


def test_query_and_follow_commands_write_results(spark, awkward, tmp_path):
    path_args = ["--tables", awkward.folder, "--output", str(tmp_path)]
    main(["query", "roc_auc", *path_args])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/roc_auc"), awkward.defined("roc_auc")
    )
    main(["follow", "standings", *path_args])
    assert_same_rows(
        StandingsJob(spark, str(tmp_path)).read(), awkward.defined("stream_standings")
    )
