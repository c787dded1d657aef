"""Model registry that serves the version with the best test AUC.

The model is saved before its version record is committed. That record also identifies the serving version, so an
interrupted submission has no effect and is safe to retry.
"""

import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from moundcast.games import TEST_FROM
from moundcast.models.evaluation import select_predictions
from moundcast.models.forecaster import fit_on_train, filter_split
from moundcast.models.learners import Learner, Logistic
from moundcast.operators import roc
from moundcast.plans.modelling import forecast_upcoming, split_features
from moundcast.storage.journal import Journal
from moundcast.storage.scratch import materialize, scratch_scope

_VERSIONS_SCHEMA = "version int, learner string, test_games bigint, test_auc double, in_service boolean"


def _open_version_journal(spark: SparkSession, store: str) -> Journal:
    return Journal(spark, f"{store}/versions")


def list_versions(spark: SparkSession, store: str) -> DataFrame:
    """List every model version with its learner, test AUC and ``in_service`` flag."""
    records = list(_open_version_journal(spark, store))
    fields = ("version", "learner", "test_games", "test_auc")
    rows = [
        (*map(record.get, fields), record["version"] == records[-1]["serving"])
        for record in records
    ]
    return spark.createDataFrame(rows, _VERSIONS_SCHEMA)


def model_folder(spark: SparkSession, store: str, version: int | None = None) -> str:
    """Return the path of a saved model version, defaulting to the serving version."""
    commit_log = _open_version_journal(spark, store)
    if (
        (latest_record := commit_log.last()) is None
        or version is not None
        and not 1 <= version <= latest_record["version"]
    ):
        raise LookupError(f"{store} has no such version of a model")
    return f"{store}/{commit_log[(version or latest_record['serving']) - 1]['model']}"


def submit_model(
    features: DataFrame,
    store: str,
    cutoff: str = TEST_FROM,
    learner: Learner = Logistic(),
) -> DataFrame:
    """Train and register a new version, promoting it if it is the first or exceeds the serving version's test AUC.

    If either AUC is undefined, the existing serving version is kept.
    """
    spark = features.sparkSession
    model_path = f"models/{uuid.uuid4().hex}"
    with scratch_scope():
        games = split_features(features, cutoff)
        forecaster = fit_on_train(learner, games)
        test_df = filter_split(games, "test")
        forecaster.save(spark, f"{store}/{model_path}")
        auc_row = roc.compute_auc_by_group(
            materialize(select_predictions(forecaster.forecast(test_df), "split")),
            ["split"],
        ).first()
        metrics = {
            "test_games": test_df.count(),
            "test_auc": auc_row["auc"] if auc_row else None,
        }
    commit_log = _open_version_journal(spark, store)
    version = serving_version = len(commit_log) + 1
    if latest_record := commit_log.last():
        candidate_auc = metrics["test_auc"]
        serving_auc = commit_log[latest_record["serving"] - 1]["test_auc"]
        serving_version = (
            version
            if None not in (candidate_auc, serving_auc) and candidate_auc > serving_auc
            else latest_record["serving"]
        )
    metadata = {
        "learner": learner.name,
        "settings": asdict(learner),
        "cutoff": cutoff,
        "model": model_path,
    }
    commit_log.append(
        {"version": version, **metadata, **metrics, "serving": serving_version}
    )
    return list_versions(spark, store)


def forecast_from_store(
    game_schedule: DataFrame,
    game_logs: DataFrame,
    store: str,
    output: str,
    version: int | None = None,
) -> DataFrame:
    """Forecast upcoming games with the serving version, or with ``version`` if given, without retraining."""
    return forecast_upcoming(
        game_schedule,
        game_logs,
        model_folder(game_logs.sparkSession, store, version),
        output,
    )
