"""Tests that the season load skips unnecessary work and that scratch folders are cleaned up."""

from pathlib import Path

from moundcast.operators.tasks import run_concurrently
from moundcast.plans import season_load
from moundcast.queries.features import load_season_deliveries
from moundcast.storage.scratch import scratch_folder, scratch_scope
from tests.support.awkward import make_edge_case_tables
from tests.support.data import DataSet


def test_non_starter_logs_are_filtered_out_before_computing_features(
    spark, tmp_path, monkeypatch
):
    dataset = DataSet.write(
        spark, tmp_path, {"game_logs": make_edge_case_tables()["game_logs"]}
    )
    log_counts = []
    original_with_features = season_load._with_features

    def with_features_spy(games_df, logs_df):
        log_counts.append(logs_df.count())
        return original_with_features(games_df, logs_df)

    monkeypatch.setattr(season_load, "_with_features", with_features_spy)
    dataset.run(load_season_deliveries)
    assert dataset.tables["game_logs"].filter("season = 2025").count() > 0
    assert log_counts == [0]


def test_scratch_folders_of_concurrent_jobs_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        folders = run_concurrently(
            spark, lambda label: scratch_folder(spark, label), ["one", "two"]
        )
        for folder in folders:
            spark.range(1).write.parquet(f"{folder}/data")
        paths = [Path(folder.removeprefix("file:")) for folder in folders]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
