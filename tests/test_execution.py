"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from moundcast.games import get_finished_games
from moundcast.operators.joins import skew_aware_join, null_safe_join
from moundcast.plans import season_load
from moundcast.queries import deliveries, features, games, market, models, names, teams
from moundcast.reports.playoffs import estimate_playoff_probabilities
from moundcast.session import default_setting
from moundcast.sources.log_files import (
    parse_file_outings,
    build_file_report,
    get_rejected_files,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (games.final_games, 1),
        (market.market_baseline, 1),
        (features.pregame_features, 1),
        (features.pitcher_form_streaks, 1),
        (names.starter_name_keys, 1),
        (teams.team_strength, 2),
        (deliveries.scan_log_files, 0),
        (deliveries.page_log_rows, 0),
        (deliveries.scan_schedule_workbooks, 0),
    ],
)
def test_hash_shuffle_count(sample, query, shuffles):
    assert (
        get_executed_plan(sample.run(query)).count("Exchange hashpartitioning")
        == shuffles
    )


@pytest.mark.parametrize(
    "query",
    [
        deliveries.scan_log_files,
        features.approx_feature_quantiles,
        features.bullpen_features,
        market.roc_curve,
        market.resample_roc,
        market.roc_auc,
        market.odds_pairing_audit,
        teams.rank_teams,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    sample, small_blocks, query
):
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition",
        get_executed_plan(sample.run(query)),
    )


def test_plan_pushes_down_filters_prunes_columns_and_deduplicates_before_shuffle(
    sample,
):
    plan = get_executed_plan(sample.run(teams.wins_by_team_venue))
    assert "EqualTo(status,Final)" in plan
    assert not re.search("notes|starter|betting_odds", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_log_file_is_split_once_regardless_of_filters(sample):
    files_df = sample.tables["log_files"]
    for df in (
        parse_file_outings(files_df),
        get_rejected_files(build_file_report(files_df)),
    ):
        assert get_executed_plan(df).count("THEN content") == 1


def test_null_safe_join_with_aggregate_splits_skewed_partitions(spark):
    skewed_df = spark.range(0, 200_000, 1, 16).withColumn(
        "key", F.when(F.col("id") % 3 == 0, F.col("id") % 999)
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(default_setting(spark, key, value))
        joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_skew_aware_join_salts_hot_key_without_adaptive_execution(spark):
    skewed_df = spark.range(24_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, F.col("id") % 999)
    )
    with (
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        joined_df = skew_aware_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "count"
        )
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("count")).collect()
        )
    assert sum(matched for _, matched in partition_counts) == 24_000
    assert max(matched for _, matched in partition_counts) < 10_000


def test_simulated_wins_are_grouped_by_league_without_join_or_broadcast(sample):
    played_df = get_finished_games(sample.tables["game_schedule"])
    remaining_df = played_df.where("split = 'test'").withColumn("score", F.lit(0.5))
    plan = get_executed_plan(
        estimate_playoff_probabilities(
            played_df.where("split = 'train'"),
            remaining_df,
            sample.tables["playoff_teams"],
        )
    )
    simulation_to_ranking_plan = plan[plan.index("_qualify") : plan.index("_play(")]
    assert not re.search("Broadcast|Join", simulation_to_ranking_plan)


def test_origin_columns_require_no_extra_join(awkward):
    lineage_columns = {
        "origin": F.lit("stored"),
        "source_id": F.col("src_row"),
        "row_idx": F.lit(0),
    }
    played_df = get_finished_games(awkward.tables["game_schedule"]).withColumns(
        {"home_ml": F.lit(0), "away_ml": F.lit(0)}
    )
    features_df = season_load._with_features(
        played_df, awkward.tables["game_logs"].withColumns(lineage_columns)
    )
    assert get_executed_plan(features_df).count("Join") == 2


def test_team_feature_joins_exclude_pitcher_features(awkward, monkeypatch):
    input_columns = []
    with_offense = models.with_offense
    monkeypatch.setattr(
        models,
        "with_offense",
        lambda df: input_columns.extend(df.columns) or with_offense(df),
    )
    monkeypatch.setattr(models.studies, "team_feature_gains", lambda df: df)
    features_df = awkward.run(models.team_feature_study)
    assert "home_era_before" in set(features_df.columns) - set(input_columns)
    assert features_df.count() == len(awkward.defined("final_games"))
