"""End-to-end job tests covering return values, written output and reruns."""

import csv
from collections import Counter
from itertools import product

import pytest
from moundcast.plans import feature_table, games_file, harvest
from moundcast.plans.season_load import load_season
from moundcast.queries import features, games
from moundcast.sources.log_files import parse_file_outings
from tests.support.compare import assert_same_rows
from tests.support.data import DataSet
from tests.support.plain_jobs import (
    GAME_KEY,
    OUTING_COLUMNS,
    get_row_key,
    load_deliveries,
    get_page_logs_for_pitchers,
    select_columns,
    restore_sheet_row_numbers,
)

HARVEST_INPUTS = (
    "game_schedule",
    "players",
    "slug_overrides",
    "player_pages",
    "game_logs",
)


def get_csv_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.csv")}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (games.build_games_from_workbooks, "build_games"),
        (features.build_game_features_from_files, "build_game_features"),
    ],
)
def test_raw_files_and_loaded_tables_produce_same_results(
    data, tmp_path, query, statement
):
    actual_df = data.run(query)
    expected = load_deliveries(data, tmp_path).defined(statement)
    assert expected
    assert_same_rows(
        actual_df,
        [
            select_columns(restore_sheet_row_numbers(row), *actual_df.schema.names)
            for row in expected
        ],
    )


def test_games_file_is_standard_csv_and_overwrites_previous_output(awkward, tmp_path):
    inputs = awkward.tables.named("game_schedule", "betting_odds")
    games_file.publish_games_by_position(**inputs, output=str(tmp_path))
    games_file.publish_games(**inputs, output=str(tmp_path))
    written_rows = []
    for path in get_csv_mtimes(tmp_path):
        with path.open(newline="", encoding="utf-8") as file:
            written_rows += csv.DictReader(file)
    assert next(iter(written_rows[0])) == "date_start"
    expected = Counter(
        (str(row["date_start"] or ""), row["notes"] or "")
        for row in awkward.defined("build_games")
    )
    assert (
        Counter(get_row_key(row, "date_start", "notes") for row in written_rows)
        == expected
    )


def test_raises_on_malformed_start_timestamp_in_games_file(awkward, tmp_path):
    columns = games_file.publish_games_from_workbooks(
        awkward.tables["workbooks"], str(tmp_path)
    ).columns
    # Add a synthetic row whose date_start is not a valid timestamp.
    (tmp_path / "games" / "bad.csv").write_text(
        ",".join(columns) + "\nsoon" + "," * (len(columns) - 1) + "\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        feature_table.publish_features_from_files(
            f"{tmp_path}/games", awkward.tables["log_files"], str(tmp_path)
        )


def test_refresh_writes_only_affected_games_and_is_idempotent(spark, awkward, tmp_path):
    logs_df = awkward.tables["game_logs"]
    output = str(tmp_path)
    feature_table.store_features(
        awkward.tables["game_schedule"],
        logs_df.filter("loaded_at < '2025-09-15'"),
        output,
    )
    expected = awkward.defined("refresh_game_features")
    for _ in range(2):
        assert_same_rows(
            feature_table.refresh_features(logs_df, "2025-09-15", output).select(
                *expected[0]
            ),
            expected,
        )
    last_write_df = spark.read.parquet(
        str(max((tmp_path / "stored_features" / "data").iterdir()))
    )
    assert (
        0
        < last_write_df.count()
        == sum(row["affected"] for row in expected)
        < len(expected)
    )


def test_harvest_overrides_writes_nothing_on_rerun(awkward, tmp_path):
    inputs = awkward.tables.named("slug_overrides", "player_pages", "game_logs")
    saved_count = (
        harvest.harvest_overrides(**inputs, output=str(tmp_path))
        .filter("outcome = 'saved'")
        .count()
    )
    initial_mtimes = get_csv_mtimes(tmp_path)
    assert len(initial_mtimes) == saved_count > 0
    assert (
        harvest.harvest_overrides(**inputs, output=str(tmp_path))
        .filter("outcome = 'saved'")
        .isEmpty()
    )
    assert get_csv_mtimes(tmp_path) == initial_mtimes


def build_expected_merged_logs(data):
    def build_merged_row(row, origin, source_id, row_idx):
        lineage = {"origin": origin, "source_id": source_id, "row_idx": row_idx}
        return (
            select_columns(row, "pitcher_key", "season")
            | lineage
            | select_columns(row, *OUTING_COLUMNS)
        )

    merge_keys = ("pitcher_key", "season", "game_date")
    incoming_rows = get_page_logs_for_pitchers(data, data.defined("starter_page_urls"))
    incoming_keys = {get_row_key(row, *merge_keys) for row in incoming_rows}
    unchanged_rows = [
        row
        for row in data.rows("game_logs")
        if get_row_key(row, *merge_keys) not in incoming_keys
    ]
    page_rows = [
        build_merged_row(row, "page", row["page_id"], row["row_idx"])
        for row in incoming_rows
    ]
    return page_rows + [
        build_merged_row(row, "stored", row["src_row"], 0) for row in unchanged_rows
    ]


def build_expected_merged_schedule(data, folder):
    def get_latest_rows(dataset):
        rows = sorted(dataset.defined("timed_schedule"), key=lambda row: row["src_row"])
        return {get_row_key(row, *GAME_KEY): row for row in rows}

    existing = get_latest_rows(data)
    incoming = get_latest_rows(load_deliveries(data, folder, all_editions=True))
    columns = (
        *GAME_KEY[:4],
        "away_score",
        "home",
        "home_score",
        "status",
        "away_starter",
        "home_starter",
        "save",
    )
    return [
        select_columns(row, *columns)
        | {
            "action": (
                "inserted"
                if key not in existing
                else "updated" if key in incoming else "kept"
            )
        }
        for key, row in (existing | incoming).items()
    ]


def test_schedule_merge_keeps_latest_row_per_game(sample, tmp_path):
    assert_same_rows(
        sample.run(games.merge_schedule_updates),
        build_expected_merged_schedule(sample, tmp_path),
    )


def build_expected_season_features(data, folder):
    """Return the expected ``build_game_features`` output after merging the 2025 deliveries row by row."""
    merge_keys, origin_by_key = ("pitcher_key", "season", "game_date"), {}
    schedule = [
        row
        for row in build_expected_merged_schedule(data, folder / "editions")
        if row["season"] == 2025
    ]
    for i, row in enumerate(schedule):
        start = row["date_start"]
        row |= {
            "src_row": i,
            "game_date": start and start.date(),
            "start_time": start and str(start.time()),
        }
    incoming = load_deliveries(data, folder / "current")
    odds = [
        row | {"src_row": row["src_row"] + 10**12}
        for row in incoming.rows("betting_odds")
    ]
    odds += data.rows("betting_odds")
    tables = {"game_schedule": schedule, "betting_odds": odds} | {
        name: data.rows(name) for name in HARVEST_INPUTS[1:3]
    }
    page_rows = get_page_logs_for_pitchers(
        data,
        DataSet.write(data.spark, folder / "names", tables).defined(
            "starter_page_urls"
        ),
    )
    rows_by_origin = {
        "stored": data.rows("game_logs"),
        "file": incoming.rows("game_logs"),
    }
    rows_by_origin["page"] = [row | {"src_row": row["row_idx"]} for row in page_rows]
    for origin, rows in rows_by_origin.items():
        origin_by_key |= {get_row_key(row, *merge_keys): origin for row in rows}
    outings = [
        row
        for origin, rows in rows_by_origin.items()
        for row in rows
        if origin_by_key[get_row_key(row, *merge_keys)] == origin
    ]
    outings = [
        row | {"src_row": n}
        for n, row in enumerate(sorted(outings, key=lambda row: row["src_row"]))
    ]
    merged = DataSet.write(
        data.spark, folder / "merged", tables | {"game_logs": outings}
    )
    pitcher_keys = {
        row["name"]: row["pitcher_key"] for row in merged.defined("name_forms")
    }
    expected = merged.defined("build_game_features")
    for row, side in product(expected, ("home", "away")):
        start = row["date_start"]
        row[f"{side}_origin"] = origin_by_key.get(
            (pitcher_keys.get(row[f"{side}_starter"]), 2025, start and start.date())
        )
    return expected


def test_season_load_matches_features_from_merged_tables(sample, tmp_path):
    actual_df = sample.run(features.load_season_deliveries)
    expected = build_expected_season_features(sample, tmp_path)
    assert {row["home_origin"] for row in expected} == {"stored", "file", "page", None}
    assert_same_rows(
        actual_df, [select_columns(row, *actual_df.schema.names) for row in expected]
    )
