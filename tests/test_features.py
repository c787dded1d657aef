"""Feature tests: hand-calculated season stats, leakage checks and brute-force validation of ratings."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from moundcast.features import elo, pitchers, starters
from moundcast.games import get_finished_games
from moundcast.queries import features, teams
from moundcast.reports.bradley_terry import fit_team_strengths
from moundcast.session import default_setting
from tests.support.compare import as_dicts, assert_same_rows
from tests.support.data import make_df, make_input_df
from tests.support.plain_jobs import get_row_key

STAT_COLUMNS = ("ip", "er", "so", "bb", "hr", "h", "gs")

# Each tuple holds the day in April, followed by the STAT_COLUMNS values.
SEASON_OUTINGS = [
    (1, 6.0, 2, 7, 1, 1, 5, 1),
    (7, 5.1, 3, 4, 2, 0, 6, 1),
    (13, 6.2, 1, 9, 0, 1, 4, 1),
    (18, 2.0, 2, 0, 2, 0, 1, 0),
    (24, 7.0, 0, 8, 1, 0, 3, 1),
]
RESULTS_SCHEMA = """
    src_row bigint, league_id bigint, season int, date_start timestamp_ntz, home string, away string,
    home_score bigint, away_score bigint"""


def collect_pre_outing_stats(spark, **second_outing_overrides):
    rows = [
        {
            "src_row": 100 - day,
            "pitcher_key": "A",
            "season": 2025,
            "game_date": date(2025, 4, day),
        }
        | dict(zip(STAT_COLUMNS, stats))
        for day, *stats in SEASON_OUTINGS
    ]
    rows[1] |= second_outing_overrides
    return (
        pitchers.compute_pregame_stats(make_input_df(spark, "game_logs", rows))
        .orderBy("game_date")
        .collect()
    )


def test_pregame_stats_match_hand_calculated_values(spark):
    expected = [
        [0] * 13,
        [3, 3.433333, 1, 10.5, 1.5, 1.5, 6] + [0] * 6,
        [3.970588, 3.1, 1.235294, 8.735294, 2.382353, 0.794118, 5.666667] + [0] * 6,
        [3, 2.822222, 1, 10, 1.5, 1, 6, 3, 1, 10, 1.5, 1, 18],
        [
            3.6,
            3.15,
            1.05,
            9,
            2.25,
            0.9,
            6.666667,
            3.857143,
            1.071429,
            8.357143,
            2.571429,
            0.642857,
            14,
        ],
    ]
    assert [list(row[4:]) for row in collect_pre_outing_stats(spark)] == [
        pytest.approx(values, abs=1e-6) for values in expected
    ]


def test_null_stat_zeroes_one_season_rate_and_three_rolling_rates(spark):
    rows = collect_pre_outing_stats(spark, er=None)
    assert [row.era_before for row in rows] == [0, 3, 0, 1.5, 2.25]
    assert [row.era_last3_before for row in rows] == [0] * 5


def test_features_do_not_leak_same_day_or_future_data(awkward):
    logs_df = awkward.tables["game_logs"]
    on_or_after_cutoff = F.col("game_date") >= "2025-08-29"
    modified_logs_df = logs_df.withColumns(
        {
            name: F.when(on_or_after_cutoff, 9).otherwise(F.col(name))
            for name in STAT_COLUMNS
        }
    )
    games_df = get_finished_games(awkward.tables["game_schedule"]).filter(
        "date(date_start) = '2025-08-29'"
    )
    features_df = starters.with_starter_features(games_df, logs_df)
    assert not features_df.filter("home_era_before > 0").isEmpty()
    assert_same_rows(
        starters.with_starter_features(games_df, modified_logs_df), features_df
    )


def test_upcoming_game_features_match_finished_game_features(awkward):
    games_df = get_finished_games(awkward.tables["game_schedule"])
    logs_df = awkward.tables["game_logs"]
    played_df = starters.with_starter_features(games_df, logs_df).dropna(
        subset=starters.FEATURES
    )
    assert_same_rows(
        starters.with_upcoming_features(played_df.select(*games_df.columns), logs_df),
        played_df,
    )


def test_missing_feature_columns_are_added_as_null(spark):
    result_df = starters.add_missing_features(
        make_df(spark, "home_era_before double", [(3.0,)])
    )
    assert result_df.first().asDict() == dict.fromkeys(starters.FEATURES) | {
        "home_era_before": 3.0
    }


def compute_reference_elo(games):
    ratings = defaultdict(lambda: 1500.0)
    valid_games = [
        g
        for g in games
        if None
        not in get_row_key(g, "date_start", "home", "away", "home_score", "away_score")
    ]
    for game in sorted(
        valid_games, key=lambda game: get_row_key(game, "date_start", "src_row")
    ):
        home, away = (
            get_row_key(game, "league_id", "season", side) for side in ("home", "away")
        )
        if home != away:
            expected = 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
            yield dict(
                zip(
                    ("src_row", *elo.ELO_COLUMNS),
                    (game["src_row"], ratings[home], ratings[away], expected),
                )
            )
            result = (
                0.5
                if game["home_score"] == game["away_score"]
                else game["home_score"] > game["away_score"]
            )
            ratings[home] += 4 * (result - expected)
            ratings[away] -= 4 * (result - expected)


def test_elo_ratings_match_sequential_reference(data):
    assert_same_rows(
        data.run(features.pregame_elo_ratings),
        compute_reference_elo(data.defined("final_games")),
    )


def test_blockwise_elo_matches_reference_for_long_season(spark, small_blocks):
    rng, rows = Random(5), []
    for i in range(4000):
        extra_teams = (
            ["Early"] * (i < 300) + ["Late"] * (i > 3000) + ["Rare"] * (i % 900 < 10)
        )
        home, away = rng.sample(["A", "B", "C", "D", *extra_teams], 2)
        start = datetime(2025, 4, 1) + timedelta(i // 100)
        rows.append(
            (
                i,
                int(i % 50 == 0),
                2025,
                start,
                home,
                away,
                rng.randrange(4) + (home == "A"),
                2,
            )
        )
    games_df = make_df(spark, RESULTS_SCHEMA, rows)
    # Use a small batch size so that a block's teams span multiple Arrow batches.
    with default_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "300"):
        assert_same_rows(
            elo.pregame_elo(games_df),
            compute_reference_elo(as_dicts(games_df)),
            tolerance=1e-11,
        )


def assert_maximum_likelihood(strengths_df, games):
    """Assert the maximum likelihood condition: each team's expected wins equal its observed wins."""
    rows_by_team = {
        get_row_key(row, "league_id", "season", "team"): row
        for row in as_dicts(strengths_df)
    }
    results_by_team = defaultdict(list)
    for game in games:
        names, scores = get_row_key(game, "home", "away"), get_row_key(
            game, "home_score", "away_score"
        )
        if None not in names + scores and len(set(names)) == len(set(scores)) == 2:
            home, away = ((game["league_id"], game["season"], name) for name in names)
            results_by_team[home].append((away, scores[0] > scores[1]))
            results_by_team[away].append((home, scores[0] < scores[1]))
    assert rows_by_team.keys() == results_by_team.keys()
    for team, results in results_by_team.items():
        strength, wins = rows_by_team[team]["strength"], sum(won for _, won in results)
        assert get_row_key(rows_by_team[team], "games", "wins") == (len(results), wins)
        opponent_strengths = [1, 1] + [
            rows_by_team[opponent]["strength"] for opponent, _ in results
        ]
        assert sum(
            strength / (strength + other) for other in opponent_strengths
        ) == pytest.approx(wins + 1, abs=1e-7)


def test_adjusted_strengths_maximize_likelihood(data):
    assert_maximum_likelihood(
        data.run(teams.opponent_adjusted_strength), data.defined("final_games")
    )


def test_unbeaten_teams_and_disconnected_groups_have_finite_strengths(spark):
    wins = (
        [("A", "B")] * 5000
        + [("B", "C")] * 300
        + [("C", "D"), ("X", "Y"), ("Y", "X"), ("Y", "X")]
    )
    games_df = make_df(
        spark,
        RESULTS_SCHEMA,
        [(n, 1, 2025, None, *pair, 1, 0) for n, pair in enumerate(wins)],
    )
    assert_maximum_likelihood(fit_team_strengths(games_df), as_dicts(games_df))


def test_join_based_solver_handles_unbeaten_team_and_disconnected_groups(spark):
    wins = (
        [("A", "B")] * 4000
        + [("B", "C")] * 2500
        + [("C", "B")] * 1500
        + [("X", "Y")] * 3000
        + [("Y", "X")] * 1000
    )
    rows = [(n, 1, 2025, None, *pair, 1, 0) for n, pair in enumerate(wins)] + [
        (-1, 2, 2025, None, "A", "B", 1, 0)
    ]
    games_df = make_df(spark, RESULTS_SCHEMA, rows)
    assert_maximum_likelihood(
        fit_team_strengths(games_df, most_pairings=2), as_dicts(games_df)
    )


@pytest.mark.parametrize("most_pairings", [1, 100])
def test_raises_when_strengths_do_not_converge(spark, monkeypatch, most_pairings):
    monkeypatch.setattr("moundcast.reports.bradley_terry._MOST_STEPS", 1)
    with pytest.raises(Exception, match="did not settle"):
        fit_team_strengths(
            make_df(spark, RESULTS_SCHEMA, [(1, 1, 2025, None, "A", "B", 1, 0)]),
            most_pairings,
        ).collect()
