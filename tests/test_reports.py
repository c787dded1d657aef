"""Tests for reports on a synthetic three-game league, with expected values calculated by hand."""

from datetime import date, datetime
from itertools import product

import numpy as np
import pytest

from moundcast.queries import features, market, models, teams
from moundcast.reports.playoffs import estimate_playoff_probabilities
from tests.support.data import DataSet, make_df, make_input_df

LEAGUE_SEASON = {"league_id": 1, "season": 2025}
APRIL_1 = date(2025, 4, 1)
APRIL_2 = date(2025, 4, 2)
SEPTEMBER_1 = date(2025, 9, 1)


def game(day, **columns):
    return (
        LEAGUE_SEASON
        | {"game_date": day, "start_time": "19:05", "away": "Otters", "home": "Herons"}
        | columns
    )


def result(day, away_score, home_score):
    starters = {
        "away_starter": "Al Pine",
        "home_starter": None if day == APRIL_1 else "No Log",
    }
    return game(
        day, away_score=away_score, home_score=home_score, status="Final", **starters
    )


def make_outing(day, pitcher_key, team, gs, ip, runs):
    return LEAGUE_SEASON | {
        "game_date": day,
        "pitcher_key": pitcher_key,
        "team": team,
        "gs": gs,
        "ip": ip,
        "r": runs,
        "er": runs,
    }


def add_row_numbers(*rows):
    return [row | {"src_row": row_number} for row_number, row in enumerate(rows, 1)]


OPENING_GAME_ODDS = game(
    APRIL_1,
    home_ml="-150",
    away_ml="+150",
    ou_line=7.0,
    over_odds="-110",
    under_odds="-110",
)
SCHEDULE = add_row_numbers(
    result(APRIL_1, 2, 5), result(APRIL_2, 4, 1), result(SEPTEMBER_1, 0, 3)
)
TABLES = {
    "game_schedule": SCHEDULE,
    "betting_odds": add_row_numbers(
        OPENING_GAME_ODDS,
        *[game(APRIL_2, home_ml="+100", away_ml="-100")] * 2,
        game(
            SEPTEMBER_1,
            home_ml="-400",
            away_ml="+400",
            home_rl_spread=-3.5,
            rl_home="+120",
            rl_away="-200",
        ),
        game(APRIL_1, home_ml="+300", away_ml="-300"),
        OPENING_GAME_ODDS,
    ),
    "game_logs": add_row_numbers(
        make_outing(APRIL_1, "Al_Pine", "Otters", 1, 6.2, 3),
        make_outing(APRIL_1, "Bo_Vine", "Otters", 0, 1.1, 2),
        make_outing(APRIL_1, "Cy_Press", "Herons", 0, 3.0, 0),
        make_outing(APRIL_2, "Al_Pine", "Otters", 1, 9.0, 2),
        make_outing(APRIL_2, "Cy_Press", "Herons", 1, 9.0, None),
        make_outing(date(2025, 4, 3), "Bo_Vine", "Otters", 0, 0.2, 0),
    ),
    "playoff_teams": [LEAGUE_SEASON | {"team": "Otters"}] * 2,
}


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    return DataSet.write(spark, tmp_path_factory.mktemp("league"), TABLES)


def collect_rounded_rows(df, *columns):
    return sorted(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row)
        for row in df[columns].collect()
    )


def test_flat_bet_returns(league):
    assert collect_rounded_rows(
        league.run(market.flat_bet_returns), "kind", "bets", "won", "pushed", "profit"
    ) == [
        ("away_ml", 3, 1, 0, -1.0),
        ("home_ml", 3, 2, 0, round(2 / 3 - 1 + 1 / 4, 9)),
        ("over_odds", 1, 0, 1, 0.0),
        ("rl_away", 1, 1, 0, 0.5),
        ("rl_home", 1, 0, 0, -1.0),
        ("under_odds", 1, 0, 1, 0.0),
    ]


def test_line_movement_ignores_duplicate_odds_rows(league):
    (season_row,) = league.run(market.line_movement).collect()
    assert tuple(season_row) == pytest.approx((2025, 1, 0.6 - 0.25, 1, 0.4**2, 0.75**2))


def test_calibration_excludes_games_without_odds(spark, tmp_path):
    game_without_odds = result(date(2025, 9, 2), 9, 0) | {"src_row": 9}
    dataset = DataSet.write(
        spark, tmp_path, TABLES | {"game_schedule": [*SCHEDULE, game_without_odds]}
    )
    logistic_row, market_row = collect_rounded_rows(
        dataset.run(models.model_calibration),
        "model",
        "games",
        "home_win_share",
        "brier",
    )
    assert (logistic_row[:3], market_row) == (
        ("logistic_regression", 1, 1.0),
        ("market", 1, 1.0, 0.04),
    )


def test_duplicate_odds_row_misaligns_subsequent_games(league):
    assert league.run(market.odds_pairing_audit).collect() == [(1, 2025, 3, 1, 1, 3, 2)]


def test_cold_start_report(league):
    categories = (
        "no_starter",
        "no_log",
        "no_outing",
        "first_outing",
        "short_history",
        "full_history",
    )
    expected = [(APRIL_1, 1, 1, 0, 1, 1, 0), (SEPTEMBER_1, 0, 1, 1, 0, 0, 0)]
    assert (
        collect_rounded_rows(
            league.run(features.cold_start_report), "month", *categories
        )
        == expected
    )


def test_streak_requires_three_outings_and_ends_when_recent_form_equals_season_average(
    spark, tmp_path
):
    # Every outing is nine innings. After outing 9, the season and last-three averages are both one run. After
    # outing 15 they are 1.6 and 2, and recent form beats the season average again for only the final two outings.
    earned_runs = [6, 0, 0, 0, 0, 0, 0, 0, 3, 3, 3, 3, 3, 3, 0, 0, 0]
    outings = [
        make_outing(date(2025, 4, day), "Al_Pine", "Otters", 1, 9.0, runs)
        for day, runs in enumerate(earned_runs, 1)
    ]
    streaks_df = DataSet.write(
        spark, tmp_path, {"game_logs": add_row_numbers(*outings)}
    ).run(features.pitcher_form_streaks)
    assert collect_rounded_rows(
        streaks_df, "first_row", "form", "first_date", "last_date", "outings"
    ) == [
        (4, "hot", date(2025, 4, 4), date(2025, 4, 8), 5),
        (10, "slump", date(2025, 4, 10), date(2025, 4, 15), 6),
    ]


def test_bullpen_features(league):
    columns = (
        "src_row",
        "away_relief_outs",
        "away_bullpen_era",
        "home_relief_outs",
        "home_bullpen_era",
    )
    expected = [(1, 0, 0, 0, 0), (2, 4, 13.5, 9, 0), (3, 6, 9, 9, 0)]
    assert (
        collect_rounded_rows(league.run(features.bullpen_features), *columns)
        == expected
    )


def test_team_offense_features(league):
    columns = (
        "src_row",
        "home_games_before",
        "home_runs_before",
        "home_win_share_before",
        "away_runs_before",
    )
    expected = [(1, 0, 0, 0, 0), (2, 1, 5, 1, 2), (3, 2, 3, 0.5, 3)]
    assert (
        collect_rounded_rows(league.run(features.team_offense_features), *columns)
        == expected
    )


def test_team_ranking(league):
    assert collect_rounded_rows(
        league.run(teams.rank_teams),
        "team",
        "strength",
        "rank",
        "picked",
        "actual",
        "hits",
    ) == [
        ("Herons", round(1.9 / 3, 9), 1, True, False, 0),
        ("Otters", round(1.1 / 3, 9), 2, False, True, 0),
    ]


def test_playoff_probabilities_approximate_exhaustive_enumeration(spark):
    base_schema = "league_id bigint, season int, date_start timestamp_ntz, home string, away string"
    results = [
        (1, "A", "B", 3, 1),
        (1, "D", "C", 2, 1),
        (1, "C", "B", 2, 2),
        (1, "A", "A", 1, 0),
        (2, "X", "Y", 1, 0),
    ]
    played_games = [(league_id, 2025, None, *rest) for league_id, *rest in results]
    matchups = [("A", "B", 0.3), ("B", "C", 0.6), ("C", "A", 0.5), ("C", "B", 0.8)]
    remaining_games = [
        (1, 2025, datetime(2025, 9, day), *matchup)
        for day, matchup in enumerate(matchups, 1)
    ]
    probabilities_df = estimate_playoff_probabilities(
        make_df(
            spark, f"{base_schema}, home_score bigint, away_score bigint", played_games
        ),
        make_df(
            spark,
            f"{base_schema}, score double",
            [*remaining_games, (3, 2025, None, "P", "Q", 0.5)],
        ),
        make_input_df(
            spark, "playoff_teams", [LEAGUE_SEASON | {"team": team} for team in "AB"]
        ),
    )
    expected = dict.fromkeys("ABCDPQ", 0.0)
    for outcome in product([0, 1], repeat=len(matchups)):
        winners = [
            "A",
            "D",
            *(matchup[side] for matchup, side in zip(matchups, outcome)),
        ]
        outcome_probability = np.prod(
            [abs(side - matchup[2]) for matchup, side in zip(matchups, outcome)]
        )
        wins = {team: winners.count(team) for team in "ABCD"}
        for team, team_wins in wins.items():
            num_ahead = sum(other_wins > team_wins for other_wins in wins.values())
            num_tied = list(wins.values()).count(team_wins)
            expected[team] += outcome_probability * np.clip(
                (2 - num_ahead) / num_tied, 0, 1
            )
    actual = collect_rounded_rows(
        probabilities_df,
        "team",
        "wins_before",
        "games_left",
        "expected_wins",
        "actual",
        "playoff_chance",
    )
    assert [row[1:5] for row in actual[:4:3]] == [(1, 2, 1.8, True), (1, 0, 1.0, False)]
    assert {row[0]: row[5] for row in actual} == pytest.approx(expected, abs=0.02)
    assert sum(row[5] for row in actual) == pytest.approx(2)
