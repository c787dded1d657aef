"""Tests for column expressions, using hand-calculated expected values."""

import re
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from moundcast.functions import clock, names, numbers, odds, pitching
from moundcast.models.baselines import market_scores
from tests.support.data import make_df


def apply(spark, function, data_type, values):
    df = make_df(spark, f"number int, value {data_type}", list(enumerate(values)))
    return (
        df.select("number", function(F.col("value")).alias("result"))
        .toArrow()
        .sort_by("number")[1]
        .to_pylist()
    )


def assert_cases(spark, function, data_type, cases):
    assert dict(zip(cases, apply(spark, function, data_type, cases))) == cases


def test_parses_start_times(spark):
    # The 2:00 hour does not exist on this date in the session time zone (DST gap).
    times = {
        "7:05 PM": (19, 5),
        " 07:05pm ": (19, 5),
        "19:05:30": (19, 5, 30),
        "7:05:30 pM": (19, 5, 30),
        "12:00 AM": (0, 0),
        "12:00 PM": (12, 0),
        "2:30": (2, 30),
    }
    invalid = [
        "TBD",
        "",
        None,
        "24:00",
        "0:30 AM",
        "13:00 PM",
        "7:05  PM",
        "7:5",
        "7:05\n",
        "7:05:60",
        "7 PM",
    ]
    cases = {
        text: datetime(2025, 3, 9, *time) for text, time in times.items()
    } | dict.fromkeys(invalid)
    assert_cases(
        spark,
        lambda text: clock.start_timestamp(F.lit(date(2025, 3, 9)), text),
        "string",
        cases,
    )


def test_parses_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "2025-04-01 (2)": date(2025, 4, 1)}
    invalid = ["2025-02-29", "4/1/2025", " 2025-04-01", "2025-4-1", "0000-01-01", None]
    assert_cases(spark, clock.leading_date, "string", valid | dict.fromkeys(invalid))
    serials = {
        45748.0: date(2025, 4, 1),
        45748.9: date(2025, 4, 1),
        1e7: None,
        1e300: None,
        None: None,
    }
    assert_cases(spark, clock.serial_date, "double", serials)


def test_parses_and_rounds_numbers(spark):
    invalid = dict.fromkeys(["--", "", None, "-1", " 2", "1e1", ".5", "2."])
    assert_cases(
        spark,
        numbers.unsigned_count,
        "string",
        {"2": 2, "02.00": 2, "2.5": None, "9" * 30: None} | invalid,
    )
    assert_cases(
        spark, numbers.unsigned_decimal, "string", {"5.2": 5.2, "6": 6.0} | invalid
    )
    rounded = {0.125: 0.13, -0.125: -0.13, 0.124: 0.12, 1e300: 1e300, None: None}
    assert_cases(
        spark, lambda value: numbers.round_half_up(value, 2), "double", rounded
    )


def test_converts_innings_to_outs(spark):
    cases = {
        6.0: 18,
        5.1: 16,
        5.2: 17,
        5.3: 18,
        5.67: 22,
        0.25: 2,
        0.75: 8,
        None: 0,
        float("nan"): 0,
        float("inf"): 0,
    }
    assert_cases(spark, pitching.innings_to_outs, "double", cases)


def test_parses_and_converts_odds(spark):
    invalid = dict.fromkeys(
        ["-", "EVEN", "NaN", "Infinity", "", None, "\N{MINUS SIGN}110", "1e2", "110d"]
    )
    assert_cases(
        spark,
        odds.parse_price,
        "string",
        {"+130": 130.0, " -110.0 ": -110.0, "0": 0.0} | invalid,
    )
    assert_cases(spark, odds.payout, "double", {150.0: 1.5, -200.0: 0.5})
    assert_cases(
        spark,
        odds.fair_price,
        "double",
        {0.75: -300.0, 0.5: 100.0, 0.25: 300.0, 0.0: None, 1.0: None},
    )


@pytest.mark.parametrize(
    ("home_ml", "away_ml", "score", "prediction"),
    [
        (-150, 130, 0.579832, 1),
        (-110, -110, 0.5, 0),
        (None, 120, 0.52381, 1),
        (None, None, 0.5, 0),
        (0, 100, 2 / 3, 1),
    ],
)
def test_market_score_and_prediction(spark, home_ml, away_ml, score, prediction):
    row = market_scores(
        make_df(spark, "home_ml double, away_ml double", [(home_ml, away_ml)])
    ).first()
    assert (row.score, row.prediction) == (pytest.approx(score, abs=1e-6), prediction)


def test_normalizes_names(spark):
    def build_name_forms(name):
        return F.array(
            names.pitcher_key(name),
            names.slug(name),
            F.array_join(names.lookup_words(name), "|"),
        )

    cases = {
        "René De Peña": ["Rene_De_Pena", "rene-de-pena", "René|De|Peña"],
        "A.B. Stone": ["A_B__Stone", "a-b-stone", "A.B.|Stone"],
        " Sam\N{NO-BREAK SPACE}O'Dell JR..": [
            "_Sam_O_Dell_JR__",
            "sam-o-dell-jr",
            "Sam|O'Dell",
        ],
        "Ærin Strauß-Łoś III": [
            "AErin_Strauss-Los_III",
            "aerin-strauss-los-iii",
            "Ærin|Strauß-Łoś",
        ],
        "V. Reed": ["V__Reed", "v-reed", "Reed"],
        "Jr.": ["Jr_", "jr", ""],
    }
    assert_cases(spark, build_name_forms, "string", cases)


def test_pitcher_keys_match_nfd_decomposition_for_unicode_3_2_characters(spark):
    chars = [
        chr(code)
        for code in range(1, 0x10000)
        if unicodedata.ucd_3_2_0.category(chr(code))[0] != "C"
    ]
    translation_table = str.maketrans(names.STROKED_LETTERS | names.LIGATURES)

    def build_expected_key(char):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", char)
            if unicodedata.category(c)[0] != "M"
        )
        return re.sub("[^A-Za-z0-9_-]", "_", unaccented.translate(translation_table))

    keys = apply(spark, names.pitcher_key, "string", chars)
    assert [
        char for char, actual in zip(chars, keys) if actual != build_expected_key(char)
    ] == []
