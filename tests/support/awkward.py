"""Small edge-case input tables: nulls, duplicates, ties, malformed text and skewed keys with a third of the rows.

All names, pages and corrupt files here are synthetic test data.
"""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from tests.support import documents
from tests.support.documents import (
    LOG_HEADERS,
    make_html_table,
    make_log_row,
    make_page_url,
)

TEAMS = [
    "Herons",
    "Herons ",
    "herons",
    "Anvils",
    "Cóndores",
    "Otters",
    'The "Owls", Inc.',
    "",
    None,
]
START_TIMES = [
    "7:05 PM",
    "07:05 PM",
    "7:05pm",
    "19:05",
    " 19:05:00 ",
    "12:10 AM",
    "12:10 pm",
    "0:00",
    "23:59:59",
]
BAD_START_TIMES = [
    "TBD",
    "25:10",
    "",
    None,
    "0:30 AM",
    "13:05 PM",
    "7:05  PM",
    "7:5",
    "19:05\n",
    "19:60",
]
PRICES = [
    "-150",
    "+130",
    "130",
    "-110",
    "-110.0",
    " +105 ",
    "100",
    "-100",
    "-240",
    "+215",
]
BAD_PRICES = [
    "-",
    "EVEN",
    "NaN",
    "0",
    "",
    None,
    "\u2212120",
    "1e2",
    "50",
    "+.5",
    "\t110",
]
BAD_COUNTS = ["--", "2.0", "2.5", "-1", ""]
NOTES = [
    None,
    None,
    "",
    " ",
    'rain, "heavy"\\',
    "two\nlines",
    "dos\r\nlíneas\r",
    "#1",
    "\\N",
    "null",
    '"',
    "x" * 9000,
]

# Maps each starter's name to the pitcher key of their game log.
STARTERS = {
    "René De Peña": "Rene_De_Pena",
    "Rene\u0301 De Pen\u0303a": "Rene_De_Pena",
    "Rene De Pena": "Rene_De_Pena",
    "René Peña Jr.": "Rene_Pena_Jr_",
    "Sam O'Dell": "Sam_O_Dell",
    "Sam\u00a0O'Dell": "Sam_O_Dell",
    "sam o'dell": "sam_o_dell",
    "Samuel O'Dell III": "Samuel_O_Dell_III",
    " Łukasz Strauß": "_Lukasz_Strauss",
    "A.B. Stone": "A_B__Stone",
    "Lee Marsh-Hale": "Lee_Marsh-Hale",
    "Lee Mrash-Hale": "Lee_Mrash-Hale",
    "Ærin Søndergård": "AErin_Sondergard",
    "Jr.": "Jr_",
    "007": "007",
    "??": "__",
    "": "",
}
PLAYER_REGISTER = [
    (11, "René", "Peña"),
    (12, "rene", "pena"),
    (21, "Sam", "O'Dell"),
    (22, "SAM", "O'Dell"),
    (22, "Samuel", "O'Dell"),
    (21, "Sam", "O'Dell"),
    (31, "Łukasz", "Strauß"),
    (41, "Lee", "Marsh-Hale"),
    (42, "Lee", "Marsh Hale"),
    (51, "Aerin", "Sondergaard"),
    (61, None, "Stone"),
    (62, "?", "!"),
    (63, None, None),
]
OVERRIDES = {
    "A.B. Stone": "a-b-stone-61",
    "Sam O'Dell": "sam-o-dell-22",
    "Sam\u00a0O'Dell": "sam-o-dell-21",
    "René De Peña": "rene-de-pena-11",
    "Never Starts": "never-starts-1",
    "Only Errors": "only-errors-2",
}
_SLUGS = [
    "a-b-stone-61",
    "sam-o-dell-21",
    "sam-o-dell-22",
    "lukasz-strauss-31",
    "rene-de-pena-11",
    "rene-de-pena-12",
]
_KEYS_WITHOUT_LOG = ("Sam_O_Dell", "A_B__Stone", "_Lukasz_Strauss")


def _day(rng: Random, season: int) -> date:
    return date(season, 7, 24) + timedelta(3 * rng.randrange(22))


def _maybe_edge_case(rng: Random, default: object, *edge_cases: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _number_and_shuffle(
    rng: Random, rows: list[dict], id_column: str = "src_row"
) -> list[dict]:
    numbered = [
        {id_column: 3 * index + rng.randrange(3), **row}
        for index, row in enumerate(rows)
    ]
    return rng.sample(numbered, len(numbered))


def _random_game(rng: Random) -> dict:
    season = rng.choice([2024, 2025, 2025])
    return {
        "league_id": rng.choice([1, 1, 2, 3]),
        "season": season,
        "game_date": _maybe_edge_case(rng, _day(rng, season), None),
        "start_time": _maybe_edge_case(rng, rng.choice(START_TIMES), *BAD_START_TIMES),
        "away": rng.choice(TEAMS),
        "home": rng.choice(TEAMS),
    }


def _random_result(rng: Random) -> dict:
    starters = [*STARTERS, None, *["Unknown Pitcher"] * 8]
    return {
        **{
            f"{side}_score": _maybe_edge_case(rng, rng.randrange(7), None)
            for side in ("away", "home")
        },
        "status": rng.choice(
            ["Final"] * 10
            + ["Scheduled", "Scheduled", "Postponed", "final", "Final ", None]
        ),
        **{f"{side}_starter": rng.choice(starters) for side in ("away", "home")},
        "save": rng.choice([None, "", "Lee Marsh-Hale"]),
        "notes": rng.choice(NOTES),
    }


def _random_quote(rng: Random) -> dict:
    price_columns = (
        "over_odds",
        "under_odds",
        "away_ml",
        "home_ml",
        "rl_away",
        "rl_home",
    )
    return {
        "ou_line": _maybe_edge_case(
            rng, rng.choice([5.0, 6.5, 7.0]), None, float("nan"), float("inf")
        ),
        "home_rl_spread": _maybe_edge_case(
            rng, rng.choice([-1.5, 1.0]), None, float("-inf")
        ),
        **{
            name: _maybe_edge_case(rng, rng.choice(PRICES), *BAD_PRICES)
            for name in price_columns
        },
    }


def _random_outing(rng: Random) -> dict:
    season = rng.choice([2024, 2025, 2025])
    day = _day(rng, season)
    pitcher_keys = [
        key
        for key in STARTERS.values()
        if season == 2024 or key not in _KEYS_WITHOUT_LOG
    ]
    return {
        "pitcher_key": rng.choice(
            [*pitcher_keys, "Peña 100%/x", *["Unknown_Pitcher"] * 8]
        ),
        "season": season,
        "game_date": day,
        "league_id": _maybe_edge_case(rng, rng.choice([1, 2]), None),
        "team": rng.choice(TEAMS),
        "opponent": rng.choice([*TEAMS, "line\nbreak"]),
        "ip": _maybe_edge_case(
            rng,
            rng.choice([0.0, 1.1, 5.2, 6.0]),
            None,
            5.3,
            5.67,
            0.25,
            float("nan"),
            float("inf"),
        ),
        "gs": _maybe_edge_case(rng, rng.randrange(2), None),
        **{
            name: _maybe_edge_case(rng, rng.randrange(5), None)
            for name in ("h", "er", "hr", "bb", "so")
        },
        "loaded_at": datetime(day.year, day.month, day.day, 6, 0, 0, 250)
        + timedelta(_maybe_edge_case(rng, 1, 12)),
    }


def _random_workbook(rng: Random, games: list[dict]) -> dict:
    league_season = {"league_id": rng.choice([3, 4]), "season": 2025}
    schedule = [documents.SCHEDULE_HEADERS + ["Notes", "Home"]]
    odds = [documents.ODDS_HEADERS]
    for game in rng.choices(
        [game for game in games if game["season"] == 2025][:90], k=70
    ):
        day, result, quote = game["game_date"], _random_result(rng), _random_quote(rng)
        serial = day and (day - date(1899, 12, 30)).days
        date_time_cells = [
            day
            and _maybe_edge_case(
                rng, serial, serial + 0.75, str(day), f"{day} *", "2025-02-30"
            ),
            game["start_time"],
        ]
        away_score, home_score = (
            _maybe_edge_case(rng, result[f"{side}_score"], "3", 2.5, 4.0)
            for side in ("away", "home")
        )
        result_cells = [
            result[name] for name in ("status", "away_starter", "home_starter", "save")
        ]
        row = [
            *date_time_cells,
            game["away"],
            away_score,
            game["home"],
            home_score,
            *result_cells,
            None,
            "second Home column",
        ]
        schedule.append(
            _maybe_edge_case(rng, row, [], [""] * 10, [None] * 10 + ["only a note"])
        )
        prices = [
            _maybe_edge_case(rng, quote[name], -125, 140)
            for name in ("over_odds", "under_odds", "away_ml", "home_ml")
        ]
        odds.append(
            [
                *date_time_cells,
                game["away"],
                game["home"],
                _maybe_edge_case(rng, 7.5, "8"),
                *prices,
                -1.5,
                "+150",
                -170,
            ]
        )
    reordered_odds = [[*row[4:], *row[:4]] for row in odds]
    sheets = rng.choice(
        [
            {
                "Read Me": [["Date"]],
                documents.SCHEDULE_TITLE: schedule,
                documents.ODDS_TITLE: reordered_odds,
            },
            {documents.SCHEDULE_TITLE: schedule},
            {documents.ODDS_TITLE: odds},
            {
                documents.SCHEDULE_TITLE: [[], *schedule],
                documents.ODDS_TITLE: [row[1:] for row in odds],
            },
            {documents.SCHEDULE_TITLE.lower(): schedule},
        ]
    )
    content = documents.make_workbook(sheets)
    return {
        **league_season,
        "file_name": "league.xlsx",
        "content": rng.choice([content] * 9 + [None, b"", content[:-40]]),
    }


def _random_log(rng: Random) -> tuple[list[str], list[list[str]]]:
    shuffled_headers = ["Date", *rng.sample(LOG_HEADERS[1:], 16)]
    er_duplicated = LOG_HEADERS[:-1] + ["ER"]
    er_missing = [header for header in LOG_HEADERS if header != "ER"]
    headers = rng.choice(
        [LOG_HEADERS] * 4 + [shuffled_headers, er_duplicated, er_missing]
    )
    rows = []
    for _ in range(rng.choice([0, 8, 14, 25, 30])):
        day = str(_day(rng, 2025))
        day = _maybe_edge_case(
            rng, day, f"{day} (2)", "2025-02-30", "7/24/2025", "July", "", "0000-01-01"
        )
        cells = {
            name: _maybe_edge_case(rng, rng.randrange(5), *BAD_COUNTS)
            for name in ("ER", "SO", "H")
        }
        cells |= {
            "IP": _maybe_edge_case(rng, "5.2", "6", ".1", "1e1"),
            "Opp": rng.choice(NOTES[2:7]),
        }
        row = make_log_row(day, headers, **cells)
        rows.append(_maybe_edge_case(rng, row, row[:7], row + ["surplus"]))
    return (
        _maybe_edge_case(rng, headers, ["Day", *headers[1:]], ["date", *headers[1:]]),
        rows,
    )


def _random_log_file(rng: Random, path: str) -> dict:
    headers, rows = _random_log(rng)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    ).writerows([headers, [], *rows])
    return {
        "path": path,
        "content": rng.choice(["", "\ufeff", "\r\n"]) + buffer.getvalue(),
    }


def _random_page(rng: Random) -> dict:
    headers, rows = _random_log(rng)
    log_table = make_html_table(
        ["", *headers, "Unnamed: 18"], [["", *row] for row in rows]
    )
    month_row = "<TR><TD COLSPAN=18 title='a>b'>July &ndash;&nbsp; <a href='#'>total</a></TD></TR>"
    decoy_table = make_html_table(LOG_HEADERS, [make_log_row("2025-03-01")])
    parts = [
        f"<script>var t = '{decoy_table}';</script><!-- {decoy_table} -->",
        make_html_table(None, [["&lt;b&gt; &amp;amp; &#x27;", "1 < 2"], []]),
        "<table></table>",
        make_html_table(LOG_HEADERS, [make_log_row("Career")]),
        log_table.replace("<tbody>", f"<tbody>{month_row}<tr><th>Date</th></tr>"),
        _maybe_edge_case(rng, "", decoy_table),
    ]
    non_iso_date_html = (
        make_html_table(LOG_HEADERS, [make_log_row("7/24/2025")]) + decoy_table
    )
    return {
        "url": make_page_url(
            rng.choice([*_SLUGS, *_SLUGS[:1] * 2]), rng.choice([2024, 2025, 2025])
        ),
        "fetched_at": datetime(2025, 10, rng.randrange(1, 4)),
        "html": rng.choice(
            ["".join(parts)] * 7 + [None, "<p>Too many requests</p>", non_iso_date_html]
        ),
    }


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    games = [_random_game(rng) for _ in range(450)]
    skewed_games = games + rng.choices(games, k=100) + games[:1] * 250
    pitcher_keys = sorted(
        {*STARTERS.values(), "Unknown_Pitcher"} - set(_KEYS_WITHOUT_LOG[:2])
    )
    paths = [f"starters/2025/{key}.csv" for key in pitcher_keys] + [
        "starters/2025/A.csv.bak",
        "starters/25/A.csv",
    ]
    invalid_logs = {
        "Null": None,
        "Empty": "",
        "Blank": "\ufeff\r\n\n",
        "Header": "Date,IP",
        "Undated": "Day\n2025-07-24",
    }
    error_page = {
        "url": make_page_url("only-errors-2"),
        "fetched_at": datetime(2025, 10, 1),
        "html": "",
    }
    return {
        "game_schedule": _number_and_shuffle(
            rng, [game | _random_result(rng) for game in skewed_games]
        ),
        "betting_odds": _number_and_shuffle(
            rng,
            [
                game | _random_quote(rng)
                for game in skewed_games[:560]
                if rng.random() < 0.93
            ],
        ),
        "game_logs": _number_and_shuffle(
            rng, [_random_outing(rng) for _ in range(1200)]
        ),
        "workbooks": _number_and_shuffle(
            rng, [_random_workbook(rng, games) for _ in range(24)], "workbook_id"
        ),
        "log_files": [_random_log_file(rng, path) for path in paths]
        + [
            {"path": f"starters/2024/{key}.csv", "content": content}
            for key, content in invalid_logs.items()
        ],
        "player_pages": _number_and_shuffle(
            rng, [error_page, *(_random_page(rng) for _ in range(70))], "page_id"
        ),
        "players": _number_and_shuffle(
            rng,
            [
                dict(zip(("player_id", "name_first", "name_last"), row))
                for row in PLAYER_REGISTER
            ],
        ),
        "slug_overrides": [
            {"name": name, "slug": slug} for name, slug in OVERRIDES.items()
        ],
        "playoff_teams": [
            {"league_id": league_id, "season": 2025, "team": team}
            for league_id in (1, 2, 9)
            for team in ("Herons", "Herons", "ANVILS", "Otters", None)
        ],
    }
