"""Pitching rate statistics. Each is a ratio of totals, and is null if a total is null or the denominator is zero."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Puts fielding-independent pitching on the scale of earned run average.
FIP_CONSTANT = 3.1

SEASON_STATS = ("era", "fip", "whip", "k9", "bb9", "hr9", "ip_per_start")
RECENT_STATS = (
    "era_last3",
    "whip_last3",
    "k9_last3",
    "bb9_last3",
    "hr9_last3",
    "ip_last3",
)
STATS = SEASON_STATS + RECENT_STATS


def innings_to_outs(innings: Column) -> Column:
    """Convert box-score innings to outs. The tenths digit counts outs, so 5.2 is 17. Null innings give 0."""
    full_innings = innings.try_cast("long").cast("double")
    return F.coalesce(
        (3 * full_innings + F.rint((innings - full_innings) * 10)).try_cast("long"),
        F.lit(0),
    )


def per_nine(total: Column, innings: Column) -> Column:
    """Convert a total to a rate per nine innings, the length of a game."""
    return F.try_divide(9 * total, innings)


def whip(hits: Column, walks: Column, innings: Column) -> Column:
    """Compute walks plus hits per inning pitched."""
    return F.try_divide(hits + walks, innings)


def fip(
    home_runs: Column, walks: Column, strikeouts: Column, innings: Column
) -> Column:
    """Compute fielding-independent pitching, which uses only outcomes fielders cannot affect. It can be negative."""
    return (
        F.try_divide(13 * home_runs + 3 * walks - 2 * strikeouts, innings)
        + FIP_CONSTANT
    )


def _common_rates(totals: Mapping[str, Column], innings: Column) -> dict[str, Column]:
    return {
        "era": per_nine(totals["er"], innings),
        "whip": whip(totals["h"], totals["bb"], innings),
        "k9": per_nine(totals["so"], innings),
        "bb9": per_nine(totals["bb"], innings),
        "hr9": per_nine(totals["hr"], innings),
    }


def season_rates(totals: Mapping[str, Column]) -> dict[str, Column]:
    """Compute ``SEASON_STATS`` from season totals of outs, er, so, bb, hr, h and gs."""
    innings = totals["outs"] / 3
    rates = _common_rates(totals, innings)
    rates["fip"] = fip(totals["hr"], totals["bb"], totals["so"], innings)
    rates["ip_per_start"] = F.try_divide(innings, totals["gs"])
    return {name: rates[name] for name in SEASON_STATS}


def recent_rates(totals: Mapping[str, Column]) -> dict[str, Column]:
    """Compute ``RECENT_STATS`` from totals over three outings. ``ip_last3`` is total innings, not a mean."""
    innings = totals["outs"] / 3
    return {
        f"{name}_last3": rate
        for name, rate in {**_common_rates(totals, innings), "ip": innings}.items()
    }
