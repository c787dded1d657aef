"""Pitcher season totals and recent form, before and after every outing.

One ordered pass adds running totals and the previous three outings to each row. Everything else is
row-level arithmetic, so computing all statistics takes a single shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.functions.pitching import innings_to_outs, recent_rates, season_rates
from moundcast.operators.ordered import OrderedGroups
from moundcast.sources.outings import LOG_KEY

OUTING_ORDER = ("game_date", "src_row")
COUNTING_STATS = ("outs", "er", "so", "bb", "hr", "h", "gs")
RECENT_OUTINGS = 3
MIN_STREAK_LENGTH = 3

_OUTING_KEY = ("src_row", *LOG_KEY, "game_date")


def model_rates(
    season_totals: Mapping[str, Column],
    recent_totals: Mapping[str, Column],
    unknown: Column | float = 0.0,
) -> dict[str, Column]:
    """Compute the 13 statistics from season and last-three-outing totals, replacing nulls with ``unknown``."""
    rates = season_rates(season_totals) | recent_rates(recent_totals)
    return {name: F.coalesce(rate, F.lit(unknown)) for name, rate in rates.items()}


class Form:
    """A pitcher's point-in-time stats, built from ``season_totals`` and the last three ``outings``, newest first."""

    def __init__(
        self, season_totals: Mapping[str, Column], outings: Sequence[Column]
    ) -> None:
        latest, *earlier = outings
        # A season total is null right after an outing where that stat is missing, and resumes with the next outing.
        self.season = {
            name: F.when(latest[name].isNotNull(), season_totals[name])
            for name in COUNTING_STATS
        }
        self.recent = {
            name: sum((outing[name] for outing in earlier), latest[name])
            for name in COUNTING_STATS
        }

    @classmethod
    def after_outing(cls) -> "Form":
        """Return the form for a ``build_outing_history`` row, including that row's outing."""
        outings = [
            F.struct(*COUNTING_STATS),
            *(F.col(f"previous_{lag}") for lag in range(1, RECENT_OUTINGS)),
        ]
        return cls({name: F.col(f"cum_{name}") for name in COUNTING_STATS}, outings)

    @classmethod
    def before_outing(cls) -> "Form":
        """Return the form for a ``build_outing_history`` row, excluding that row's outing."""
        season_totals = {
            name: F.col(f"cum_{name}") - F.coalesce(name, F.lit(0))
            for name in COUNTING_STATS
        }
        return cls(
            season_totals,
            [F.col(f"previous_{lag}") for lag in range(1, RECENT_OUTINGS + 1)],
        )

    def features(self, suffix: str = "") -> list[Column]:
        """Return the 13 statistics as model feature columns, with nulls replaced by 0."""
        return [
            rate.alias(name + suffix)
            for name, rate in model_rates(self.season, self.recent).items()
        ]

    def trend(self) -> Column:
        """Return ``hot`` if the recent ERA is below the season ERA, ``slump`` if above, and null otherwise."""
        season_outs = self.season["outs"]
        recent_outs = self.recent["outs"]
        # Cross-multiply so that rounding errors cannot make equal ratios compare unequal.
        cross_diff = self.recent["er"] * season_outs - self.season["er"] * recent_outs
        direction = F.signum(cross_diff) * F.signum(season_outs) * F.signum(recent_outs)
        return F.when(direction < 0, "hot").when(direction > 0, "slump")


def with_outs(logs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert innings to outs and select the outing key, ``COUNTING_STATS`` and the ``keep`` columns."""
    return logs.withColumn("outs", innings_to_outs(F.col("ip"))).select(
        *_OUTING_KEY, *COUNTING_STATS, *keep
    )


def group_by_pitcher_season(logs: DataFrame) -> OrderedGroups:
    """Group a materialized log table by pitcher-season in outing order, splitting oversized groups across tasks."""
    return OrderedGroups.balanced(logs, LOG_KEY, OUTING_ORDER)


def build_outing_history(
    logs: DataFrame,
    season_groups: OrderedGroups | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each outing with its ``position`` in the season, ``cum_`` running totals and preceding outings.

    If ``logs`` is derived from a materialized table, pass that table's ``group_by_pitcher_season`` result as
    ``season_groups`` to avoid an extra scan.
    """
    totals = {f"cum_{name}": F.col(name) for name in COUNTING_STATS}
    lag_struct = F.struct("game_date", *COUNTING_STATS)
    return (season_groups or group_by_pitcher_season(logs)).accumulate(
        with_outs(logs, keep), totals, lag_struct, RECENT_OUTINGS
    )


def _alias_with_prefix(columns: Mapping[str, Column], prefix: str = "") -> list[Column]:
    return [column.alias(prefix + name) for name, column in columns.items()]


def compute_season_to_date_stats(logs: DataFrame) -> DataFrame:
    """Compute season totals and the seven season rates after each outing."""
    totals = Form.after_outing().season
    appearance = (F.col("position") - 1).alias("appearance")
    return build_outing_history(logs).select(
        *_OUTING_KEY,
        appearance,
        *_alias_with_prefix(totals, "cum_"),
        *_alias_with_prefix(season_rates(totals)),
    )


def compute_recent_stats(logs: DataFrame) -> DataFrame:
    """Compute the six recent-form statistics after each outing; null until three outings are available."""
    return build_outing_history(logs).select(
        *_OUTING_KEY, *_alias_with_prefix(recent_rates(Form.after_outing().recent))
    )


def compute_pregame_stats(logs: DataFrame) -> DataFrame:
    """Compute the 13 pregame statistics for each outing, with no leakage from the outing itself."""
    return build_outing_history(logs).select(
        *_OUTING_KEY, *Form.before_outing().features("_before")
    )


def find_form_streaks(
    logs: DataFrame, min_length: int = MIN_STREAK_LENGTH
) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive outings with the same postgame trend (hot or slump)."""
    season_groups = group_by_pitcher_season(logs)
    outings = build_outing_history(logs, season_groups).withColumn(
        "form", Form.after_outing().trend()
    )
    trend_changed = ~F.col("form").eqNullSafe(Form.before_outing().trend())
    flagged_outings = outings.withColumn("changed", trend_changed.cast("long"))
    return (
        season_groups.accumulate(flagged_outings, {"run": F.col("changed")})
        .filter(F.col("form").isNotNull())
        .groupBy(*LOG_KEY, "run", "form")
        .agg(
            F.max(F.when(F.col("changed") == 1, F.col("src_row"))).alias("first_row"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            F.count("*").alias("outings"),
        )
        .filter(F.col("outings") >= min_length)
        .select("first_row", *LOG_KEY, "form", "first_date", "last_date", "outings")
    )
