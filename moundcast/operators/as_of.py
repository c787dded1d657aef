"""Point-in-time aggregations and as-of joins that use only data from before a given day.

Events are pre-aggregated to one row per key and day before any window function runs, so window partition
size is bounded by the number of days, regardless of how many events a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _prior_days_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_prior_days(
    events: DataFrame, keys: Sequence[str], date_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over all prior days for each key and day in ``events``.

    To get totals for a day without events, add a row for that day with null measures.
    """
    daily = events.groupBy(*keys, date_col).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    window = _prior_days_window(keys, date_col)
    return daily.select(
        *keys, date_col, *[F.sum(name).over(window).alias(name) for name in measures]
    )


def join_latest_before(
    daily: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """As-of join each distinct row of ``queries`` to its key's latest ``value_col`` from a prior day in ``daily``.

    ``daily`` must have at most one row per key and day.
    """
    tagged_queries = queries.distinct().withColumn("_asked", F.lit(True))
    history = daily.select(*keys, date_col, value_col, F.lit(False).alias("_asked"))
    window = Window.partitionBy(*keys).orderBy(date_col, F.desc("_asked"))
    latest = F.last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = history.unionByName(tagged_queries, allowMissingColumns=True)
    return merged.withColumn(value_col, latest).filter("_asked").drop("_asked")
