"""Find missing game logs and select the stored page to load each one from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundcast.operators.joins import semi_join, null_safe_join
from moundcast.operators.selection import last_per_key
from moundcast.operators.tasks import repartition_small_scan
from moundcast.sources.outings import LOG_KEY
from moundcast.sources.pages import (
    CURRENT_SEASON,
    FETCH_ORDER,
    parse_page_logs,
    get_usable_pages,
)
from moundcast.storage.scratch import materialize


def filter_missing_logs(log_requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the rows of ``log_requests`` with no matching pitcher and season in ``logs``."""
    return null_safe_join(
        log_requests, logs.select(*LOG_KEY).distinct(), LOG_KEY, "left_anti"
    )


def join_on_url(log_requests: DataFrame, url_attributes: DataFrame) -> DataFrame:
    """Join ``url_attributes`` on ``url``. Null URLs are common, so those rows are keyed by name to avoid skew."""
    keyed = log_requests.withColumn(
        "_address", F.coalesce("url", F.concat(F.lit("unresolved:"), "name"))
    )
    return null_safe_join(
        keyed, url_attributes.withColumnRenamed("url", "_address"), ["_address"]
    ).drop("_address")


def with_fetch_history(log_requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the fetch count, including failures, and the last fetch time for each ``url``."""
    history = pages.groupBy("url").agg(
        F.count("*").alias("fetches"), F.max("fetched_at").alias("last_fetched_at")
    )
    return join_on_url(log_requests, history).fillna({"fetches": 0})


def read_requested_pages(
    log_requests: DataFrame, pages: DataFrame, season: int = CURRENT_SEASON
) -> DataFrame:
    """Parse and materialize page logs only for the URLs in ``log_requests``, which should already be materialized."""
    return materialize(
        parse_page_logs(
            semi_join(repartition_small_scan(pages), log_requests, ["url"]), season
        )
    )


def get_latest_valid_logs(logs: DataFrame) -> DataFrame:
    """Return the latest usable ``parse_page_logs`` row per URL, ignoring any later failed fetches."""
    return last_per_key(get_usable_pages(logs), ["url"], FETCH_ORDER)


def select_pitcher_logs(log_requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the latest usable ``parse_page_logs`` row per pitcher and season, across the URLs of all name variants."""
    candidates = (
        log_requests.select(*LOG_KEY, "url")
        .distinct()
        .join(get_latest_valid_logs(logs), "url")
    )
    return last_per_key(candidates, LOG_KEY, FETCH_ORDER)
