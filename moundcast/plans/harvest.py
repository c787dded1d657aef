"""Backfill missing game logs from stored pages, as CSV files under ``starters/`` in the raw log file format.

Logs that are already in the log table or the output folder are never rewritten, so an interrupted run
can be completed by rerunning it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundcast.identity.fetches import (
    join_on_url,
    select_pitcher_logs,
    get_latest_valid_logs,
    read_requested_pages,
    filter_missing_logs,
)
from moundcast.identity.starters import (
    PAGE_URL_TEMPLATE,
    build_override_urls,
    build_starter_urls,
)
from moundcast.operators.joins import null_safe_join
from moundcast.operators.selection import first_per_key
from moundcast.sources.log_folders import not_saved, write_page_logs
from moundcast.sources.outings import LOG_KEY
from moundcast.sources.pages import CURRENT_SEASON, extract_page_outings
from moundcast.storage.scratch import materialize
from moundcast.storage.stages import publish


def _get_pending_starters(
    starters: DataFrame, game_logs: DataFrame, output: str
) -> DataFrame:
    return materialize(
        not_saved(filter_missing_logs(starters, game_logs), f"{output}/starters")
    )


def _with_failure_reason(starters: DataFrame, page_logs: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a starter has no valid log in ``page_logs``, or null if one exists."""
    url_status = page_logs.groupBy("url").agg(
        F.bool_or(F.col("status") == "ok").alias("usable")
    )
    is_usable = F.col("usable")
    reason = (
        F.when(F.col("url").isNull(), "unresolved")
        .when(is_usable.isNull(), "no_page")
        .when(~is_usable, "no_log")
    )
    return join_on_url(starters, url_status).withColumn("reason", reason).drop("usable")


def harvest_overrides(
    slug_overrides: DataFrame,
    player_pages: DataFrame,
    game_logs: DataFrame,
    output: str,
    season: int = CURRENT_SEASON,
    url_template: str = PAGE_URL_TEMPLATE,
) -> DataFrame:
    """Backfill one season's logs for the pitchers in ``slug_overrides``, and return the ``outcome`` for each name."""
    override_urls = build_override_urls(slug_overrides, season, url_template)
    pending_starters = _get_pending_starters(override_urls, game_logs, output)
    page_logs = read_requested_pages(pending_starters, player_pages, season)
    selected_logs = materialize(
        first_per_key(
            null_safe_join(
                pending_starters, get_latest_valid_logs(page_logs), ["url"], "inner"
            ),
            LOG_KEY,
            ["name"],
        )
    )
    write_page_logs(selected_logs, f"{output}/starters")

    outcome = F.when(F.col("page_id").isNotNull(), "saved").otherwise(
        F.coalesce("reason", F.lit("exists"))
    )
    rows_saved = F.coalesce("dated_rows", F.lit(0)).cast("long")
    return (
        override_urls.join(
            _with_failure_reason(pending_starters, page_logs).select("name", "reason"),
            "name",
            "left",
        )
        .join(selected_logs.select("name", "page_id", "dated_rows"), "name", "left")
        .select(
            "name",
            "pitcher_key",
            "url",
            outcome.alias("outcome"),
            "page_id",
            rows_saved.alias("rows_saved"),
        )
    )


def harvest_starters(
    game_schedule: DataFrame,
    players: DataFrame,
    slug_overrides: DataFrame,
    player_pages: DataFrame,
    game_logs: DataFrame,
    output: str,
    url_template: str = PAGE_URL_TEMPLATE,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Backfill a log for every scheduled starter who lacks one, and return the outings written in this run.

    Starters that still have no log are listed with a failure reason under ``starters_without_log/``.
    Starters from all seasons are processed; ``season`` is only used to identify a page's game log table.
    """
    pending_starters = _get_pending_starters(
        build_starter_urls(game_schedule, players, slug_overrides, url_template),
        game_logs,
        output,
    )
    page_logs = read_requested_pages(pending_starters, player_pages, season)
    selected_logs = materialize(select_pitcher_logs(pending_starters, page_logs))
    write_page_logs(selected_logs, f"{output}/starters")
    starters_without_log = _with_failure_reason(
        filter_missing_logs(pending_starters, selected_logs), page_logs
    )
    publish(
        starters_without_log.select("name", "season", "pitcher_key", "url", "reason"),
        output,
        "starters_without_log",
    )
    return extract_page_outings(selected_logs, *LOG_KEY, "page_id", "row_idx")
