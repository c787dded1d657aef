"""Streaming jobs that maintain game logs and pitcher form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundcast.features.pitchers import (
    COUNTING_STATS,
    OUTING_ORDER,
    RECENT_OUTINGS,
    Form,
    with_outs,
)
from moundcast.identity.fetches import get_latest_valid_logs
from moundcast.operators.joins import null_safe_join
from moundcast.operators.selection import last_per_key
from moundcast.operators.tasks import repartition_small_scan
from moundcast.sources.outings import LOG_KEY, OUTING_SCHEMA
from moundcast.sources.pages import (
    CURRENT_SEASON,
    FETCH_ORDER,
    parse_page_logs,
    extract_page_outings,
    get_rejected_pages,
)
from moundcast.storage.keyed_table import KeyedTable
from moundcast.storage.scratch import materialize
from moundcast.streaming.feed_job import UpsertJob

_COUNT_FIELDS = ", ".join(f"{name} bigint" for name in COUNTING_STATS)


class PageHarvestJob(UpsertJob):
    """Upserts the outings from the latest valid page for each URL in a ``player_pages`` stream."""

    schema = f"url string, row_idx int, page_id bigint, fetched_at timestamp_ntz, {OUTING_SCHEMA}"
    key = ("url",)
    # URLs include the season; the last year in the URL is accurate enough for partitioning.
    period = r"regexp_extract(url, r'.*\b((?:19|20)[0-9]{2})\b')"

    def __init__(
        self, spark: SparkSession, folder: str, season: int = CURRENT_SEASON
    ) -> None:
        super().__init__(spark, folder)
        self.season = season
        reject_schema = (
            "page_id bigint, url string, fetched_at timestamp_ntz, reason string"
        )
        month_expr = "trunc(fetched_at, 'month')"
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            reject_schema,
            ["page_id", "fetched_at"],
            month_expr,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pages_df = materialize(
            parse_page_logs(repartition_small_scan(batch_df), self.season)
        )
        self.quarantine.upsert(get_rejected_pages(pages_df), batch_id)
        stored_df = (
            self.table.rows_for(pages_df, batch_id)
            .select("url", F.struct(*FETCH_ORDER).alias("stored"))
            .distinct()
        )
        is_newer = F.col("stored").isNull() | (F.struct(*FETCH_ORDER) > F.col("stored"))
        updates_df = null_safe_join(
            get_latest_valid_logs(pages_df), stored_df, ["url"]
        ).filter(is_newer)
        self.table.upsert(
            extract_page_outings(updates_df, "url", "row_idx", *FETCH_ORDER), batch_id
        )


class PitcherFormJob(UpsertJob):
    """Maintains the 13 pre-game statistics for each pitcher's next outing from a ``game_logs`` stream.

    Only season totals and the last three outings are stored. Merging either is order-independent, so
    late-arriving outings are still ordered by date, and state size is bounded regardless of log length.
    """

    schema = f"""
        pitcher_key string, season int, outings bigint, {_COUNT_FIELDS},
        latest array<struct<game_date date, src_row bigint, {_COUNT_FIELDS}>>"""
    key = LOG_KEY

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        outings_df = with_outs(batch_df)
        sum_exprs = [F.sum(name).alias(name) for name in ("outings", *COUNTING_STATS)]
        totals_df = (
            outings_df.withColumn("outings", F.lit(1)).groupBy(*LOG_KEY).agg(*sum_exprs)
        )
        outing_array = F.array(F.struct(*OUTING_ORDER, *COUNTING_STATS)).alias("latest")
        recent_df = last_per_key(
            outings_df, LOG_KEY, OUTING_ORDER, RECENT_OUTINGS
        ).select(*LOG_KEY, outing_array)
        incoming_df = totals_df.unionByName(recent_df, allowMissingColumns=True)
        by_pitcher_season = incoming_df.unionByName(
            self.table.rows_for(batch_df, batch_id)
        ).groupBy(*LOG_KEY)
        latest_outings = F.slice(
            F.sort_array(F.flatten(F.collect_list("latest")), asc=False),
            1,
            RECENT_OUTINGS,
        )
        self.table.upsert(
            by_pitcher_season.agg(*sum_exprs, latest_outings.alias("latest")), batch_id
        )

    def read(self) -> DataFrame:
        outings = [F.get("latest", offset) for offset in range(RECENT_OUTINGS)]
        form = Form({name: F.col(name) for name in COUNTING_STATS}, outings)
        last_date = outings[0]["game_date"].alias("last_date")
        return self.table.read().select(
            *LOG_KEY, "outings", last_date, *form.features()
        )
