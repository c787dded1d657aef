"""Parse outings from many small CSV logs, one per pitcher and season.

Spark's CSV reader binds columns by position, so it cannot read files whose column order varies. Instead, each file
is a single text row that is parsed against its own header, in the JVM and without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.sources.csv_tables import split_fields, split_records
from moundcast.sources.outings import (
    HEADERS,
    find_header_positions,
    parse_outing_column,
    parse_outing_columns,
)

_LOG_PATH_PATTERN = r"^starters/([0-9]{4})/([\w-]+)\.csv\z"


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so that Spark does not inline it into every filter that uses it."""
    return F.explode(F.array(expr))


def _split_into_records(files: DataFrame) -> DataFrame:
    """Split each file into ``records``, header first, and find its column ``positions``. Invalid paths yield nulls."""
    text = F.when(F.col("path").rlike(_LOG_PATH_PATTERN), F.col("content"))
    return (
        files.select("path", _evaluate_once(split_records(text)).alias("records"))
        .withColumn("headers", _evaluate_once(split_fields(F.get("records", 0))))
        .withColumn(
            "positions", _evaluate_once(find_header_positions(F.col("headers")))
        )
    )


def parse_file_outings(files: DataFrame) -> DataFrame:
    """Return one typed outing per record with a valid date. The pitcher and season come from the file path only."""
    records = _split_into_records(files).select(
        F.regexp_extract("path", _LOG_PATH_PATTERN, 2).alias("pitcher_key"),
        F.regexp_extract("path", _LOG_PATH_PATTERN, 1).try_cast("int").alias("season"),
        "positions",
        F.posexplode_outer("records").alias("record_no", "record"),
    )
    data_rows = records.filter(F.col("record_no") > 0).withColumn(
        "cells", _evaluate_once(split_fields(F.col("record")))
    )
    outings = data_rows.select(
        "pitcher_key",
        "season",
        "record_no",
        *parse_outing_columns(F.col("cells"), F.col("positions"))
    )
    return outings.filter(F.col("game_date").isNotNull())


def build_file_report(files: DataFrame) -> DataFrame:
    """Report each file's parse status, total and dated record counts, and missing columns."""

    def has_valid_date(record: Column, index: Column) -> Column:
        return (index > 0) & parse_outing_column(
            split_fields(record), F.col("positions"), "game_date"
        ).isNotNull()

    status = (
        F.when(~F.col("path").rlike(_LOG_PATH_PATTERN), "bad_path")
        .when(F.col("headers").isNull(), "empty")
        .when(F.col("positions.game_date") < 0, "no_date_column")
        .when(F.col("dated_records") == 0, "no_dated_rows")
        .otherwise("ok")
    )
    dated_records = F.coalesce(
        F.array_size(F.filter("records", has_valid_date)), F.lit(0)
    ).cast("long")
    return (
        _split_into_records(files)
        .withColumn("dated_records", dated_records)
        .select(
            "path",
            status.alias("status"),
            F.greatest(F.array_size("records") - 1, F.lit(0))
            .cast("long")
            .alias("records"),
            "dated_records",
            F.array_join(
                F.array_except(F.lit(list(HEADERS.values())), "headers"), ","
            ).alias("missing_columns"),
        )
    )


def get_rejected_files(report: DataFrame) -> DataFrame:
    """Return the files from ``build_file_report`` that yield no outings, each with its rejection ``reason``."""
    return report.filter(F.col("status") != "ok").select(
        "path", F.col("status").alias("reason"), "missing_columns"
    )
