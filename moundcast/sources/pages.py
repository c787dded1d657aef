"""Parse game logs from a table of stored player pages.

Python is only used to parse each page into cells. The log table is then selected with array functions on that
page's row, so no shuffle is needed.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.operators.tasks import flat_map_rows
from moundcast.sources.html_tables import (
    Row,
    get_column_ends,
    read_tables,
    get_cell_texts,
)
from moundcast.sources.outings import (
    find_header_positions,
    parse_outing_column,
    parse_outing_columns,
)

LOG_WIDTH = 17
CURRENT_SEASON = 2025

# Sort key that orders fetches from oldest to newest.
FETCH_ORDER = ("fetched_at", "page_id")

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_CELLS_TYPE = "array<struct<text: string, span: bigint>>"
_TABLE_ROWS_SCHEMA = f"page_id bigint, table_idx int, row_idx int, headers {_CELLS_TYPE}, cells {_CELLS_TYPE}"
_PAGE_TABLES_SCHEMA = """
    page_id bigint, url string, fetched_at timestamp_ntz,
    tables array<struct<table_idx: int, headers: array<string>, rows: array<array<string>>>>"""

# Rows that would exceed this size in memory after colspan expansion are flagged instead of expanded.
MAX_ROW_BYTES = 256 << 20
_BYTES_PER_CELL = 16
_MAX_BIGINT = (1 << 63) - 1


def _iter_rows_with_spans(page_id: int, html: str | None) -> Iterator[tuple]:
    def clamp_spans(row: Row | None) -> Row | None:
        return row and [(text, min(span, _MAX_BIGINT)) for text, span in row]

    for table_idx, (headers, rows) in enumerate(read_tables(html or "")):
        headers = clamp_spans(headers)
        yield from (
            (page_id, table_idx, row_idx, headers, clamp_spans(row))
            for row_idx, row in enumerate(rows)
        )


def table_rows(pages: DataFrame) -> DataFrame:
    """Return every HTML table row in ``pages`` with its table's headers, repeating each cell by its colspan.

    Nothing is truncated. Cells or headers that would exceed ``MAX_ROW_BYTES`` are null, and the row is flagged ``too_large``.
    """

    def within_size_limit(name: str) -> Column:
        sizes = F.transform(
            name,
            lambda cell: cell["span"]
            * (F.octet_length(cell["text"]) + float(_BYTES_PER_CELL)),
        )
        return F.isnull(name) | (
            F.aggregate(sizes, F.lit(0.0), lambda total, size: total + size)
            <= MAX_ROW_BYTES
        )

    def expand_spans(name: str) -> Column:
        repeated = F.transform(
            name, lambda cell: F.array_repeat(cell["text"], cell["span"].cast("int"))
        )
        return F.when(within_size_limit(name), F.flatten(repeated))

    rows = flat_map_rows(
        pages.select("page_id", "html"), _iter_rows_with_spans, _TABLE_ROWS_SCHEMA
    )
    too_large = ~(within_size_limit("headers") & within_size_limit("cells"))
    return rows.withColumns(
        {
            "headers": expand_spans("headers"),
            "cells": expand_spans("cells"),
            "too_large": too_large,
        }
    )


def _iter_tables_of_width(html: str, width: int) -> Iterator[tuple]:
    """Yield the tables that have exactly ``width`` named columns, keeping only those columns."""
    for table_idx, (headers, rows) in enumerate(read_tables(html)):
        headers_with_ends = zip(headers or [], get_column_ends(headers or []))
        named_ranges = [
            (end - span, end)
            for (text, span), end in headers_with_ends
            if text and "Unnamed" not in text
        ]
        if sum(end - start for start, end in named_ranges) == width:
            columns = [
                column for start, end in named_ranges for column in range(start, end)
            ]
            yield table_idx, get_cell_texts(headers, columns), [
                get_cell_texts(row, columns) for row in rows
            ]


def parse_page_logs(
    pages: DataFrame, season: int = CURRENT_SEASON, width: int = LOG_WIDTH
) -> DataFrame:
    """Return one row per page with its ``status`` and, if it has a game log, the log's ``headers`` and dated ``outings``.

    The log is the first table with ``width`` named columns whose first column contains a date or ``season``.
    """

    def parse_page(
        page_id: int, url: str, fetched_at: object, html: str | None
    ) -> Iterator[tuple]:
        yield page_id, url, fetched_at, (
            None if html is None else list(_iter_tables_of_width(html, width))
        )

    def is_log_table(table: Column) -> Column:
        return F.exists(
            table["rows"], lambda row: row[0].rlike(f"{_DATE_PATTERN}|{season}")
        )

    def with_row_index(row: Column, index: Column) -> Column:
        return F.struct(index.alias("row_idx"), row.alias("cells"))

    def has_valid_date(row: Column) -> Column:
        return parse_outing_column(
            row["cells"], F.col("positions"), "game_date"
        ).isNotNull()

    first_log = F.slice(F.filter("tables", is_log_table), 1, 1)
    status = (
        F.when(F.col("failed"), "fetch_failed")
        .when(F.col("table_idx").isNull(), "no_log_table")
        .when(F.col("positions.game_date") < 0, "no_date_column")
        .when(F.col("dated_rows") == 0, "no_dated_rows")
        .otherwise("ok")
    )
    return (
        flat_map_rows(
            pages.select("page_id", "url", "fetched_at", "html"),
            parse_page,
            _PAGE_TABLES_SCHEMA,
            256,
        )
        .select(
            "page_id",
            "url",
            "fetched_at",
            F.isnull("tables").alias("failed"),
            F.inline_outer(first_log),
        )
        .withColumn("positions", find_header_positions(F.col("headers")))
        .withColumn(
            "outings", F.filter(F.transform("rows", with_row_index), has_valid_date)
        )
        .withColumn(
            "dated_rows", F.coalesce(F.array_size("outings"), F.lit(0)).cast("long")
        )
        .withColumn(
            "other_rows",
            F.coalesce(F.array_size("rows"), F.lit(0)) - F.col("dated_rows"),
        )
        .withColumn("status", status)
        .drop("failed", "rows")
    )


def build_page_report(logs: DataFrame) -> DataFrame:
    """Report the status, selected table and row counts for each page from ``parse_page_logs``."""
    return logs.select("page_id", "status", "table_idx", "dated_rows", "other_rows")


def get_usable_pages(logs: DataFrame) -> DataFrame:
    """Return the pages from ``parse_page_logs`` that have outings."""
    return logs.filter(F.col("status") == "ok")


def get_rejected_pages(logs: DataFrame) -> DataFrame:
    """Return the pages from ``parse_page_logs`` that have no usable log, each with its rejection ``reason``."""
    return logs.filter(F.col("status") != "ok").select(
        "page_id", "url", "fetched_at", F.col("status").alias("reason")
    )


def extract_page_outings(logs: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``parse_page_logs`` output into typed outings, preceded by ``keep_cols``, which may include ``row_idx``."""
    # With a plain ``inline``, Spark would infer a filter that evaluates the outings expression a second time.
    rows = logs.select("*", F.inline_outer("outings")).filter(
        F.col("row_idx").isNotNull()
    )
    return rows.select(
        *keep_cols, *parse_outing_columns(F.col("cells"), F.col("positions"))
    )
