"""Parse rows of text cells into typed outings, resolving columns by header. Shared by log files and log pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moundcast.functions.clock import leading_date
from moundcast.functions.numbers import unsigned_count, unsigned_decimal

LOG_KEY = ("pitcher_key", "season")

# Maps each log column needed for features to its source header.
HEADERS = {
    "game_date": "Date",
    "ip": "IP",
    "er": "ER",
    "so": "SO",
    "bb": "BB",
    "hr": "HR",
    "h": "H",
    "gs": "GS",
}
OUTING_COLUMNS = tuple(HEADERS)
OUTING_SCHEMA = "game_date date, ip double, er bigint, so bigint, bb bigint, hr bigint, h bigint, gs bigint"

_COLUMN_PARSERS = {"game_date": leading_date, "ip": unsigned_decimal}


def find_header_positions(headers: Column) -> Column:
    """Return a struct with the zero-based index of each outing column's first matching header, or -1 if missing."""
    positions = [
        (F.array_position(headers, header) - 1).cast("int").alias(name)
        for name, header in HEADERS.items()
    ]
    return F.struct(*positions)


def parse_outing_column(cells: Column, positions: Column, name: str) -> Column:
    """Parse one outing column, returning null if its cell is missing or malformed."""
    return _COLUMN_PARSERS.get(name, unsigned_count)(F.get(cells, positions[name]))


def parse_outing_columns(cells: Column, positions: Column) -> list[Column]:
    """Parse every column in ``OUTING_COLUMNS``."""
    return [
        parse_outing_column(cells, positions, name).alias(name)
        for name in OUTING_COLUMNS
    ]
