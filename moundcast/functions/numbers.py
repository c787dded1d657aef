"""Numeric helpers and strict parsers. Invalid input parses to null, never NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def unsigned_decimal(text: Column) -> Column:
    """Parse digits with an optional fractional part as a double."""
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def unsigned_count(text: Column) -> Column:
    """Parse an unsigned integer, such as ``2`` or ``2.0``, as a bigint."""
    return F.when(
        text.rlike(r"^[0-9]+(\.0+)?\z"),
        F.substring_index(text, ".", 1).try_cast("long"),
    )


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half away from zero in double arithmetic, avoiding the per-row BigDecimal that ``round`` allocates."""
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    return F.when(
        scaled < 2.0**52, F.signum(value) * F.floor(scaled + 0.5) / scale
    ).otherwise(value)


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash ``seed`` and the column values to a deterministic pseudorandom number in [0, 1)."""
    values = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    # xxhash64 skips nulls, so (null, x) and (x, null) would collide without the null flags.
    hashed = F.xxhash64(F.lit(seed), *values, *[value.isNull() for value in values])
    return F.shiftrightunsigned(hashed, 11) / 2.0**53
