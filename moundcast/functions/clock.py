"""Date and wall-clock time expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINUTES_PATTERN = ":[0-5][0-9](:[0-5][0-9])?"
_TIME_PATTERN = rf"^((0?[1-9]|1[0-2]){_MINUTES_PATTERN} ?[AaPp][Mm]|([01]?[0-9]|2[0-3]){_MINUTES_PATTERN})\z"
_ISO_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Spreadsheet serial dates count days from this epoch; the range covers the years 1 to 9999.
_SERIAL_EPOCH = "1899-12-30"
_SERIAL_RANGE = (-693_593, 2_958_465)


def start_timestamp(day: Column, time_text: Column) -> Column:
    """Combine ``day`` with a time such as ``19:05``, ``19:05:00`` or ``7:05 PM``; null for any other format."""
    text = F.trim(time_text)
    hour = F.substring_index(text, ":", 1).try_cast("int")
    after_hour = F.substr(text, F.instr(text, ":") + 1)
    minute = F.substring(after_hour, 1, 2).try_cast("int")
    second = F.when(
        F.substring(after_hour, 3, 1) == ":",
        F.substring(after_hour, 4, 2).try_cast("int"),
    ).otherwise(0)
    am_pm = F.substring(text, -2, 1)
    hour = (
        F.when(am_pm.isin("P", "p"), hour % 12 + 12)
        .when(am_pm.isin("A", "a"), hour % 12)
        .otherwise(hour)
    )
    time_of_day = (hour * 3600 + minute * 60 + second).cast("interval second")
    return F.when(text.rlike(_TIME_PATTERN), day.cast("timestamp_ntz") + time_of_day)


def leading_date(text: Column) -> Column:
    """Parse the yyyy-mm-dd prefix of ``text`` as a date; null if it is missing or invalid."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def serial_date(days: Column) -> Column:
    """Convert a spreadsheet serial number to a date, dropping the time of day."""
    whole_days = days.try_cast("int")
    return F.when(
        whole_days.between(*_SERIAL_RANGE),
        F.date_add(F.lit(_SERIAL_EPOCH).cast("date"), whole_days),
    )


def day_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(timestamp_col).cast("date")


def week_of(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the Monday that starts its week."""
    return F.trunc(day_of(timestamp_col), "week")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(day_of(timestamp_col), "month")
