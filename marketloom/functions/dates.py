"""Date and time arithmetic on wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import trunc, when

from marketloom.functions.columns import ColumnOrName, as_column
from marketloom.schemas import TIMESTAMP

SECONDS_PER_DAY = 86_400

# Column name suffixes that identify date and timestamp columns.
TIME_SUFFIXES = ("_date", "_timestamp")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date with an optional time. Other input, including a bare year, returns null."""
    text = as_column(text)
    return when(text.rlike(r"^\s*(?!0000)\d{4}-\d\d?-\d\d?"), text.try_cast(TIMESTAMP))


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_calendar_date(timestamp), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end``, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY
