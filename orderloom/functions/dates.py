"""Date parsing and calendar arithmetic, independent of the session time zone."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, to_column

# 52 weeks, so year-over-year comparisons fall on the same weekday.
YEAR_DAYS = 364
# The most common formats among dates that the load fails to parse.
OTHER_DATE_FORMATS = ("DD.MM.YYYY", "MM/DD/YYYY")

# Spark's cast alone would also accept "2023", "2023-5-1", padded strings, zone offsets and year zero.
_ISO_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?\z"
_FORMAT_TOKENS = ("YYYY", "MM", "DD")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def coerce_timestamp(col: ColumnOrName) -> Column:
    """Parse a valid ``YYYY-MM-DD`` with an optional ``HH:MM:SS``; anything else becomes null."""
    col = to_column(col).cast("string")
    return F.when(col.rlike(_ISO_DATETIME_PATTERN), col.try_cast("timestamp_ntz"))


def parse_date_with_format(col: ColumnOrName, date_format: str) -> Column:
    """Parse a date that exactly matches a format such as ``DD.MM.YYYY``; anything else becomes null."""
    if any(date_format.count(token) != 1 for token in _FORMAT_TOKENS):
        raise ValueError(
            f"date layout {date_format!r} must hold YYYY, MM and DD once each"
        )
    col = to_column(col)
    pattern = re.sub(
        "|".join(_FORMAT_TOKENS),
        lambda match: r"\d" * len(match[0]),
        re.escape(date_format),
    )
    parts = [
        col.substr(date_format.index(token) + 1, len(token)) for token in _FORMAT_TOKENS
    ]
    return F.when(
        col.rlike(rf"\A{pattern}\z"),
        to_calendar_date(coerce_timestamp(F.concat_ws("-", *parts))),
    )


def date_literal(iso_date: str) -> Column:
    """Convert a ``YYYY-MM-DD`` job parameter to a date literal, failing fast if it is malformed."""
    return F.lit(date.fromisoformat(iso_date).isoformat()).cast("date")


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return to_column(timestamp).cast("date")


def has_time_of_day(timestamp: ColumnOrName) -> Column:
    """Check whether a timestamp has a time component other than midnight."""
    return to_column(timestamp) != to_calendar_date(timestamp).cast("timestamp_ntz")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    return to_calendar_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first of the month; cheaper to group by than the month label."""
    return F.trunc(to_calendar_date(timestamp), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return to_calendar_date(timestamp).cast("string").substr(1, 7)


def month_number(timestamp: ColumnOrName) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    calendar_date = to_calendar_date(timestamp)
    return F.year(calendar_date) * 12 + F.month(calendar_date)


def interval_since_epoch(timestamp: ColumnOrName) -> Column:
    """Return the interval from the Unix epoch to a timestamp, with microsecond precision."""
    return to_column(timestamp) - F.expr(_EPOCH)


def duration(*, hours: int = 0, minutes: int = 0) -> Column:
    """Build a day-time interval for timestamp arithmetic and comparisons."""
    return F.make_dt_interval(hours=F.lit(hours), mins=F.lit(minutes))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count whole 24-hour periods from ``start`` to ``end``, truncating toward zero."""
    return F.extract(F.lit("DAY"), to_column(end) - to_column(start)).cast("long")


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(to_calendar_date(end), to_calendar_date(start)).cast("long")
