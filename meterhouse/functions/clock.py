"""Date part and duration expressions for timezone-naive timestamps.

Trip timestamps have no time zone. ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert
them through the session time zone, shifting them around DST transitions. These helpers avoid that.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, month, trunc, weekday, year


def _to_column(timestamp: Column | str) -> Column:
    return col(timestamp) if isinstance(timestamp, str) else timestamp


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of the timestamp."""
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(timestamp), "month")


def year_of(timestamp: Column | str) -> Column:
    """Return the year as a long."""
    return year(day_of(timestamp)).cast("long")


def hour_of(timestamp: Column | str) -> Column:
    """Return the hour of the day (0-23) as a long."""
    return hour(timestamp).cast("long")


def weekday_of(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday), as a long."""
    return (weekday(day_of(timestamp)) + 1).cast("long")


def month_number(timestamp: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year_of(timestamp) * 12 + month(day_of(timestamp))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + hour(timestamp) * lit(
        timedelta(hours=1)
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("long")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")
