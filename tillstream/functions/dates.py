"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    month,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def order_day() -> Column:
    """Parse `order_date`, returning null unless it is a valid date in strict yyyy-MM-dd format."""
    date_str = col("order_date")
    return when(date_str.rlike(_ISO_DATE_PATTERN), date_str.try_cast("date"))


def order_month() -> Column:
    """Truncate `order_day` to the first day of its month."""
    return trunc(order_day(), "month")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_period_start(timestamp: Column | str, period: str) -> Column:
    """Return the first day of a timestamp's UTC "week", "month", "quarter" or "year"."""
    return trunc(utc_day(timestamp), period)


def month_index(day: Column | str) -> Column:
    """Return a sequential month number that increases by one each calendar month."""
    return year(day) * 12 + month(day)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `unix_micros`."""
    return duration // timedelta(microseconds=1)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(timedelta(hours=1))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval instead would be affected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))
