"""Wall-clock arithmetic on `timestamp_ntz` columns.

Stored timestamps have no time zone. Spark's `date_format`, `date_trunc` and `unix_*` functions convert them
through the session time zone, which shifts values that fall in a DST gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date) -> Column:
    """Return a `timestamp_ntz` literal for a date (at midnight) or a datetime."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def plus_minutes(time: Column, minutes: Column | int) -> Column:
    """Add minutes to a timestamp, returning null on overflow."""
    return F.try_add(time, F.make_dt_interval(mins=F.lit(minutes)))


def offtime() -> Column:
    """Return a performance's end time from its `ontime` and `duration` columns."""
    return plus_minutes(F.col("ontime"), F.col("duration"))


def floor_to_minutes(time: Column, minutes: int) -> Column:
    """Round a timestamp down to a multiple of `minutes` since midnight."""
    minute_of_day = F.hour(time) * 60 + F.minute(time)
    return plus_minutes(
        time.cast("date").cast("timestamp_ntz"), minute_of_day - minute_of_day % minutes
    )


def latest_first(time: Column) -> Column:
    """Return a numeric sort key that orders timestamps from latest to earliest."""
    return (timestamp_ntz_literal(date(1970, 1, 1)) - time).cast("decimal(19,6)")


def day_number(time: Column) -> Column:
    """Return the number of days since the Unix epoch, which streams use to key their history."""
    return F.unix_date(time.cast("date"))


def on_different_dates(first: Column, second: Column) -> Column:
    return first.cast("date") != second.cast("date")


def format_datetime(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def format_time(time: Column) -> Column:
    """Format a timestamp as `HH:mm:ss`, truncating fractional seconds."""
    return F.substring_index(format_datetime(time), " ", -1)
