"""Calendar fields and differences of `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def calendar_parts(time: Column) -> dict[str, Column]:
    """Return the hour, day of month, minute, second and day of week (Monday is 0), keyed by column name."""
    return {
        "hour": F.hour(time),
        "day": F.dayofmonth(time),
        "minute": F.minute(time),
        "second": F.second(time),
        "dayofweek": F.weekday(time),
    }


def start_of_hour(time: Column) -> Column:
    """Truncate `time` to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return time.cast("date").cast("timestamp_ntz") + F.hour(time).cast("interval hour")


def since_epoch(time: Column) -> Column:
    """Return `time` as an interval since the Unix epoch. Intervals subtract much faster than timestamps."""
    return time - F.lit("1970-01-01").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed seconds between two timestamps or intervals, rounded down: -0.5 gives -1."""
    elapsed = end - start
    truncated_seconds = elapsed.cast("long")
    return truncated_seconds - (
        elapsed < truncated_seconds.cast("interval second")
    ).cast("long")


def seconds_within_day(seconds: Column) -> Column:
    """Return a duration in seconds modulo one day: 86405 gives 5, and -5 gives 86395."""
    return F.pmod(seconds, F.lit(SECONDS_PER_DAY))
