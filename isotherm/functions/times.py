"""Date and timestamp expressions.

Timestamps are timezone-naive and read as stored. Nothing here depends on the session time zone, which
rules out ``date_trunc``, ``date_format`` and ``timestampdiff``: they cast to timezone-aware timestamps.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions.columns import ColumnLike, to_column
from isotherm.schema import HOUR

# The day period runs from 06:00 to 18:00, and the night period from 18:00 to 06:00 the next day.
PERIOD_START_HOURS = {"day": 6, "night": 18}
PERIOD_HOURS = 12

# Labels for six-hour buckets starting at midnight, and for seasons starting in December.
TIMES_OF_DAY = ("Night", "Morning", "Day", "Evening")
SEASONS = ("winter", "spring", "summer", "autumn")

EPOCH = date(1970, 1, 1)


def timestamp_literal(value: str | date) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def as_timestamp(time: ColumnLike) -> Column:
    """Cast a column to ``timestamp_ntz``. Dates are interpreted as midnight."""
    return to_column(time).cast("timestamp_ntz")


def as_date(time: ColumnLike) -> Column:
    """Cast a timestamp to a date."""
    return to_column(time).cast("date")


def duration_seconds(duration: timedelta) -> int:
    """Convert a duration to whole seconds."""
    return int(duration.total_seconds())


def epoch_seconds(time: ColumnLike) -> Column:
    """Convert a timestamp to seconds since the Unix epoch."""
    return (as_timestamp(time) - timestamp_literal(EPOCH)).cast("long")


def from_epoch_seconds(seconds: ColumnLike) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return add_seconds(timestamp_literal(EPOCH), to_column(seconds))


def add_seconds(time: ColumnLike, seconds: Column) -> Column:
    """Add ``seconds`` to a timestamp."""
    return as_timestamp(time) + seconds.cast("interval second")


def shift_time(time: ColumnLike, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed offset, which may be negative."""
    return add_seconds(time, F.lit(duration_seconds(offset)))


def bucket_start(
    time: ColumnLike, step: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Return the start of the bucket containing a timestamp. Buckets begin ``offset`` after midnight.

    Uses a tumbling window, which needs only integer arithmetic. Spark allows one such window per
    projection or grouping, and drops rows with a null timestamp.
    """
    duration = f"{duration_seconds(step)} seconds"
    return F.window(
        as_timestamp(time), duration, duration, f"{duration_seconds(offset)} seconds"
    )["start"]


def in_hour_range(time: ColumnLike, start: int, end: int) -> Column:
    """Check whether the hour is in an inclusive range, which wraps around midnight if ``start > end``."""
    hour = F.hour(time)
    return hour.between(start, end) if start <= end else (hour >= start) | (hour <= end)


def is_daytime(time: ColumnLike) -> Column:
    """Check whether a timestamp falls in the day period."""
    return in_hour_range(
        time, PERIOD_START_HOURS["day"], PERIOD_START_HOURS["night"] - 1
    )


def half_day_period(time: ColumnLike) -> Column:
    """Label a timestamp as 'day' or 'night'."""
    return F.when(is_daytime(time), "day").otherwise("night")


def half_day_start(time: ColumnLike) -> Column:
    """Return the start (06:00 or 18:00) of the period containing a timestamp."""
    return bucket_start(time, PERIOD_HOURS * HOUR, PERIOD_START_HOURS["day"] * HOUR)


def snapshot_cutoff(time: ColumnLike, lead_hours: int = 3) -> Column:
    """Return the forecast issue time for a timestamp's period: ``lead_hours`` before the period starts."""
    return shift_time(half_day_start(time), -lead_hours * HOUR)


def time_of_day(time: ColumnLike) -> Column:
    """Return the label of the six-hour bucket containing a timestamp."""
    return F.get(F.lit(list(TIMES_OF_DAY)), (F.hour(time) / 6).cast("int"))


def season(month: ColumnLike) -> Column:
    """Map a month number to its meteorological season."""
    return F.get(F.lit(list(SEASONS)), (to_column(month) % 12 / 3).cast("int"))


def date_ordinal(time: ColumnLike) -> Column:
    """Return the ordinal of a timestamp's date, where 0001-01-01 is 1."""
    return F.unix_date(as_date(time)) + EPOCH.toordinal()


def day_of_year(time: ColumnLike) -> Column:
    """Return the day of the year (1 to 366), without adjusting for leap years."""
    return F.dayofyear(as_date(time))


def calendar_parts(time: ColumnLike) -> dict[str, Column]:
    """Extract ``year``, ``month``, ``day`` and ``day_of_year`` from a timestamp."""
    date_col = as_date(time)
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "day_of_year": F.dayofyear(date_col),
    }


def cyclical_encoding(name: str, value: Column, period: float) -> dict[str, Column]:
    """Encode a periodic value as ``<name>_sin`` and ``<name>_cos``, so it is continuous where it wraps around."""
    angle = value * (2 * math.pi) / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def encode_hour_of_day(time: ColumnLike) -> dict[str, Column]:
    """Encode the hour of the day as ``hour_sin`` and ``hour_cos``."""
    return cyclical_encoding("hour", F.hour(time), 24)


def encode_day_of_year(
    time: ColumnLike, days_per_year: float = 365
) -> dict[str, Column]:
    """Encode the day of the year as ``doy_sin`` and ``doy_cos``."""
    return cyclical_encoding("doy", day_of_year(time), days_per_year)
