"""Timestamp parsing and arithmetic. Timestamps are timezone-naive UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

# Sentinel reported as the average gap for a guest with exactly one visit that day.
SINGLE_VISIT_GAP = -9994.0

_HOURS_MINUTES = r"(?:[01]\d|2[0-3]):[0-5]\d"
_OFFSET = rf"[+-]{_HOURS_MINUTES}"
_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_HOURS_MINUTES}:[0-5]\d(?:\.\d+)?(?:Z|{_OFFSET})?)?\z"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the same wall-clock time as ``timestamp``."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_written_date(text: Column) -> Column:
    """Parse the date in ``YYYY-MM-DD[ HH:MM:SS[.fraction][Z|(+|-)HH:MM]]``, ignoring any offset; null if invalid."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def parse_utc_moment(text: Column) -> Column:
    """Parse the ``parse_written_date`` format to a UTC timestamp. Time defaults to midnight and offset to UTC."""
    suffix = F.substring(text, -6, 6)
    local_time = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    utc_time = F.when(
        suffix.rlike(_OFFSET), local_time - suffix.try_cast("interval hour to minute")
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        utc_time.otherwise(text.try_cast("timestamp_ntz")),
    )


def whole_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since ``datetime.min``. This epoch ensures fractional seconds always round down."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return (timestamp - timestamp_literal(datetime.min)).cast("bigint")


def interval_to_hours(interval: Column) -> Column:
    """Convert the interval between two timestamps to hours, preserving fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double") / SECONDS_PER_HOUR


def month_start() -> Column:
    """Truncate ``visit_date`` to the first day of the month."""
    return F.trunc("visit_date", "month").alias("month_start")


def mean_gap_hours(first: Column, last: Column, count: Column) -> Column:
    """Return the mean hours between ``count`` consecutive timestamps, truncated to seconds; null if ``count < 2``.

    Gaps between sorted timestamps sum to the last minus the first, so the mean needs no sort or
    window, and a frequent guest's visits are partially aggregated before the shuffle.
    """
    return F.when(
        count > 1,
        (whole_seconds(last) - whole_seconds(first)) / SECONDS_PER_HOUR / (count - 1),
    )


def average_gap_hours() -> Column:
    """Return the mean hours between a group's visits, or ``SINGLE_VISIT_GAP`` if it has only one visit."""
    gap = mean_gap_hours(
        F.min("visit_time"), F.max("visit_time"), F.count("visit_time")
    )
    return F.when(F.count("*") == 1, SINGLE_VISIT_GAP).otherwise(gap)
