"""Calendar keys for timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import extract, hour, lit, substring_index, trunc, weekday

HOURS_PER_DAY = 24
SLOTS_PER_WEEK = 7 * HOURS_PER_DAY


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than a formatted string."""
    return trunc(timestamp, "month")


def format_month(date_col: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring_index(date_col.cast("string"), "-", 2)


def hour_of_week(timestamp: Column | str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return weekday(timestamp) * HOURS_PER_DAY + hour(timestamp)


def full_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps; 23:00 to 01:00 the next day is 0."""
    return extract(lit("DAY"), end - start)
