"""Timezone-naive date and timestamp arithmetic.

Spark's `date_trunc`, `date_format` and `unix_timestamp` interpret a `TIMESTAMP_NTZ` in the session
time zone, which shifts values in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_add


def day_literal(day: date) -> Column:
    """Convert a Python date to a Spark date literal."""
    return expr(f"DATE'{day}'")


def midnight(day: date) -> Column:
    """Return the start of `day` as a `TIMESTAMP_NTZ`."""
    return expr(f"CAST(DATE'{day}' AS TIMESTAMP_NTZ)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds without rounding."""
    origin = midnight(date.min)
    return timestamp_add("SECOND", seconds_between(origin, timestamp), origin)


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return truncate_to_seconds(timestamp).cast("string")


def month_start(column: str) -> Column:
    """Return the first day of the month for a date or timestamp column."""
    return expr(f"trunc(CAST({column} AS DATE), 'month')")
