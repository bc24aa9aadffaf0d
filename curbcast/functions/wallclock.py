"""Arithmetic on wall-clock timestamps (``timestamp_ntz``) that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and datetime literals all convert through the session time zone and
shift timestamps that fall in a DST gap, so the library uses these expressions instead.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcast.timeline import Span

# Ordered to match Spark's 1-based dayofweek.
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def timestamp_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    """Return a date literal. Works for any year."""
    return F.lit(value.isoformat()).cast("date")


def in_span(col_name: str, span: Span) -> Column:
    """Check whether a timestamp column falls within the half-open span."""
    return (F.col(col_name) >= timestamp_lit(span.start)) & (
        F.col(col_name) < timestamp_lit(span.end)
    )


def date_overlaps_span(col_name: str, span: Span) -> Column:
    """Check whether a date column overlaps the span."""
    return F.col(col_name).between(span.first_date, span.last_date)


def unit_interval(unit: str) -> Column:
    """Return an interval of one ``microsecond``, ``hour``, ``day`` or ``month``."""
    return F.expr(f"INTERVAL 1 {unit}")


def add_hours(time: Column, hours: Column | int) -> Column:
    return time + unit_interval("hour") * hours


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return F.floor((end - start).cast("long") / 3600)


def calendar_months_between(start_col: str, end_col: str) -> Column:
    """Return the number of calendar months from ``start_col`` to ``end_col``, ignoring the day of the month."""
    return (
        (F.year(end_col) - F.year(start_col)) * 12
        + F.month(end_col)
        - F.month(start_col)
    ).cast("long")


def bucket_start(col_name: str, grain: str = "hour") -> Column:
    """Truncate a timestamp to the ``minute``, ``hour`` or ``day`` using integer arithmetic.

    Spark drops rows with a null timestamp from any projection that contains this expression.
    """
    return F.window(col_name, f"1 {grain}").start


def month_start(col_name: str) -> Column:
    """Return the first date of the timestamp's month."""
    return F.trunc(F.to_date(col_name), "month")


def month_label(time: Column) -> Column:
    """Format the timestamp's month as ``YYYY-MM``."""
    return F.substring(F.to_date(time).cast("string"), 1, 7)


def weekday_name(day_of_week: Column) -> Column:
    """Return the full English weekday name for a ``dayofweek`` number."""
    return F.element_at(F.lit(list(WEEKDAY_NAMES)), day_of_week)
