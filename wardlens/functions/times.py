"""Parsing and arithmetic for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.values import as_column

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"
_FRACTIONAL_SECONDS_PATTERN = r"(?:\.\d+)?"
_EPOCH = "timestamp_ntz'1970-01-01'"
_AFTER_ALL_TIMES = "timestamp_ntz'10000-01-01'"


def parse_time(text: Column | str, fractions: bool = False) -> Column:
    """Parse ``year-month-day hour:minute:second`` with optional zero padding. Malformed or invalid times become null."""
    text = as_column(text)
    pattern = (
        rf"\A{_TIMESTAMP_PATTERN}{_FRACTIONAL_SECONDS_PATTERN if fractions else ''}\z"
    )
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole microseconds. The result may be negative."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("interval 1 microsecond")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return microseconds_between(start, end) / 1e6


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional minutes."""
    return seconds_between(start, end) / 60


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional hours."""
    return seconds_between(start, end) / 3600


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional 24-hour days."""
    return seconds_between(start, end) / 86400


def time_sort_key(
    time: Column | str, tiebreaker: Column | str, priority: Column | str | None = None
) -> Column:
    """Build a decimal sort key from ``time`` (nulls last), a ``priority`` below 16, and an integer ``tiebreaker``.

    A struct key in ``min_by`` or ``max_by`` would force a sort-based aggregation. A decimal lets Spark
    use hash aggregation.
    """
    high_bits = (
        microseconds_between(
            F.expr(_EPOCH), F.coalesce(as_column(time), F.expr(_AFTER_ALL_TIMES))
        )
        * 16
    )
    if priority is not None:
        high_bits += as_column(priority)
    return high_bits * F.lit(Decimal(2**64)) + as_column(tiebreaker)


def window_end(start: Column | str, hours: float) -> Column:
    """Return the timestamp ``hours`` after ``start``."""
    return as_column(start) + F.make_dt_interval(secs=F.lit(hours * 3600))
