"""Strict date and timestamp parsing. A plain Spark cast would also accept '2026' or padded strings."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, lit, replace, when

from switchboard.errors import ParameterError

_DATE = r"(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
_TIME = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?"


def parse_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD``, allowing single-digit months and days. Invalid dates become null."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with seconds, assuming UTC if it has no offset. Invalid values become null."""
    return when(text.rlike(rf"\A{_TIME}\z"), text.try_cast("timestamp"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp like ``2026-03-02T14:05:07+00:00``, including six-digit microseconds if non-zero."""
    return replace(
        date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"),
        lit(".000000"),
        lit(""),
    )


def within_days(timestamp: Column, start: date, end: date) -> Column:
    """Check whether ``timestamp`` is in an inclusive UTC date range. Supports Parquet predicate pushdown."""
    return timestamp.between(
        expr(f"timestamp '{start} 00:00:00Z'"),
        expr(f"timestamp '{end} 23:59:59.999999Z'"),
    )


def parse_date_parameter(value: date | str | None) -> date:
    """Parse a job's date parameter using the same format as dates in the data."""
    match = re.fullmatch(_DATE, str(value))
    if not match:
        raise ParameterError(f"expected a date like 2026-03-02, got {value!r}")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ParameterError(f"{value!r} is no real day") from error


def parse_time_parameter(value: datetime | str) -> datetime:
    """Parse a job's timestamp parameter, assuming UTC if it has no offset."""
    try:
        timestamp = datetime.fromisoformat(str(value))
    except ValueError as error:
        raise ParameterError(
            f"expected a time like 2026-03-02T06:00:00Z, got {value!r}"
        ) from error
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
