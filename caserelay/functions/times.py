"""Cursor parsing and arithmetic on timezone-naive UTC timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a naive timestamp through the session
time zone, which shifts it at DST transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    month,
    trunc,
    year,
)

# Sentinel value that the source stores for an unknown incident date.
PLACEHOLDER_DATE = date(1970, 1, 1)

# The smallest timestamp increment.
ONE_MICROSECOND = timedelta(microseconds=1)

_EPOCH = datetime(1970, 1, 1)


def parse_cursor(value: str | datetime) -> datetime:
    """Parse a cursor as a naive UTC datetime, or raise ``ValueError`` if it is malformed."""
    try:
        parsed = value if isinstance(value, datetime) else datetime.fromisoformat(value)
    except (TypeError, ValueError):
        raise ValueError(f"malformed cursor: {value!r}") from None
    if parsed.tzinfo is None:
        return parsed
    return parsed.astimezone(timezone.utc).replace(tzinfo=None)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return parse_cursor(datetime.now(timezone.utc))


def timestamp_sql(value: datetime) -> str:
    """Format a naive datetime as a Spark SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"


def timestamp_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal column that supports predicate pushdown."""
    return expr(timestamp_sql(value))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        (timestamp - timestamp_literal(_EPOCH)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def from_epoch_micros(micros: float) -> datetime:
    """Convert epoch microseconds to a datetime. A double is exact up to the year 2255."""
    return _EPOCH + min(timedelta(microseconds=int(micros)), datetime.max - _EPOCH)


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = col(column).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(column))


def month_start(column: str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(col(column).cast("date"), "month")


def month_number(column: str | Column) -> Column:
    """Return a month index for a date or timestamp that is consecutive across years."""
    return year(column) * 12 + month(column) - 1


def is_known_date(column: str) -> Column:
    """Check whether a date is later than the placeholder for unknown dates."""
    return col(column) > lit(PLACEHOLDER_DATE)
