"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def wall_clock_literal(value) -> Column:
    """A timestamp-without-zone literal, independent of any time zone."""
    return F.lit(parse_wall_clock(value).isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a wall-clock timestamp read as UTC."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", wall_clock_literal("1970-01-01"), c)


def instant_micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a zoned timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def parse_instant(value) -> dt.datetime:
    """Parse an ISO instant such as ``2026-01-06T00:00:00Z`` to an aware datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def instant_literal(value) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    micros = int(parse_instant(value).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def parse_wall_clock(value) -> dt.datetime:
    """Parse a date or date-time without zone to a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())
