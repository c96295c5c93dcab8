"""Calendar expressions that do not depend on the session time zone.

Timestamps are instants.  ``utc_clock`` turns one into a wall-clock value that
reads as UTC in whatever zone the session uses, so ``to_date``/``hour``/
``date_format`` on it give UTC calendar values; ``local_clock`` does the same
for a fixed offset (UTC+9 for Seoul, which keeps no daylight saving).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEOUL_OFFSET_HOURS = 9


def utc_clock(ts: Column) -> Column:
    return F.to_utc_timestamp(ts, F.current_timezone())


def local_clock(ts: Column, offset_hours: int = SEOUL_OFFSET_HOURS) -> Column:
    return utc_clock(ts) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_clock(ts))


def utc_hour(ts: Column) -> Column:
    return F.hour(utc_clock(ts))


def minutes_between(later: Column, earlier: Column) -> Column:
    """Fractional minutes from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(60_000_000.0)
