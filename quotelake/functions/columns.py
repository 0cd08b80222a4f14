"""Scalar column expressions used across the jobs.

Instants are stored as Spark timestamps (an absolute instant).  Days and hours
are always taken in UTC from the epoch value, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_midnight(day) -> Column:
    """00:00:00 UTC of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def epoch_instant(seconds) -> Column:
    """The instant of epoch seconds with a fraction; NULL if out of range."""
    return F.timestamp_micros(F.round(_col(seconds) * F.lit(1e6)).try_cast("long"))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)


def scaled(c, unit: float) -> Column:
    """Divide by a unit such as 1e6 or 1e9; NULL stays NULL, no rounding."""
    return _col(c) / F.lit(float(unit))


def spread(high, low) -> Column:
    """High minus low; NULL if either side is NULL, negative values kept."""
    return _col(high) - _col(low)


def relative_change(close, open_) -> Column:
    """``(close - open) / open`` as a fraction; NULL for a NULL side or a zero open."""
    o = _col(open_)
    return F.when(o != F.lit(0.0), (_col(close) - o) / o)


def safe_ratio(num, den) -> Column:
    """``num / den``, NULL when either side is NULL or the denominator is 0."""
    d = _col(den)
    return F.when(d != F.lit(0.0), _col(num) / d)
