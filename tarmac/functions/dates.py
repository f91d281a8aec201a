"""Calendar parts of timestamps in UTC, whatever the session time zone.

Flight dates are stored as instants at midnight UTC.  Deriving the day from the
epoch microseconds keeps results the same under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column | str) -> Column:
    """The UTC calendar year of a timestamp, NULL for NULL."""
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    """The UTC calendar month of a timestamp as a number such as 201305, NULL for NULL."""
    day = utc_date(ts)
    return F.year(day) * 100 + F.month(day)


def utc_midnight(d: Column | str) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("bigint") * F.lit(_MICROS_PER_DAY))
