"""Calendar buckets in UTC whatever the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; these
work on the instant's epoch microseconds instead, so a job gives the same UTC
days and hours on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_MICROS)) * _HOUR_MICROS)


def utc_week_start(ts: Column) -> Column:
    """The Monday of the UTC week holding a timestamp."""
    day = utc_day(ts)
    return F.date_sub(day, F.weekday(day))
