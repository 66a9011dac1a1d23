"""Calendar buckets of instants, in UTC whatever the session time zone.

``to_date`` and ``trunc`` read a timestamp in the session zone. Converting the
instant to its UTC wall-clock time first makes days and months the same on
every cluster and in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant's UTC wall-clock time (a zone-less timestamp)."""
    return F.convert_timezone(None, F.lit("UTC"), F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(utc_wall_clock(ts), "month")
