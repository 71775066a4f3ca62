"""Safe numeric readings of text columns.

Spark's ANSI mode raises on a bad cast, and postcodes such as 'N/A' or commune
codes such as '2A004' are not numbers. These helpers always use ``try_cast`` so
that non-numeric text becomes NULL and simply never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_number(c: str | Column) -> Column:
    """The text read as a double, or NULL when it is not a number ('01450' -> 1450.0)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("double")


def unix_day(d: str | Column) -> Column:
    """Days since 1970-01-01 of a DATE, independent of the session time zone."""
    col = F.col(d) if isinstance(d, str) else d
    return F.unix_date(col)


MICROS_PER_DAY = 86_400_000_000


def micros_after_midnight_utc(ts: str | Column, d: str | Column) -> Column:
    """Whole microseconds between midnight UTC starting date ``d`` and instant ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(t) - unix_day(d).cast("bigint") * F.lit(MICROS_PER_DAY)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
