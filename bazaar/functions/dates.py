"""Date and time parsing and calendar arithmetic as Column expressions.

Parsers use ``try_to_date``/``try_to_timestamp`` so dirty text gives NULL
instead of an error under ANSI mode. Timestamps are read in the session
time zone, which the session helper pins to UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_DATE = "yyyy-MM-dd"
CALENDAR_DATE = "dd-MM-yyyy"
ORDER_TIMESTAMPS = ("yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm")


def date_from_text(c: Column, pattern: str = ORDER_DATE) -> Column:
    """Strict date parse; ``3-2-2025`` under ``dd-MM-yyyy`` is NULL."""
    return F.try_to_date(c, pattern)


def timestamp_from_text(c: Column, patterns: Sequence[str] = ORDER_TIMESTAMPS) -> Column:
    """First pattern that parses wins; NULL when none does."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in patterns])


def date_key(c: Column) -> Column:
    """Date to an int ``yyyyMMdd`` key."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name(c: Column) -> Column:
    """Full English month name, ``August``."""
    return F.date_format(c, "MMMM")


def week_start(c: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", c).cast("date")


def month_start(c: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(c, "month")


def quarter_start(c: Column) -> Column:
    """The first day of a date's calendar quarter."""
    return F.trunc(c, "quarter")


def period_start(c: Column, grain: str) -> Column:
    """Start of the ``day``, ``week``, ``month`` or ``quarter`` holding a date."""
    if grain == "day":
        return c.cast("date")
    if grain == "week":
        return week_start(c)
    if grain == "month":
        return month_start(c)
    if grain == "quarter":
        return quarter_start(c)
    raise ValueError(f"unknown grain {grain!r}")


def months_apart(later: Column, earlier: Column) -> Column:
    """Whole calendar months between two month starts."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
