"""Calendar buckets of a sale date, with weeks starting on Monday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_no(d: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(d)) + 1).cast("int")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(d), "week")


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def week_no(d: Column | str) -> Column:
    """Week of the date's year; week 1 is the Monday-start week holding 1 January.

    Unlike ISO weeks, 30 December 2019 is week 53 of 2019.
    """
    d = _col(d)
    jan1_offset = F.weekday(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) - 1 + jan1_offset) / 7) + 1).cast("int")
