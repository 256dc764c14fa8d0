"""Column expressions that read the text cells of a sales extract.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Parsers never raise: an unreadable value becomes null and the
caller decides whether that fails a load or quarantines a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import MISSING_TOKENS, RAW_NUMBER, WEEKDAY_NAMES

_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a cell is null or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The cell text, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def missing_count(columns: list[str]) -> Column:
    """Number of missing cells among ``columns`` (an int column)."""
    return sum((is_missing(c).cast("int") for c in columns), F.lit(0))


def parse_decimal(c: Column | str) -> Column:
    """Exact decimal(38,18) from text, surrounding spaces ignored; null if unreadable."""
    return F.trim(_col(c)).try_cast(RAW_NUMBER)


def parse_quantity(c: Column | str) -> Column:
    """Integer from text that may be written '3.0'; null unless integral and in int range."""
    d = parse_decimal(c)
    ok = (d == F.floor(d)) & (d >= F.lit(_INT_MIN)) & (d <= F.lit(_INT_MAX))
    return F.when(ok, d.cast("int"))


def round_to(c: Column | str, precision: int, scale: int) -> Column:
    """Round half away from zero into decimal(precision, scale); null when it does not fit."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def parse_date(c: Column | str) -> Column:
    """Strict month/day/four-digit-year date, zero padding optional; null if not a real day."""
    c = _col(c)
    return F.when(c.rlike(_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name of a date ('Monday'), independent of the JVM locale."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    d = _col(d)
    return F.when(d.isNotNull(), F.element_at(names, F.dayofweek(d)))


def parse_time(c: Column | str) -> Column:
    """24-hour 'H:m' text normalized to 'HH:mm:ss'; null unless hour 0-23 and minute 0-59."""
    c = _col(c)
    hour, minute = (F.lpad(F.substring_index(c, ":", part), 2, "0") for part in (1, -1))
    return F.when(c.rlike(_TIME_PATTERN), F.concat(hour, F.lit(":"), minute, F.lit(":00")))


def time_hour(c: Column | str) -> Column:
    """Hour (0-23) of an 'HH:mm:ss' time string."""
    return F.substring(_col(c), 1, 2).cast("int")
