"""Display helpers for report values: labels, number text and collation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Month names as the dashboard labels them (Russian, nominative, capitalized), January first.
MONTH_NAMES_RU = [
    "Январь",
    "Февраль",
    "Март",
    "Апрель",
    "Май",
    "Июнь",
    "Июль",
    "Август",
    "Сентябрь",
    "Октябрь",
    "Ноябрь",
    "Декабрь",
]


def alias_values(c: Column | str, aliases: dict) -> Column:
    """Replace codes by display labels; codes without a label stay null."""
    c = _col(c)
    labelled = None
    for code, label in aliases.items():
        labelled = (F.when(c == F.lit(code), F.lit(label)) if labelled is None
                    else labelled.when(c == F.lit(code), F.lit(label)))
    return labelled if labelled is not None else F.lit(None).cast("string")


def month_label(month: Column | str) -> Column:
    """Dashboard label of a month number 1-12 ('Январь' for 1)."""
    return alias_values(month, {i + 1: name for i, name in enumerate(MONTH_NAMES_RU)})


def segment_label(gender: Column | str, customer_type: Column | str) -> Column:
    """'Female Member': gender, one space, customer type, text kept exactly."""
    return F.concat(_col(gender), F.lit(" "), _col(customer_type))


def exact_mean_rounded(total: Column | str, count: Column | str, decimals: int) -> Column:
    """total / count rounded half away from zero to ``decimals`` places, exactly.

    ``total`` must be a decimal with at most ``decimals`` places.  The quotient is
    computed in integers of the last place, so no binary or intermediate rounding
    can move a value across a half.
    """
    scale = 10**decimals
    units = (_col(total) * F.lit(scale)).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(units) * 2 + n, F.when(n > 0, n * 2)).cast("decimal(20,0)")
    rounded = F.when(units < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (rounded / F.lit(scale)).cast(f"decimal(38,{decimals})"))


def number_text(c: Column | str, decimals: int) -> Column:
    """Number written with ',' between thousands and ``decimals`` places ('1,234.5')."""
    return F.format_number(F.round(_col(c), decimals), decimals)


def collation_key(c: Column | str, locale: str) -> Column:
    """The column under a locale's linguistic collation, for ordering ('ru')."""
    return F.collate(_col(c), locale)
