"""From delivered extract lines to the typed staging table.

Two loaders share the same parsing:

* The strict rules drop incomplete rows and stage the others only if none of
  them has a fault; ``value_faults`` and ``invoice_faults`` list the faults.
* ``clean_staging`` never fails: rows that some warehouse layer would reject go
  to a quarantine with a reason, so everything staged passes every layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import (
    missing_count,
    parse_date,
    parse_decimal,
    parse_quantity,
    parse_time,
    round_to,
    weekday_name,
)
from tallyhouse.schemas import (
    DECIMAL_COLUMNS,
    DELIVERY_COLUMNS,
    EXTRACT_COLUMNS,
    LAYERS,
    MEASURE_TYPES,
    STAGING_COLUMNS,
    TEXT_LIMITS,
    layer_limit,
)
from tallyhouse.session import saved
from tallyhouse.sources.extract import distinct_lines

_TEXT_COLUMNS = list(TEXT_LIMITS)


def complete_rows(lines: DataFrame) -> DataFrame:
    """Lines with no missing cell among the 17 extract columns."""
    return lines.where(missing_count(EXTRACT_COLUMNS) == 0)


def incomplete_lines(lines: DataFrame) -> DataFrame:
    """Distinct delivered lines the loader drops: (file_name, line_no, missing_cells)."""
    counted = lines.select("file_name", "line_no", missing_count(EXTRACT_COLUMNS).cast("int").alias("missing_cells"))
    return distinct_lines(counted.where(F.col("missing_cells") > 0))


def _typed_values() -> dict[str, Column]:
    parsed = {c: parse_decimal(c) for c in DECIMAL_COLUMNS}
    parsed["quantity"] = parse_quantity("quantity")
    parsed["date"] = parse_date("date")
    parsed["time"] = parse_time("time")
    return {f"_p_{c}": v for c, v in parsed.items()}


def with_parsed(rows: DataFrame) -> DataFrame:
    """Add the typed value of every cell as ``_p_<column>`` (null when unreadable)."""
    return rows.withColumns(_typed_values())


def parsed_once(rows: DataFrame) -> DataFrame:
    """``with_parsed`` for rows that are filtered by their values afterwards.

    As a generator's output the cells are parsed once; filters on them would otherwise repeat the parsing for each rule.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[v.alias(name) for name, v in _typed_values().items()]))))


def line_problems(layers: tuple[str, ...], check_measures: bool) -> list[Column]:
    """One nullable reason per rule; a row is fine when all are null."""
    reasons = [
        F.when(F.col("_p_date").isNull(), F.lit("unreadable date")),
        F.when(F.col("_p_time").isNull(), F.lit("unreadable time")),
        F.when(F.col("_p_quantity").isNull(), F.lit("unreadable quantity")),
    ]
    for c in DECIMAL_COLUMNS:
        reasons.append(F.when(F.col(f"_p_{c}").isNull(), F.lit(f"unreadable {c}")))
    for c in _TEXT_COLUMNS:
        limit = layer_limit(c, layers)
        reasons.append(F.when(F.length(c) > limit, F.lit(f"{c} longer than {limit}")))
    if check_measures:
        for c, (p, s) in MEASURE_TYPES.items():
            parsed = F.col(f"_p_{c}")
            reasons.append(
                F.when(parsed.isNotNull() & round_to(parsed, p, s).isNull(), F.lit(f"{c} exceeds decimal({p},{s})"))
            )
    return reasons


def staged_columns(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 21 staging columns from a parsed row, after the ``keep`` columns."""
    d = F.col("_p_date")
    typed = {
        "unit_price": F.col("_p_unit_price"),
        "quantity": F.col("_p_quantity"),
        "tax_5_percent": F.col("_p_tax_5_percent"),
        "total": F.col("_p_total"),
        "date": d,
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "weekday": weekday_name(d),
        "time": F.col("_p_time"),
        "cogs": F.col("_p_cogs"),
        "gross_margin_percentage": F.col("_p_gross_margin_percentage"),
        "gross_income": F.col("_p_gross_income"),
        "rating": F.col("_p_rating"),
    }
    staged = [typed[c].alias(c) if c in typed else F.col(c) for c in STAGING_COLUMNS]
    return parsed.select(*(keep or []), *staged)


# Buckets that spread the lines of one invoice id over several tasks.
SALT_BUCKETS = 16


def _reused_ids(extract: DataFrame) -> DataFrame:
    """Hashes of the invoice ids on two or more delivered rows, as bits: (_slot, _bits).

    An id without a bit stands on one row only; an id with a bit may share it with
    another.  There are 2**20 slots of 64 bits at most, however large the delivery is.
    """
    ids = extract.where("invoice_id IS NOT NULL").groupBy(F.xxhash64("invoice_id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
    bit = F.expr("shiftleft(1L, cast(_id & 63 AS int))")
    return ids.where("_rows > 1").groupBy(F.shiftrightunsigned("_id", 44).alias("_slot")).agg(F.bit_or(bit).alias("_bits"))


def _judged(lines: DataFrame) -> DataFrame:
    """Parsed lines with their ``reason``; ``_lines`` tells how many lines share the invoice id, null for one."""
    shared = F.concat(F.lit("invoice_id on "), F.col("_lines").cast("string"), F.lit(" lines"))
    parsed = parsed_once(lines)
    reasons = line_problems(LAYERS, check_measures=True) + [F.when(F.col("_lines").isNotNull(), shared)]
    return parsed.withColumn("reason", F.concat_ws("; ", *reasons))


def split_by_reuse(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose invoice id stands on one row of ``ids`` only, and those whose id may stand on more.

    No row is shuffled for it, only the hashed ids.
    """
    hashed = F.xxhash64("invoice_id")
    marked = rows.withColumn("_slot", F.shiftrightunsigned(hashed, 44))
    marked = marked.join(F.broadcast(saved(_reused_ids(ids), "reused-ids")), "_slot", "left")
    again = F.coalesce(F.getbit("_bits", hashed.bitwiseAND(63).cast("int")), F.lit(0)) == 1
    return marked.where(~again).drop("_slot", "_bits"), marked.where(again).drop("_slot", "_bits")


def with_line_counts(rows: DataFrame, ids: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Distinct ``rows`` plus ``_lines``: how many of them share the invoice id, null for one.

    Most invoice ids stand on one row of ``ids``, the delivery.  Such a row is neither a copy
    nor a reuse, so it stays where it was read.  Only rows whose id may
    occur again are shuffled, on (invoice_id, salt) where the salt hashes
    (file_name, line_no): copies of a line meet in one task, while the lines
    of one invoice id spread over ``salt_buckets`` tasks, so even an id held
    by a third of all lines is worked on in parallel.  Deduplication and the
    line count per bucket then run inside those partitions; only one small
    row per bucket is shuffled to total the counts per invoice id, and the
    shared ids go back to the lines through a join on (invoice_id, salt).
    These lines are stored once, so the delivery is not searched for them again.
    """
    alone, again = split_by_reuse(rows, ids)
    alone = alone.withColumn("_lines", F.lit(None).cast("bigint"))
    salt = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(salt_buckets)).cast("int")
    lines = again.withColumn("_salt", salt).repartition("invoice_id", "_salt").distinct()
    lines = saved(lines, "repeated-lines")
    per_bucket = lines.groupBy("invoice_id", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    shared = (
        per_bucket.groupBy("invoice_id")
        .agg(F.sum("_n").alias("_lines"))
        .where(F.col("_lines") > 1)
        .select("invoice_id", "_lines", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_salt"))
    )
    counted = lines.join(shared, ["invoice_id", "_salt"], "left").drop("_salt")
    return alone.unionByName(counted)


def checked_lines(extract: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Complete distinct lines, parsed, with ``reason`` ('' when the line may be staged).

    The reason lists every rule the line breaks under the limits of all
    layers, including an invoice id shared by two or more complete lines.
    """
    return _judged(with_line_counts(complete_rows(extract), extract, salt_buckets))


def valid_lines(extract: DataFrame) -> DataFrame:
    """Complete distinct lines that pass every rule but the shared-invoice-id one.

    Delivery columns come first, then the 21 staged values.
    """
    parsed = parsed_once(complete_rows(distinct_lines(extract)))
    reason = F.concat_ws("; ", *line_problems(LAYERS, check_measures=True))
    return staged_columns(parsed.where(reason == ""), keep=DELIVERY_COLUMNS)


def clean_staging(extract: DataFrame) -> DataFrame:
    """Staging rows that every warehouse layer accepts, one per invoice id."""
    return staged_columns(checked_lines(extract).where(F.col("reason") == ""))


def quarantine(extract: DataFrame) -> DataFrame:
    """Complete lines kept out of staging, with delivery columns, raw cells and reason."""
    bad = checked_lines(extract).where(F.col("reason") != "")
    return bad.select(*DELIVERY_COLUMNS, *EXTRACT_COLUMNS, "reason")


def value_faults(rows: DataFrame) -> DataFrame:
    """Cells of complete rows that the strict rules refuse: (file_name, line_no, column_name, fault).

    A date, time or number is 'unreadable', a text wider than the staging
    table allows is 'too long'.
    """
    parsed = with_parsed(rows)

    def fault(bad: Column, column: str, kind: str) -> Column:
        return F.when(bad, F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("fault")))

    typed = ["date", "time", "quantity", *DECIMAL_COLUMNS]
    found = [fault(F.col(f"_p_{c}").isNull(), c, "unreadable") for c in typed]
    found += [fault(F.length(c) > layer_limit(c, ("staging",)), c, "too long") for c in _TEXT_COLUMNS]
    return parsed.select("file_name", "line_no", F.inline(F.array_compact(F.array(*found))))


def invoice_faults(rows: DataFrame, ids: DataFrame, fault: str) -> DataFrame:
    """The rows whose invoice_id is among ``ids``, as faults of that column."""
    found = rows.select("file_name", "line_no", "invoice_id").join(ids.select("invoice_id"), "invoice_id", "left_semi")
    return found.select("file_name", "line_no", F.lit("invoice_id").alias("column_name"), F.lit(fault).alias("fault"))


def repeated_ids(rows: DataFrame) -> DataFrame:
    """Invoice ids that two or more rows carry."""
    return rows.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")


def staged_rows(rows: DataFrame) -> DataFrame:
    """Complete rows without faults as staging rows."""
    return staged_columns(with_parsed(rows))
