import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions.calendar import week_no, week_start, weekday_no
from tallyhouse.functions.display import alias_values, exact_mean_rounded, month_label, number_text, segment_label
from tallyhouse.functions.parsing import (
    is_missing,
    parse_date,
    parse_decimal,
    parse_quantity,
    parse_time,
    weekday_name,
)
from tallyhouse.schemas import MISSING_TOKENS


def _one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_exact_and_case_sensitive(spark):
    values = MISSING_TOKENS + [None, " ", "Na", "NONE", "nan ", "0"]
    got = _one_column(spark, values, is_missing)
    assert got == [True] * (len(MISSING_TOKENS) + 1) + [False] * 5


def test_parse_date_strict(spark):
    values = ["1/5/2019", "01/05/2019", "2/30/2019", "4/31/2020", "13/1/2020", "2019-03-05", "1/5/19", "12/31/2020",
              "1/5/02019", " 1/5/2019", None]
    got = _one_column(spark, values, parse_date)
    assert got == [dt.date(2019, 1, 5), dt.date(2019, 1, 5), None, None, None, None, None, dt.date(2020, 12, 31),
                   None, None, None]


def test_weekday_name_is_english_and_null_safe(spark):
    got = _one_column(spark, [dt.date(2019, 1, 5), dt.date(2019, 1, 7), None], weekday_name, "date")
    assert got == ["Saturday", "Monday", None]


def test_parse_time_strict(spark):
    values = ["13:08", "9:05", "0:00", "23:59", "7:5", "24:00", "13:08:00", "7pm", "12.30", "12:60", "", None]
    got = _one_column(spark, values, parse_time)
    assert got == ["13:08:00", "09:05:00", "00:00:00", "23:59:00", "07:05:00"] + [None] * 7


def test_parse_numbers(spark):
    got = _one_column(spark, [" 2.49", "12.345", "-0.25", "abc", "1,000", None], parse_decimal)
    assert got == [Decimal("2.49"), Decimal("12.345"), Decimal("-0.25"), None, None, None]
    got = _one_column(spark, ["3", "3.0", " -2 ", "3.5", "9999999999", "x"], parse_quantity)
    assert got == [3, 3, -2, None, None, None]


def test_week_numbers_start_on_monday_with_week_one_holding_new_year(spark):
    days = [dt.date(2019, 1, 1), dt.date(2019, 1, 6), dt.date(2019, 1, 7), dt.date(2019, 12, 30),
            dt.date(2020, 1, 1), dt.date(2020, 1, 6)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(week_no("d"), week_start("d"), weekday_no("d")).collect()
    assert [r[0] for r in rows] == [1, 1, 2, 53, 1, 2]
    assert rows[3][1] == dt.date(2019, 12, 30) and rows[4][1] == dt.date(2019, 12, 30)
    assert [r[2] for r in rows] == [2, 7, 1, 1, 3, 1]


def test_display_helpers(spark):
    df = spark.createDataFrame(
        [(Decimal("12.5"), 2, "Female", " Member"), (Decimal("-0.5"), 4, "Male", "Normal")],
        "total decimal(10,1), n long, gender string, kind string",
    )
    rows = df.select(
        exact_mean_rounded("total", "n", 1).alias("m"),
        number_text(F.lit(1234.5), 1).alias("t"),
        segment_label("gender", "kind").alias("label"),
    ).collect()
    assert [r["m"] for r in rows] == [Decimal("6.3"), Decimal("-0.1")]
    assert rows[0]["t"] == "1,234.5"
    assert [r["label"] for r in rows] == ["Female  Member", "Male Normal"]


def test_month_and_code_labels(spark):
    got = _one_column(spark, [1, 2, 3, 12, 13, None], month_label, "int")
    assert got == ["Январь", "Февраль", "Март", "Декабрь", None, None]
    got = _one_column(spark, [1, 4, 5], lambda c: alias_values(c, {1: "Female Member", 4: "Male Normal"}), "int")
    assert got == ["Female Member", "Male Normal", None]


def test_rename_by_position(spark):
    import pytest

    from tallyhouse.sources.extract import ExtractFileError, rename_by_position

    df = spark.createDataFrame([("x", "y")], "a string, b string")
    assert rename_by_position(df, ["first", "second"]).columns == ["first", "second"]
    with pytest.raises(ExtractFileError):
        rename_by_position(df)
