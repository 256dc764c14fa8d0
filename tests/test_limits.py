"""Values at the limits of a rule: widths, large counts, zero totals and files without a month."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import deliveries, sale
from tallyhouse.functions.display import exact_mean_rounded
from tallyhouse.functions.parsing import parse_date, parse_time
from tallyhouse.operators.cleaning import staged_rows
from tallyhouse.operators.learning import branch_mix
from tallyhouse.operators.normalize import nds_customers


def test_a_trailing_line_break_is_no_time_or_date(spark):
    row = spark.createDataFrame([("13:08\n", "1/5/2019\n", "13:08")], "t string, d string, ok string")
    assert tuple(row.select(parse_time("t"), parse_date("d"), parse_time("ok")).first()) == (None, None, "13:08:00")


def test_means_of_many_rows_are_rounded_from_the_exact_quotient(spark):
    rows = [("500000.0", 10_000_001), ("500000.0", 10_000_000), ("-0.5", 10), ("1.0", 0)]
    table = spark.createDataFrame(rows, "s string, n long").withColumn("s", F.col("s").cast("decimal(38,1)"))
    assert [r[0] for r in table.select(exact_mean_rounded("s", "n", 1)).collect()] == [Decimal("0.0"), Decimal("0.1"), Decimal("-0.1"), None]


def test_normalized_segments_refuse_text_over_their_width(spark):
    wide = staged_rows(deliveries(spark, [sale(customer_type="Member of the inner circle")]))
    with pytest.raises(Exception, match="customer_type longer than 20"):
        nds_customers(wide).count()


def test_a_branch_whose_sales_cancel_out_has_no_shares(spark):
    star = spark.createDataFrame([("A", "x", "Books", 5), ("A", "x", "Games", -5)], "branch_code string, city string, product_line string, total int")
    assert [r["share"] for r in branch_mix(star).collect()] == [None, None]
