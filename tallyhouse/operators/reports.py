"""Reports over the star view: the dashboard's four charts and related analyses.

Every report is a grouping with map-side partial aggregation, so a hot key
(one product line or branch holding a large share of sales) is combined inside
each task before the shuffle.  Sums of money are exact decimals; averages are
``sum / count`` as a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import week_no, week_start, weekday_no
from tallyhouse.functions.display import collation_key, exact_mean_rounded, month_label, number_text, segment_label
from tallyhouse.functions.parsing import time_hour
from tallyhouse.operators.keys import surrogate_keys
from tallyhouse.schemas import SUM_MONEY


def money_sum(c: str) -> Column:
    return F.sum(c).cast(SUM_MONEY)


def mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total.cast("double") / count)


# --- The dashboard ---------------------------------------------------------


def sales_by_city_payment(star: DataFrame) -> DataFrame:
    """Donut ring: total sales per (city, payment_method), branches of a city together."""
    return star.groupBy("city", "payment_method").agg(money_sum("total").alias("total_sales"))


def sales_by_branch(star: DataFrame) -> DataFrame:
    """Donut centre: total sales per (city, branch_code)."""
    return star.groupBy("city", "branch_code").agg(money_sum("total").alias("total_sales"))


def single_value(df: DataFrame, keys: list[str], col: str, out: str | None = None) -> DataFrame:
    """The group's value when all its rows agree, else null with many_values true.

    All null: null and false.  Some null: null and true.
    """
    out = out or col
    agg = df.groupBy(*keys).agg(
        F.min(col).alias("_lo"),
        F.max(col).alias("_hi"),
        F.count(col).alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    many = (F.col("_n") > 0) & ((F.col("_lo") != F.col("_hi")) | (F.col("_n") < F.col("_rows")))
    return agg.select(
        *keys,
        F.when(~many, F.col("_lo")).alias(out),
        many.alias("many_values"),
    )


def total_single_value(star: DataFrame) -> DataFrame:
    return single_value(star, ["city"], "total")


def avg_sale_by_day(star: DataFrame) -> DataFrame:
    """Line chart: average sale total per (month, day), years merged."""
    agg = star.groupBy(F.month("date").alias("month"), F.dayofmonth("date").alias("day")).agg(
        F.sum("total").alias("_sum"), F.count("total").alias("_n")
    )
    return agg.select("month", "day", mean(F.col("_sum"), F.col("_n")).alias("avg_total"))


def daily_extremes(daily: DataFrame) -> DataFrame:
    """Flag each month's lowest and highest average day; ties are all flagged.

    The window is partitioned by month over the daily report, at most 31 rows
    per partition.
    """
    w = Window.partitionBy("month")
    return daily.select(
        "month",
        "day",
        "avg_total",
        (F.col("avg_total") == F.min("avg_total").over(w)).alias("is_min"),
        (F.col("avg_total") == F.max("avg_total").over(w)).alias("is_max"),
    )


def filter_month(star: DataFrame, month: int = 1) -> DataFrame:
    """Sales whose stored month equals the parameter, in any year."""
    return star.where(F.col("month") == F.lit(month))


def filter_segment(star: DataFrame, customer_id: int = 4) -> DataFrame:
    return star.where(F.col("customer_id") == F.lit(customer_id))


def filter_customer_type(star: DataFrame, customer_type: str = "Normal") -> DataFrame:
    """Sales of one customer type, exact text ('NORMAL' is not 'Normal')."""
    return star.where(F.col("customer_type") == F.lit(customer_type))


def cross_filter(star: DataFrame, selection: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key tuple is among the tuples selected in another report.

    A left semi join: no star column is duplicated and each row is kept once.
    """
    return star.join(selection.select(*keys).distinct(), keys, "left_semi")


def rating_by_product_line(star: DataFrame, month: int = 1) -> DataFrame:
    """Bar chart: average and summed rating per product line for one month."""
    agg = filter_month(star, month).groupBy("product_line").agg(
        F.sum("rating").alias("sum_rating"), F.count("rating").alias("_n")
    )
    return agg.select(
        "product_line",
        F.lit(month).cast("int").alias("month"),
        mean(F.col("sum_rating"), F.col("_n")).alias("avg_rating"),
        F.col("sum_rating").cast("decimal(13,1)").alias("sum_rating"),
    )


def segment_sales_by_product_line(star: DataFrame, customer_id: int = 4) -> DataFrame:
    agg = filter_segment(star, customer_id).groupBy("product_line").agg(money_sum("total").alias("total_sales"))
    return agg.select("product_line", F.lit(customer_id).cast("bigint").alias("customer_id"), "total_sales")


def with_position(df: DataFrame, order: dict[str, Column]) -> DataFrame:
    """Add position 1, 2, ... in the order of the named sort expressions.

    The sort keys must be unique.  Positions come from the distributed
    numbering of ``surrogate_keys``, so no task has to hold the whole report.
    """
    keyed = df.withColumns(order)
    numbered = surrogate_keys(keyed, "position", list(order))
    return numbered.select("position", *df.columns)


def rating_order(rating: DataFrame) -> DataFrame:
    """Product lines ascending by code point, then ascending summed rating, then month."""
    order = {"_k1": F.col("product_line"), "_k2": F.col("sum_rating"), "_k3": F.col("month")}
    return with_position(rating, order)


def product_line_order(segment_sales: DataFrame, locale: str = "ru") -> DataFrame:
    """Product lines under a locale's linguistic collation, code point order breaking ties."""
    order = {"_k1": collation_key("product_line", locale), "_k2": F.col("product_line")}
    return with_position(segment_sales, order)


# --- Labels and display text ------------------------------------------------


def segment_labels(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select("customer_id", segment_label("gender", "customer_type").alias("label"))


def month_labels(dim_date: DataFrame) -> DataFrame:
    """(month, label) for every month with a sale, as the dashboard's month selector shows it."""
    months = dim_date.select(F.col("month").cast("int").alias("month")).distinct()
    return months.select("month", month_label("month").alias("label"))


def formatted_measures(star: DataFrame) -> DataFrame:
    """Per product line: average rating with one decimal and summed quantity with two."""
    agg = star.groupBy("product_line").agg(
        F.sum("rating").alias("_rating"), F.count("rating").alias("_n"), F.sum("quantity").alias("_qty")
    )
    return agg.select(
        "product_line",
        number_text(exact_mean_rounded(F.col("_rating"), F.col("_n"), 1), 1).alias("rating_text"),
        number_text(F.col("_qty"), 2).alias("quantity_text"),
    )


def sale_date_buckets(star: DataFrame) -> DataFrame:
    """Calendar buckets of every sale: week number and start, weekday, month start, year, hour."""
    d = F.col("date")
    return star.select(
        "invoice_id",
        "date",
        week_no(d).alias("week_no"),
        week_start(d).alias("week_start"),
        weekday_no(d).alias("weekday_no"),
        F.trunc(d, "month").alias("month_start"),
        F.year(d).cast("int").alias("year"),
        time_hour("time").alias("hour"),
    )


# --- Analyses ---------------------------------------------------------------


def daily_sales_by_branch(star: DataFrame) -> DataFrame:
    return star.groupBy("date", "branch_code", "city").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total").alias("total_sales"),
    )


def monthly_sales_by_line(star: DataFrame) -> DataFrame:
    agg = star.groupBy("year", "month", "product_line").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total").alias("total_sales"),
        money_sum("gross_income").alias("gross_income"),
        F.sum("rating").alias("_rating"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "year", "month", "product_line", "units", "total_sales", "gross_income",
        mean(F.col("_rating"), F.col("_n")).alias("avg_rating"),
    )


def payment_share_by_city(city_payment: DataFrame) -> DataFrame:
    """Each payment method's percentage of its city's sales; null when the city sums to zero.

    Partitioned by city over the (city, payment) report: a handful of rows per city.
    """
    city_total = F.sum("total_sales").over(Window.partitionBy("city"))
    share = F.when(city_total != 0, F.col("total_sales").cast("double") / city_total.cast("double") * 100)
    return city_payment.select("city", "payment_method", "total_sales", share.alias("share"))


def segment_product_matrix(star: DataFrame) -> DataFrame:
    return star.groupBy("customer_id", "customer_type", "gender", "product_line").agg(
        F.count(F.lit(1)).alias("sales"), money_sum("total").alias("total_sales")
    )


def hourly_sales_profile(star: DataFrame) -> DataFrame:
    agg = star.groupBy(weekday_no("date").alias("weekday_no"), time_hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales"), money_sum("total").alias("total_sales")
    )
    return agg.withColumn("avg_total", mean(F.col("total_sales"), F.col("sales")))


def weekly_sales(star: DataFrame) -> DataFrame:
    """Sales per (city, year, week_no); a week crossing New Year is split between the years."""
    d = F.col("date")
    agg = star.groupBy("city", F.year(d).cast("int").alias("year"), week_no(d).alias("week_no")).agg(
        F.min(week_start(d)).alias("week_start"),
        F.count(F.lit(1)).alias("sales"),
        money_sum("total").alias("total_sales"),
    )
    return agg.select("city", "year", "week_no", "week_start", "sales", "total_sales")


def running_sales_by_branch(daily: DataFrame) -> DataFrame:
    """Year-to-date running total per branch over its daily totals.

    The window is partitioned by (branch, city, year): at most 366 rows each.
    """
    w = (
        Window.partitionBy("branch_code", "city", F.year("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "date",
        "branch_code",
        "city",
        F.col("total_sales").alias("day_total"),
        F.sum("total_sales").over(w).cast(SUM_MONEY).alias("ytd_total"),
    )


def top_product_lines_by_city(star: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` product lines of each city by sales value (ties by product_line).

    Aggregated first, so the ranking window sees one row per (city, line).
    """
    by_line = star.groupBy("city", "product_line").agg(money_sum("total").alias("total_sales"))
    w = Window.partitionBy("city").orderBy(F.col("total_sales").desc(), F.col("product_line"))
    ranked = by_line.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("city", "rank", "product_line", "total_sales")


def rating_by_branch_month(star: DataFrame) -> DataFrame:
    agg = star.groupBy("branch_code", "city", "year", "month").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.sum("rating").alias("_rating"),
        F.count_if(F.col("rating") < F.lit(5.0).cast("decimal(3,1)")).alias("_low"),
    )
    return agg.select(
        "branch_code", "city", "year", "month", "ratings",
        mean(F.col("_rating"), F.col("ratings")).alias("avg_rating"),
        mean(F.col("_low"), F.col("ratings")).alias("low_share"),
    )


def return_share_by_line(star: DataFrame) -> DataFrame:
    agg = star.groupBy("product_line").agg(
        F.count_if(F.col("quantity") < 0).alias("returns"),
        F.sum(F.when(F.col("quantity") < 0, F.col("total"))).alias("_returned"),
        F.sum(F.when(F.col("quantity") > 0, F.col("total"))).alias("_gross"),
    )
    returned = (-F.coalesce(F.col("_returned"), F.lit(0))).cast(SUM_MONEY)
    gross = F.coalesce(F.col("_gross"), F.lit(0)).cast(SUM_MONEY)
    return agg.select(
        "product_line",
        F.col("returns").cast("bigint").alias("returns"),
        returned.alias("returned_value"),
        gross.alias("gross_value"),
        F.when(gross != 0, returned.cast("double") / gross.cast("double")).alias("return_rate"),
    )
