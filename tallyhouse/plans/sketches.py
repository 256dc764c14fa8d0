"""Approximate summaries of the delivered lines and the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.parsing import parse_date
from tallyhouse.operators import sketches as S
from tallyhouse.operators.cleaning import complete_rows
from tallyhouse.plans import jobs
from tallyhouse.sources.extract import read_deliveries


def approx_distinct_invoices_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct invoice ids per sale month over complete lines with a readable date."""
    lines = complete_rows(read_deliveries(spark, data_dir)).withColumn("sale_date", parse_date("date"))
    return S.approx_distinct_by_month(lines.where("sale_date is not null"))


def approx_total_quantiles_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_quantiles(jobs.star_columns(spark, data_dir, "product_line", "total"), "product_line", "total")


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.frequent_items(
        jobs.star_columns(spark, data_dir, "product_line", "unit_price"), ["product_line", "unit_price"], 0.01
    )
