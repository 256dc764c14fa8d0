"""Laws between the layers, and plan properties of the jobs."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.normalize import unmatched_sales
from tallyhouse.plans import jobs
from tallyhouse.plans import refresh as B
from tallyhouse.sources.extract import read_deliveries
from tallyhouse.sources.store import Warehouse


def test_layers_agree(spark, small_dir):
    wh = jobs.warehouse(spark, small_dir)
    staging = wh.read("staging", "sales_data")
    nds = wh.read("nds", "nds_sales")
    fact = wh.read("dds", "fact_sales")
    assert staging.count() == fact.count() + unmatched_sales(staging, wh.read("nds", "nds_products")).count()
    assert nds.agg(F.sum("total")).first()[0] == fact.agg(F.sum("total")).first()[0]
    pairs = nds.select("invoice_id", "total").join(fact.select("invoice_id", F.col("total").alias("t")), "invoice_id")
    assert pairs.where(F.col("total") != F.col("t")).count() == 0


def test_ids_do_not_depend_on_input_order(spark, small_dir, tmp_path):
    shuffled = read_deliveries(spark, small_dir).orderBy(F.rand(11)).repartition(5)
    wh = Warehouse(spark, str(tmp_path))
    B.load_staging(wh, shuffled)
    B.normalize_layer(wh)
    built = jobs.warehouse(spark, small_dir, "nds")
    for name in ("nds_customers", "nds_products", "nds_branches", "nds_dates", "nds_sales"):
        a = sorted(tuple(r) for r in wh.read("nds", name).collect())
        b = sorted(tuple(r) for r in built.read("nds", name).collect())
        assert a == b, name


REPORTS = [
    "sales_by_city_payment", "sales_by_branch", "total_single_value", "avg_sale_by_day", "daily_extremes",
    "rating_by_product_line", "segment_sales_by_product_line", "daily_sales_by_branch", "monthly_sales_by_line",
    "payment_share_by_city", "segment_product_matrix", "hourly_sales_profile", "weekly_sales",
    "running_sales_by_branch", "top_product_lines_by_city", "rating_by_branch_month", "return_share_by_line",
    "cross_filter_sales", "normal_customer_sales", "sale_date_buckets", "formatted_measures",
    "null_invoice_check", "duplicate_invoice_check", "negative_total_check", "invoice_key_violations",
    "type_violations", "drop_incomplete_rows", "parse_sale_dates", "parse_sale_times",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plans_stay_in_the_jvm_and_never_pair_rows(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
    window_lines = [line for line in plan.splitlines() if line.startswith("Arguments") and "Window" in line]
    assert not any("[]" in line for line in window_lines)
    if "Window" in plan:
        assert "SinglePartition" not in plan


def test_fact_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.sales_by_city_payment(spark, small_dir))
    fact_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "payment_method" in line][0]
    assert "rating" not in fact_schema and "invoice_id" not in fact_schema
    assert "dim_product" not in plan and "dim_date" not in plan
