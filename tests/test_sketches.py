"""Approximate summaries against exact answers computed by brute force."""

import math

from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_date
from tallyhouse.operators.cleaning import complete_rows
from tallyhouse.plans import jobs, sketches
from tallyhouse.sources.extract import read_deliveries


def test_distinct_invoices_within_five_percent(spark, small_dir):
    got = {(r["year"], r["month"]): (r["lines"], r["est_invoices"])
           for r in sketches.approx_distinct_invoices_by_month(spark, small_dir).collect()}
    lines = complete_rows(read_deliveries(spark, small_dir)).withColumn("d", parse_date("date")).where("d is not null")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in lines.groupBy(F.year("d"), F.month("d")).agg(
        F.count(F.lit(1)), F.count_distinct("invoice_id")).collect()}
    assert set(got) == set(exact)
    for key, (n, est) in got.items():
        assert n == exact[key][0]
        assert abs(est - exact[key][1]) <= 0.05 * exact[key][1]


def test_quantiles_within_rank_error(spark, small_dir):
    star = jobs.star_view(spark, small_dir)
    totals = {}
    for r in star.select("product_line", "total").collect():
        totals.setdefault(r[0], []).append(r[1])
    for r in sketches.approx_total_quantiles_by_line(spark, small_dir).collect():
        values = sorted(totals[r["product_line"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_frequent_products_hold_every_heavy_product(spark, small_dir):
    star = jobs.star_view(spark, small_dir)
    n = star.count()
    exact = {(r[0], r[1]): r[2] for r in star.groupBy("product_line", "unit_price").count().collect()}
    got = {(r[0], r[1]): r[2] for r in sketches.frequent_products(spark, small_dir).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(c - exact[k]) <= 0.001 * n for k, c in got.items())
