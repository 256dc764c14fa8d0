"""Large tables stay where they were read: only rows that need company move between tasks."""

from pyspark.sql import functions as F

from rows import deliveries, sale
from tallyhouse.operators import cleaning
from tallyhouse.operators.normalize import normalize
from tallyhouse.operators.star import build_star
from tallyhouse.plans import refresh as B


def test_only_lines_whose_invoice_id_occurs_again_are_moved(spark, monkeypatch):
    stored, saved = {}, cleaning.saved
    monkeypatch.setattr(cleaning, "saved", lambda df, name: stored.setdefault(name, saved(df, name)))
    lines = deliveries(spark, [sale(invoice_id=f"id-{i}") for i in range(50)] + [sale(invoice_id="id-7"), sale(invoice_id="twice")])
    lines = lines.unionByName(lines.where("invoice_id = 'twice'"))
    checked = cleaning.checked_lines(lines)
    assert {(r["invoice_id"], r["reason"]) for r in checked.where("reason <> ''").collect()} == {("id-7", "invoice_id on 2 lines")}
    assert checked.count() == 52
    assert stored["repeated-lines"].count() == 3


def test_sales_are_not_shuffled_to_find_their_entities(spark):
    staging = cleaning.staged_rows(deliveries(spark, [sale(invoice_id=f"id-{i}") for i in range(5)]))
    nds = normalize(staging)
    for sales in (nds["nds_sales"], build_star(nds)["fact_sales"]):
        plan = sales._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
        assert sales.count() == 5


def test_dividing_a_table_by_month_moves_no_row(spark, tmp_path):
    wh = B.open_warehouse(spark, str(tmp_path))
    sales = [sale(invoice_id=f"id-{i}", date=f"{1 + i % 2}/5/2019") for i in range(20)]
    rows = cleaning.staged_rows(deliveries(spark, sales).repartition(2)).withColumn("weekday", F.spark_partition_id().cast("string"))
    wh.replace_layer("staging", {"sales_data": rows})
    files = wh.read("staging", "sales_data").groupBy(F.input_file_name()).agg(F.count_distinct("weekday").alias("n"), F.count_distinct("month").alias("m"))
    assert [(r["n"], r["m"]) for r in files.collect()] == [(1, 1)] * 4
