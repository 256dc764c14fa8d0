"""Strict and quarantining loads, appends and the layer store."""

import pytest
from pyspark.sql import functions as F

from rows import GOLDEN_CSV, deliveries, sale
from tallyhouse.operators.cleaning import checked_lines, clean_staging, incomplete_lines
from tallyhouse.operators.keys import ConstraintViolation
from tallyhouse.plans import jobs
from tallyhouse.plans import refresh as B
from tallyhouse.sources.extract import read_csv_deliveries
from tallyhouse.sources.store import Warehouse


def faults(df):
    return sorted((r["line_no"], r["column_name"], r["fault"]) for r in df.collect())


def test_strict_load_lists_faults_and_stages_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    B.reset_warehouse(wh)
    bad = sale(invoice_id="100-00-0002", date="2/30/2019", branch="ABCDEF", quantity="2.5")
    found = B.load_staging_strict(wh, deliveries(spark, [sale(), bad, sale(), sale(invoice_id="3", time="13:08\n")]))
    assert faults(found) == [
        (2, "invoice_id", "repeated"), (3, "branch", "too long"), (3, "date", "unreadable"), (3, "quantity", "unreadable"),
        (4, "invoice_id", "repeated"), (5, "time", "unreadable"),
    ]
    assert wh.read("staging", "sales_data").count() == 0


def test_strict_load_drops_incomplete_rows_even_with_bad_values(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    lines = deliveries(spark, [sale(), sale(invoice_id="100-00-0002", date="2/30/2019", rating=None)])
    assert faults(B.load_staging_strict(wh, lines)) == []
    assert wh.read("staging", "sales_data").count() == 1


def test_quarantine_rules(spark):
    lines = deliveries(
        spark,
        [
            sale(invoice_id="ok-1"),
            sale(invoice_id="long-branch", branch="AB"),
            sale(invoice_id="x" * 21),
            sale(invoice_id="big-total", total="123456789.5"),
            sale(invoice_id="big-rating", rating="100"),
            sale(invoice_id="bad-time", time="24:00"),
            sale(invoice_id="frac-qty", quantity="2.5"),
            sale(invoice_id="shared", customer_type="member"),
            sale(invoice_id="shared", customer_type="Member"),
            sale(invoice_id="case", customer_type="NORMAL", city="Alden "),
            sale(invoice_id="missing", rating="NA"),
        ],
    )
    repeated = lines.unionByName(lines.where(F.col("line_no") == 2))
    staged = {r["invoice_id"]: r for r in clean_staging(repeated).collect()}
    assert sorted(staged) == ["case", "ok-1"]
    assert staged["case"]["customer_type"] == "NORMAL" and staged["case"]["city"] == "Alden "
    reasons = {(r["invoice_id"], r["line_no"]): r["reason"] for r in checked_lines(repeated).collect()}
    assert reasons[("long-branch", 3)] == "branch longer than 1"
    assert "exceeds decimal(10,2)" in reasons[("big-total", 5)]
    assert reasons[("shared", 9)] == reasons[("shared", 10)] == "invoice_id on 2 lines"
    assert "unreadable quantity" in reasons[("frac-qty", 8)]
    assert [(r["line_no"], r["missing_cells"]) for r in incomplete_lines(repeated).collect()] == [(12, 1)]


def staged_ids(wh):
    return sorted(r[0] for r in wh.read("staging", "sales_data").select("invoice_id").collect())


def test_strict_append_is_all_or_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    B.load_staging(wh, deliveries(spark, [sale(invoice_id="a"), sale(invoice_id="b"), sale(invoice_id="bad", time="x")]))
    clash = deliveries(spark, [sale(invoice_id="b"), sale(invoice_id="c"), sale(invoice_id="d"), sale(invoice_id="d", rating="5.0")])
    assert faults(B.append_strict(wh, clash)) == [
        (2, "invoice_id", "already staged"), (4, "invoice_id", "repeated"), (5, "invoice_id", "repeated"),
    ]
    assert staged_ids(wh) == ["a", "b"]
    new = deliveries(spark, [sale(invoice_id="c")], file_name="f4")
    assert faults(B.append_strict(wh, new.union(new))) == []
    assert staged_ids(wh) == ["a", "b", "c"] and wh.read("staging", "quarantine").count() == 1
    assert faults(B.append_strict(wh, new)) == [(2, "invoice_id", "already staged")]


def test_new_sales_are_added_and_all_others_refused_with_reasons(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    B.load_staging(wh, deliveries(spark, [sale(invoice_id="a"), sale(invoice_id="bad", time="x")]))
    before = set(wh.read("staging", "sales_data").inputFiles())
    later = [sale(invoice_id="a"), sale(invoice_id="c"), sale(invoice_id="d"), sale(invoice_id="d", rating="5.0"), sale(invoice_id="e", city=None)]
    delivery = deliveries(spark, later, file_name="f2")
    assert [r["invoice_id"] for r in B.append_new_sales(wh, delivery.union(delivery)).collect()] == ["c"]
    assert staged_ids(wh) == ["a", "c"] and before < set(wh.read("staging", "sales_data").inputFiles())
    refused = {(r["file_name"][:2], r["line_no"]): r["reason"] for r in wh.read("staging", "quarantine").collect()}
    assert refused == {
        ("la", 3): "unreadable time", ("f2", 2): "invoice_id already staged", ("f2", 4): "invoice_id on 2 lines",
        ("f2", 5): "invoice_id on 2 lines", ("f2", 6): "missing cells",
    }
    assert B.append_new_sales(wh, delivery).count() == 0 and staged_ids(wh) == ["a", "c"]


def test_reports_follow_the_delivery_files(spark, tmp_path):
    folder = f"{tmp_path}/extract_rows.parquet"
    deliveries(spark, [sale(invoice_id="a")]).write.parquet(folder)
    assert jobs.load_staging_quarantine(spark, str(tmp_path)).count() == 1
    assert jobs.warehouse(spark, str(tmp_path), "staging") is jobs.warehouse(spark, str(tmp_path), "staging")
    deliveries(spark, [sale(invoice_id="b")], file_name="f2").write.mode("append").parquet(folder)
    assert jobs.load_staging_quarantine(spark, str(tmp_path)).count() == 2


def test_csv_files_go_through_the_whole_warehouse(spark, tmp_path):
    header = ",".join(f"c{i}" for i in range(17))
    broken = ",".join(sale(invoice_id="INV-011", city='"Al\nden, ""old"" "'))
    (tmp_path / "a.csv").write_text(GOLDEN_CSV, encoding="utf-8")
    (tmp_path / "b.csv").write_text(f"{header}\n{broken}\n", encoding="utf-8")
    tables = []
    for run in ("one", "two"):
        B.refresh_warehouse(spark, read_csv_deliveries(spark, f"{tmp_path}/*.csv"), f"{tmp_path}/{run}")
        wh = Warehouse(spark, f"{tmp_path}/{run}")
        tables.append([sorted(map(str, wh.read(layer, name).collect())) for layer, name in B.TABLE_ORDER])
    assert tables[0] == tables[1] and len(tables[0][0]) == 9
    cities = {r["city"] for r in wh.read("dds", "dim_branch").collect()}
    assert 'Al\nden, "old" ' in cities


def test_checks_that_only_count_do_not_shuffle_by_invoice(spark, small_dir):
    for job in (jobs.null_invoice_check, jobs.negative_total_check):
        assert "hashpartitioning" not in job(spark, small_dir)._jdf.queryExecution().toString()


def test_failed_validation_keeps_the_previous_layer(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    first = spark.createDataFrame([("a",)], "invoice_id string")
    wh.replace_layer("staging", {"sales_data": first})

    def reject(tables):
        raise ConstraintViolation("rejected")

    with pytest.raises(ConstraintViolation):
        wh.replace_layer("staging", {"sales_data": spark.createDataFrame([("b",)], "invoice_id string")}, reject)
    assert [r[0] for r in wh.read("staging", "sales_data").collect()] == ["a"]
    assert Warehouse(spark, str(tmp_path)).version("staging") == 1
