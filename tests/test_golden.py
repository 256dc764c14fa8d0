"""The ten-line golden extract through every layer, against hand-checked values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import GOLDEN_CSV, deliveries, golden_lines
from tallyhouse.operators import reports as R
from tallyhouse.operators.normalize import unmatched_sales
from tallyhouse.plans import refresh as B
from tallyhouse.sources.extract import ExtractFileError, read_sales_csv
from tallyhouse.sources.store import Warehouse


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("golden")))
    B.reset_warehouse(wh)
    B.load_staging(wh, deliveries(spark, golden_lines()))
    B.normalize_layer(wh)
    audit = B.audit(wh)
    B.star_layer(wh)
    return wh, audit


def _d(x):
    return Decimal(str(x))


def test_csv_reader_binds_by_position_and_nulls_tokens(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text(GOLDEN_CSV)
    got = [list(r) for r in read_sales_csv(spark, str(path)).collect()]
    expected = [[None if c == "NA" else c for c in line] for line in golden_lines()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_csv_reader_keeps_spaces_quotes_and_unicode(spark, tmp_path):
    path = tmp_path / "odd.csv"
    # A made-up line: quoted comma, doubled quote, spaces and non-ASCII letters kept as text.
    path.write_text(
        "h1,h2,h3,h4,h5,h6,h7,h8,h9,h10,h11,h12,h13,h14,h15,h16,h17\n"
        'X-1, B,"Løvstrand, Saint-Élodie ",member,F,"Books ""deluxe""", 2.49,3.0,n/a,,NULL,7pm, ,1,2,3,4\n'
    )
    row = read_sales_csv(spark, str(path)).collect()[0]
    assert row["branch"] == " B" and row["city"] == "Løvstrand, Saint-Élodie "
    assert row["product_line"] == 'Books "deluxe"' and row["unit_price"] == " 2.49"
    assert row["tax_5_percent"] is None and row["total"] is None and row["date"] is None
    assert row["time"] == "7pm" and row["payment_method"] == " "


def test_csv_reader_rejects_a_header_of_other_width(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text("a,b,c\n1,2,3\n")
    with pytest.raises(ExtractFileError):
        read_sales_csv(spark, str(path)).collect()


def test_layers(golden):
    wh, _ = golden
    staging = wh.read("staging", "sales_data")
    assert sorted(r[0] for r in staging.select("invoice_id").collect()) == [f"INV-00{i}" for i in range(1, 8)] + [
        "INV-010"
    ]
    customers = {r["customer_id"]: f"{r['gender']} {r['customer_type']}" for r in wh.read("nds", "nds_customers").collect()}
    assert customers == {1: "Female Member", 2: "Female Normal", 3: "Male Member", 4: "Male Normal"}
    products = wh.read("nds", "nds_products")
    assert products.count() == 6
    assert products.where((F.col("product_line") == "Books") & (F.col("unit_price") == _d("12.35"))).count() == 1
    assert wh.read("nds", "nds_branches").count() == 3 and wh.read("nds", "nds_dates").count() == 7
    fact = {r["invoice_id"]: r for r in wh.read("dds", "fact_sales").collect()}
    assert sorted(fact) == [f"INV-00{i}" for i in range(1, 8)]
    assert [fact[f"INV-00{i}"]["total"] for i in range(1, 8)] == [
        _d(x) for x in ("10.61", "31.82", "42.00", "42.00", "1049.90", "105.00", "-5.25")
    ]
    assert [fact[f"INV-00{i}"]["gross_income"] for i in range(1, 8)] == [
        _d(x) for x in ("0.51", "1.52", "2.00", "2.00", "50.00", "5.00", "-0.25")
    ]
    unmatched = unmatched_sales(staging, wh.read("nds", "nds_products")).collect()
    assert [(r["invoice_id"], r["unit_price"]) for r in unmatched] == [("INV-010", _d("12.345"))]


def test_audit(golden):
    _, audit = golden
    got = {r["check_name"]: (r["check_id"], r["check_result"], r["row_count"]) for r in audit.collect()}
    assert got == {
        "Check NULL invoice_id": (1, "PASS", 0),
        "Check Duplicate invoice_id": (2, "PASS", 0),
        "Check Negative Total": (3, "FAIL", 1),
    }


def test_dashboard_reports(golden):
    wh, _ = golden
    star = B.read_star_view(wh)
    a1 = {(r[0], r[1]): r[2] for r in R.sales_by_city_payment(star).collect()}
    assert a1 == {("Alden", "Card"): _d("31.82"), ("Alden", "Cash"): _d("115.61"), ("Brook", "Cash"): _d("42.00"),
                  ("Brook", "Wallet"): _d("42.00"), ("Corby", "Card"): _d("1049.90"), ("Corby", "Cash"): _d("-5.25")}
    a2 = {(r[0], r[1]): r[2] for r in R.sales_by_branch(star).collect()}
    assert a2 == {("Alden", "A"): _d("147.43"), ("Brook", "B"): _d("84.00"), ("Corby", "C"): _d("1044.65")}
    a3 = {r[0]: (r[1], r[2]) for r in R.total_single_value(star).collect()}
    assert a3 == {"Brook": (_d("42.00"), False), "Alden": (None, True), "Corby": (None, True)}
    a4 = {(r[0], r[1]): r[2] for r in R.avg_sale_by_day(star).collect()}
    assert a4 == {(1, 5): 49.14333333333334, (1, 6): 42.0, (1, 7): 42.0, (2, 11): 1049.9, (3, 29): -5.25}
    w1 = {(r[0], r[1]): (r[3], r[4]) for r in R.daily_extremes(R.avg_sale_by_day(star)).collect()}
    assert w1 == {(1, 5): (False, True), (1, 6): (True, False), (1, 7): (True, False), (2, 11): (True, True),
                  (3, 29): (True, True)}
    a5 = {r[0]: (r[1], r[2], r[3]) for r in R.rating_by_product_line(star, 1).collect()}
    assert a5 == {"Books": (1, 8.05, _d("16.1")), "Games": (1, 5.166666666666667, _d("15.5"))}
    a6 = {r[0]: (r[1], r[2]) for r in R.segment_sales_by_product_line(star, 4).collect()}
    assert a6 == {"Books": (4, _d("31.82")), "Games": (4, _d("147.00"))}
    ordered = [(r[0], r[1]) for r in R.rating_order(R.rating_by_product_line(star, 1)).orderBy("position").collect()]
    assert ordered == [(1, "Books"), (2, "Games")]


def test_second_run_gives_equal_tables(spark, tmp_path):
    counts = []
    for run in range(2):
        report = B.refresh_warehouse(spark, deliveries(spark, golden_lines()), str(tmp_path / f"run{run}"))
        counts.append(sorted(tuple(r) for r in report.collect()))
    assert counts[0] == counts[1]
    assert dict(counts[0])["fact_sales"] == 7 and dict(counts[0])["data_quality_log"] == 3


def test_csv_reader_pads_short_lines_and_rejects_long_ones(spark, tmp_path):
    header = ",".join(f"h{i}" for i in range(17))
    short = tmp_path / "short_line.csv"
    short.write_text(header + "\nX-1,A,Alden\n")
    row = read_sales_csv(spark, str(short)).collect()[0]
    assert row["invoice_id"] == "X-1" and row["city"] == "Alden" and row["rating"] is None
    long = tmp_path / "long_line.csv"
    long.write_text(header + "\n" + ",".join(str(i) for i in range(18)) + "\n")
    with pytest.raises(Exception, match="more than 17 fields"):
        read_sales_csv(spark, str(long)).collect()
