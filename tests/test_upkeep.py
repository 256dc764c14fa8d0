"""Keeping the warehouse up to date: whole changes, untouched files, lasting ids, one spelling, and the dashboard's totals."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import deliveries, sale
from tallyhouse.operators.cleaning import clean_staging
from tallyhouse.operators.reports import formatted_measures, product_line_order
from tallyhouse.operators.spelling import standardize_spellings
from tallyhouse.plans import refresh as B


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    wh = B.open_warehouse(spark, str(tmp_path_factory.mktemp("upkeep")))
    lines = [
        sale(invoice_id="jan", date="1/5/2019"),
        sale(invoice_id="feb", date="2/5/2019", product_line="Tools", unit_price="5.00"),
        sale(invoice_id="mar", date="3/5/2019", customer_type="Normal", gender="Male"),
    ]
    B.load_staging(wh, deliveries(spark, lines))
    B.normalize_layer(wh)
    B.star_layer(wh)
    return wh


def corrected(spark, *cells):
    return clean_staging(deliveries(spark, list(cells), file_name="corrections/1", received=dt.datetime(2019, 5, 1)))


def files_of(wh, layer, name):
    return set(wh.read(layer, name).inputFiles())


def test_a_correction_rewrites_only_the_months_it_touches(spark, built, tmp_path):
    wh = built.copy(str(tmp_path))
    before = files_of(wh, "staging", "sales_data")
    assert before == files_of(built, "staging", "sales_data") and len(before) == 3
    moved = corrected(spark, sale(invoice_id="feb", date="1/9/2019"), sale(invoice_id="new", date="6/1/2019"))
    B.correct_staging(wh, moved, wh.read("staging", "quarantine").limit(0))
    staged = {r["invoice_id"]: r["date"].month for r in wh.read("staging", "sales_data").collect()}
    assert staged == {"jan": 1, "feb": 1, "mar": 3, "new": 6}
    assert [f for f in before & files_of(wh, "staging", "sales_data")] == [f for f in before if "part=201903" in f]
    assert files_of(built, "staging", "sales_data") == before


def test_a_change_that_fails_halfway_leaves_everything_as_it_was(spark, built, tmp_path):
    wh = built.copy(str(tmp_path))
    new = corrected(spark, sale(invoice_id="new"))
    broken = wh.read("staging", "quarantine").limit(0).unionByName(
        deliveries(spark, [sale()]).withColumn("reason", F.raise_error(F.lit("disk gone")).cast("string")))
    with pytest.raises(Exception, match="disk gone"):
        wh.change("staging", {"sales_data": new, "quarantine": broken})
    for reader in (wh, B.open_warehouse(spark, str(tmp_path))):
        assert reader.read("staging", "sales_data").count() == 3 and reader.read("staging", "quarantine").count() == 0


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_the_star_is_updated_without_renumbering(spark, built, tmp_path):
    wh = built.copy(str(tmp_path))
    changes = corrected(
        spark, sale(invoice_id="feb", date="2/5/2019", product_line="Art", rating="3.0"), sale(invoice_id="new", date="1/1/2019", city="Aaa"),
        sale(invoice_id="jan", unit_price="12.345"),
    )
    before = {name: rows(df) for name, df in B.read_star(wh).items()}
    B.update_star(wh, changes)
    after = {name: rows(df) for name, df in B.read_star(wh).items()}
    for name in B.DDS_DIMENSIONS:  # old members keep their ids, also those without a sale; new ones follow
        assert after[name][: len(before[name])] == before[name]
        assert [r[0] for r in after[name]] == list(range(1, len(after[name]) + 1))
    assert [r[1:] for r in after["dim_product"]] == [("Books", Decimal("10.10")), ("Tools", Decimal("5.00")), ("Art", Decimal("10.10")), ("Books", Decimal("12.35"))]
    assert {r[0] for r in after["fact_sales"]} == {"feb", "mar", "new"}
    assert [r for r in after["fact_sales"] if r[0] == "mar"] == [r for r in before["fact_sales"] if r[0] == "mar"]
    files = files_of(wh, "dds", "fact_sales")
    B.update_star(wh, changes)
    assert {name: rows(df) for name, df in B.read_star(wh).items()} == after and len(files_of(wh, "dds", "fact_sales")) == len(files)


def test_most_used_spelling_wins(spark):
    types = ["member", " Member", "Member", "Member ", "MEMBER", "Member", "F", "Normal", "normal"]
    staging = clean_staging(deliveries(spark, [sale(invoice_id=str(i), customer_type=t, city="ÉLAN" if i else "Élan") for i, t in enumerate(types)]))
    once = standardize_spellings(staging)
    assert {int(r["invoice_id"]): r["customer_type"] for r in once.collect()} == {**dict.fromkeys(range(6), "Member"), 6: "F", 7: "Normal", 8: "Normal"}
    assert {r["city"] for r in once.collect()} == {"ÉLAN"} and once.columns == staging.columns
    assert rows(standardize_spellings(once)) == rows(once)


@pytest.fixture(scope="module")
def star(spark):
    names = "customer_type string, gender string, product_line string, branch_code string, city string, payment_method string, month int, day int, customer_id long, quantity int, total decimal(10,2), rating decimal(3,1)"
    sales = [
        ("Normal", "Male", "Books", "A", "Alden", "Cash", 1, 5, 4, 1, 10, 8), ("Normal", "Male", "Books", "A", "Alden", "Card", 1, 5, 4, 2, 30, 6),
        ("Member", "Female", "Tools", "B", "Alden", "Cash", 1, 6, 1, 1, 8, 5), ("Member", "Female", "Books", "B", "Alden", "Cash", 2, 1, 1, 1200, 2, 9),
    ]
    return spark.createDataFrame([(*s[:10], Decimal(s[10]), Decimal(s[11])) for s in sales], names)


def test_display_values_and_russian_order(spark, star):
    shown = {r["product_line"]: (r["rating_text"], r["quantity_text"]) for r in formatted_measures(star).collect()}
    assert shown == {"Books": ("7.7", "1,203.00"), "Tools": ("5.0", "1.00")}
    lines = ["ёж", "Жук", "еж", "Ель", "apple", "яма", "Zoo"]
    ordered = product_line_order(spark.createDataFrame([(x,) for x in lines], "product_line string")).collect()
    assert [r["product_line"] for r in sorted(ordered, key=lambda r: r["position"]) if r["product_line"] not in ("apple", "Zoo")] == ["еж", "ёж", "Ель", "Жук", "яма"]
