"""Builders of small delivery tables for tests."""

from __future__ import annotations

import datetime as dt

from tallyhouse.schemas import EXTRACT_COLUMNS, extract_text_schema

# The ten-line golden extract: made-up sales, with one incomplete line
# (empty rating), one 'NA' city, a price in fractions of a cent, a return,
# the same day in two years and both zero-padded and unpadded dates.
GOLDEN_CSV = """id,br,town,kind,sex,line,price,qty,tax,sum,day,clock,pay,cost,margin,income,score
INV-001,A,Alden,Member,Female,Books,10.10,1,0.505,10.605,1/5/2019,13:08,Cash,10.10,4.761904762,0.505,9.1
INV-002,A,Alden,Normal,Male,Books,10.10,3,1.515,31.815,01/05/2019,9:05,Card,30.30,4.761904762,1.515,7.0
INV-003,B,Brook,Normal,Male,Games,20.00,2,2.00,42.00,1/6/2019,10:30,Cash,40.00,4.761904762,2.00,5.5
INV-004,B,Brook,Member,Male,Games,20.00,2,2.00,42.00,1/7/2019,20:59,Wallet,40.00,4.761904762,2.00,6.0
INV-005,C,Corby,Normal,Female,Tools,99.99,10,49.995,1049.895,2/11/2019,0:00,Card,999.90,4.761904762,49.995,10.0
INV-006,A,Alden,Normal,Male,Games,25.00,4,5.00,105.00,1/5/2020,12:00,Cash,100.00,4.761904762,5.00,4.0
INV-007,C,Corby,Member,Female,Tools,5.00,-1,-0.25,-5.25,3/29/2019,15:45,Cash,-5.00,4.761904762,-0.25,8.2
INV-008,A,Alden,Member,Female,Books,10.10,1,0.505,10.605,1/8/2019,11:00,Cash,10.10,4.761904762,0.505,
INV-009,B,NA,Normal,Male,Books,10.10,1,0.505,10.605,1/8/2019,11:00,Cash,10.10,4.761904762,0.505,5.0
INV-010,B,Brook,Normal,Male,Books,12.345,2,1.2345,25.9245,2/12/2019,14:10,Card,24.69,4.761904762,1.2345,6.6
"""

_RECEIVED = dt.datetime(2019, 4, 1, 8, 0)


def golden_lines() -> list[list[str | None]]:
    out = []
    for line in GOLDEN_CSV.strip().splitlines()[1:]:
        cells = line.split(",")
        out.append([c if c != "" else None for c in cells])
    return out


def deliveries(spark, cell_rows, file_name="landing/2019-03/branch_A00/extract_000.csv", received=_RECEIVED,
               start_line=2):
    """A delivery table: each row of 17 cells becomes a line of one file."""
    rows = [(file_name, start_line + i, received, *cells) for i, cells in enumerate(cell_rows)]
    return spark.createDataFrame(rows, extract_text_schema(with_delivery=True))


def sale(**overrides) -> list[str | None]:
    """17 cells of one made-up, valid sale; keyword arguments replace cells."""
    base = {
        "invoice_id": "100-00-0001",
        "branch": "A",
        "city": "Alden",
        "customer_type": "Member",
        "gender": "Female",
        "product_line": "Books",
        "unit_price": "10.10",
        "quantity": "1",
        "tax_5_percent": "0.505",
        "total": "10.605",
        "date": "1/5/2019",
        "time": "13:08",
        "payment_method": "Cash",
        "cogs": "10.10",
        "gross_margin_percentage": "4.761904762",
        "gross_income": "0.505",
        "rating": "9.1",
    }
    base.update(overrides)
    return [base[c] for c in EXTRACT_COLUMNS]
