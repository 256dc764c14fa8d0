"""Large CSV files read by many tasks, against Python's own reader."""

import csv
import random

import pytest

from tallyhouse.sources.extract import ExtractFileError, csv_records, read_csv_deliveries, read_sales_csv


# Made-up cells with every character that matters to the format.
def cell(r):
    return "".join(r.choices(["a", "Ö", " ", ",", '"', "\n", "\r\n", "\n\n", "x1"], k=r.randrange(1, 6))) + "."


@pytest.fixture
def small_pieces(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_is_read_in_pieces_that_cut_through_cells(spark, tmp_path, small_pieces, end):
    r = random.Random(len(end))
    rows = {}
    for name in ("one", "two"):
        rows[name] = [[cell(r) if r.random() < 0.2 else f"{name}{i}" for _ in range(17)] for i in range(120)]
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=end)
            writer.writerow(['a header "cell"\nof two lines', *[f"c{i}" for i in range(16)]])
            writer.writerows(rows[name])
            file.write(end)
    found = read_csv_deliveries(spark, f"{tmp_path}/*.csv")
    assert csv_records(spark, f"{tmp_path}/one.csv").rdd.getNumPartitions() > 10
    for name, expected in rows.items():
        got = found.where(found["file_name"].endswith(f"{name}.csv")).orderBy("line_no").collect()
        assert [list(g)[3:] for g in got] == expected
        assert len({g["line_no"] for g in got}) == len(expected) and all(g["received_at"] for g in got)


def test_a_cell_that_is_never_closed_fails(spark, tmp_path):
    header = ",".join(f"c{i}" for i in range(17))
    (tmp_path / "open.csv").write_text(f'{header}\na,"b,c\nd\n')
    with pytest.raises(Exception, match="never closed"):
        read_sales_csv(spark, str(tmp_path / "open.csv")).collect()
    (tmp_path / "empty.csv").write_text(f"{header}\n")
    assert read_sales_csv(spark, str(tmp_path / "empty.csv")).count() == 0
    (tmp_path / "narrow.csv").write_text('"a\n,b",c\n')
    with pytest.raises(ExtractFileError, match="2 columns"):
        read_sales_csv(spark, str(tmp_path / "narrow.csv"))
