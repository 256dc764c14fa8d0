"""The warehouse build: reset, load staging, normalize, audit, build the star.

Each stage replaces its whole layer: tables are written to a new version,
their keys are checked on what was written, and only then is the version
published.  A failed check leaves the previous layer readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.parsing import missing_count
from tallyhouse.operators.cleaning import (
    checked_lines,
    complete_rows,
    invoice_faults,
    repeated_ids,
    staged_columns,
    staged_rows,
    value_faults,
)
from tallyhouse.operators.dashboard import SUMMARY_KEYS, changed_summary
from tallyhouse.operators.keys import ConstraintViolation, key_violations, orphan_rows, require_empty
from tallyhouse.operators.normalize import normalize
from tallyhouse.operators.quality import log_rows, quality_report
from tallyhouse.operators.star import build_star, fact_rows, new_dimension_rows, star_view
from tallyhouse.schemas import (
    DELIVERY_COLUMNS,
    EXTRACT_COLUMNS,
    QUARANTINE_COLUMNS,
    STAGING_SCHEMA,
    WAREHOUSE_SCHEMAS,
    extract_text_schema,
)
from tallyhouse.session import scratch_path
from tallyhouse.sources.extract import distinct_lines
from tallyhouse.sources.store import Change, Warehouse

NDS_ENTITIES = {
    "nds_customers": ("customer_id", ["customer_type", "gender"]),
    "nds_products": ("product_id", ["product_line", "unit_price"]),
    "nds_branches": ("branch_id", ["branch_code", "city"]),
    "nds_dates": ("date_id", ["full_date"]),
}
DDS_DIMENSIONS = {
    "dim_customer": ("customer_id", ["customer_type", "gender"]),
    "dim_product": ("product_id", ["product_line", "unit_price"]),
    "dim_branch": ("branch_id", ["branch_code", "city"]),
    "dim_date": ("date_id", ["date"]),
}
# How the large tables are divided: sales and their summary by month, the fact
# by runs of 32 date ids, which are given in the order of the dates.
TABLE_PARTS = {
    "sales_data": "year * 100 + month", "fact_sales": "date_id div 32", "dashboard_summary": "year(date) * 100 + month(date)",
}
TABLE_ORDER = [
    ("staging", "sales_data"),
    ("nds", "nds_customers"),
    ("nds", "nds_products"),
    ("nds", "nds_branches"),
    ("nds", "nds_dates"),
    ("nds", "nds_sales"),
    ("dds", "dim_customer"),
    ("dds", "dim_product"),
    ("dds", "dim_branch"),
    ("dds", "dim_date"),
    ("dds", "fact_sales"),
]


def _check_staging(tables: dict[str, DataFrame]) -> None:
    require_empty(key_violations(tables["sales_data"], ["invoice_id"]), "sales_data primary key")


def _check_entities(entities: dict[str, tuple[str, list[str]]], fact_name: str):
    """All key rules of a layer as one job: ids, natural keys, the fact's key and its foreign keys."""

    def check(tables: dict[str, DataFrame]) -> None:
        found = []
        for name, (id_col, natural) in entities.items():
            found.append((f"{name} primary key", key_violations(tables[name], [id_col])))
            found.append((f"{name} unique key", key_violations(tables[name], natural, primary=False)))
        fact = tables[fact_name]
        found.append((f"{fact_name} primary key", key_violations(fact, ["invoice_id"])))
        for name, (id_col, _) in entities.items():
            found.append((f"{fact_name}.{id_col} foreign key", orphan_rows(fact, tables[name], id_col)))
        counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(rule).alias("rule"), "n") for rule, df in found]
        union = counts[0]
        for c in counts[1:]:
            union = union.unionByName(c)
        broken = [f"{r['rule']} ({r['n']} violations)" for r in union.where("n > 0").collect()]
        if broken:
            raise ConstraintViolation("; ".join(broken))

    return check


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, TABLE_PARTS)


def empty_staging(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STAGING_SCHEMA)


def reset_warehouse(wh: Warehouse) -> None:
    """Empty every layer and the audit log; the empty tables keep their types."""
    spark = wh.spark

    def empty(name: str) -> DataFrame:
        return spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])

    wh.replace_layer("staging", {"sales_data": empty_staging(spark),
                                 "quarantine": spark.createDataFrame([], checked_lines_schema(spark))})
    wh.replace_layer("nds", {name: empty(name) for name in list(NDS_ENTITIES) + ["nds_sales"]})
    wh.replace_layer("dds", {name: empty(name) for name in list(DDS_DIMENSIONS) + ["fact_sales"]})
    wh.reset_audit_log()


def checked_lines_schema(spark: SparkSession) -> T.StructType:
    """Schema of the quarantine table: delivery columns, raw cells and reason."""
    fields = list(extract_text_schema(with_delivery=True).fields) + [T.StructField("reason", T.StringType())]
    by_name = {f.name: f for f in fields}
    return T.StructType([by_name[c] for c in QUARANTINE_COLUMNS])


def load_staging(wh: Warehouse, extract: DataFrame) -> dict[str, DataFrame]:
    """Stage every line that all layers accept; quarantine the other complete lines.

    Both tables are made from the delivery itself: judging a line twice costs
    less than keeping all checked lines on disk in between.
    """
    checked = checked_lines(extract)
    staged = staged_columns(checked.where(F.col("reason") == ""))
    quarantined = checked.where(F.col("reason") != "").select(*DELIVERY_COLUMNS, *EXTRACT_COLUMNS, "reason")
    return wh.replace_layer("staging", {"sales_data": staged, "quarantine": quarantined}, validate=_check_staging)


def _stored(wh: Warehouse, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(wh.spark, name)
    df.write.parquet(path)
    return wh.spark.read.parquet(path)


def load_staging_strict(wh: Warehouse, extract: DataFrame) -> DataFrame:
    """Stage all complete rows if none has a fault, else nothing; returns the faults.

    (file_name, line_no, column_name, fault); rows delivered twice repeat their
    invoice id.
    """
    rows = complete_rows(extract)
    found = value_faults(rows).unionByName(invoice_faults(rows, repeated_ids(rows), "repeated"))
    faults = _stored(wh, found.distinct(), "faults")
    if faults.isEmpty():
        quarantined = wh.spark.createDataFrame([], checked_lines_schema(wh.spark))
        wh.replace_layer("staging", {"sales_data": staged_rows(rows), "quarantine": quarantined}, validate=_check_staging)
    return faults


def append_strict(wh: Warehouse, delivery: DataFrame) -> DataFrame:
    """Append all complete lines of a later delivery if none has a fault, else nothing; returns the faults.

    Besides the faults of a strict load, an invoice id may be 'already staged'.
    """
    rows = distinct_lines(complete_rows(delivery))
    found = value_faults(rows).unionByName(invoice_faults(rows, repeated_ids(rows), "repeated"))
    known = invoice_faults(rows, wh.read("staging", "sales_data"), "already staged")
    faults = _stored(wh, found.unionByName(known).distinct(), "faults")
    if faults.isEmpty():
        wh.change("staging", {"sales_data": staged_rows(rows)})
    return faults


def append_new_sales(wh: Warehouse, delivery: DataFrame) -> DataFrame:
    """Append the valid sales of a later delivery that staging does not hold yet; returns them.

    Every other line goes to the quarantine with each reason: missing cells,
    the rules of the clean staging, or an invoice id that is already staged.
    Only new rows are written.
    """
    checked = checked_lines(delivery)
    staged = wh.read("staging", "sales_data").select("invoice_id").withColumn("_staged", F.lit("invoice_id already staged"))
    judged = checked.join(staged, "invoice_id", "left")
    reason = F.concat_ws("; ", F.when(F.col("reason") != "", F.col("reason")), F.col("_staged"))
    judged = _stored(wh, judged.withColumn("reason", reason), "judged")
    new = _stored(wh, staged_columns(judged.where("reason = ''")), "new-sales")
    refused = judged.where("reason <> ''").select(*DELIVERY_COLUMNS, *EXTRACT_COLUMNS, "reason")
    incomplete = distinct_lines(delivery.where(missing_count(EXTRACT_COLUMNS) > 0)).withColumn("reason", F.lit("missing cells"))
    wh.change("staging", {"sales_data": new, "quarantine": refused.unionByName(incomplete.select(*refused.columns))})
    return new


def normalize_layer(wh: Warehouse) -> dict[str, DataFrame]:
    nds = normalize(wh.read("staging", "sales_data"))
    return wh.replace_layer("nds", nds, validate=_check_entities(NDS_ENTITIES, "nds_sales"))


def audit(wh: Warehouse, sales: DataFrame | None = None) -> DataFrame:
    """Run the three checks on the normalized sales (those of ``wh`` by default) and append them to its audit log."""
    report = quality_report(wh.read("nds", "nds_sales") if sales is None else sales)
    rows = log_rows(report, wh.read_audit_log())
    collected = rows.collect()
    table = wh.spark.createDataFrame(collected, rows.schema)
    wh.append_audit_rows(table)
    return table.select("check_id", "check_name", "check_description", "check_result", "row_count")


def star_layer(wh: Warehouse) -> dict[str, DataFrame]:
    nds = {name: wh.read("nds", name) for name in list(NDS_ENTITIES) + ["nds_sales"]}
    return wh.replace_layer("dds", build_star(nds), validate=_check_entities(DDS_DIMENSIONS, "fact_sales"))


def correct_staging(wh: Warehouse, sales: DataFrame, refused: DataFrame) -> None:
    """Put ``sales``, one row an invoice id, in the place of the staged ones with their ids, and add the ``refused`` lines to the quarantine.

    Only the months that lose or get a sale are written again.
    """
    sales = _stored(wh, sales, "corrected")
    require_empty(key_violations(sales, ["invoice_id"]), "corrected sales primary key")
    wh.change("staging", {"quarantine": refused}, {"sales_data": Change(sales, sales, ["invoice_id"])})


def update_star(wh: Warehouse, sales: DataFrame) -> None:
    """Bring the star up to date with changed or new ``sales``, one staging row an invoice id.

    Every dimension row keeps its id, so saved filters stay right; members that
    are new get ids after the largest.  Fact rows of other sales stay as they
    are, and only the parts of the fact that lose or get a row are written again.
    """
    sales = _stored(wh, sales, "changed-sales")
    star = read_star(wh)
    added = {name: _stored(wh, rows, name) for name, rows in new_dimension_rows(star, sales).items()}
    dims = {name: star[name].unionByName(rows) for name, rows in added.items()}
    fact = _stored(wh, fact_rows(sales, dims), "changed-facts")

    def check(tables: dict[str, DataFrame]) -> None:
        _check_entities(DDS_DIMENSIONS, "fact_sales")({**tables, "fact_sales": fact})

    wh.change("dds", added, {"fact_sales": Change(fact, sales, ["invoice_id"])}, validate=check)


def update_summary(wh: Warehouse, sales: DataFrame) -> None:
    """Bring the star and the dashboard summary that is kept in ``wh`` up to date with changed or new ``sales``.

    Only the summary rows whose sales changed are computed again, from their old
    values and the changed sales.
    """
    sales = _stored(wh, sales, "changed-sales")

    def view() -> DataFrame:
        star = read_star(wh)
        return star_view({**star, "fact_sales": star["fact_sales"].join(sales.select("invoice_id"), "invoice_id", "left_semi")})

    before = view()
    update_star(wh, sales)
    keys, rows = changed_summary(wh.read("marts", "dashboard_summary"), before, view())
    change = Change(_stored(wh, rows, "summary-rows"), _stored(wh, keys, "summary-keys"), SUMMARY_KEYS)
    wh.change("marts", {}, {"dashboard_summary": change})


def read_star(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read("dds", name) for name in list(DDS_DIMENSIONS) + ["fact_sales"]}


def read_star_view(wh: Warehouse, columns: list[str] | None = None) -> DataFrame:
    return star_view(read_star(wh), columns)


def table_counts(wh: Warehouse) -> DataFrame:
    """(table_name, row_count) of the eleven warehouse tables and the audit log."""
    tables = [(name, wh.read(layer, name)) for layer, name in TABLE_ORDER]
    tables.append(("data_quality_log", wh.read_audit_log()))
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables
    ]
    union = counts[0]
    for df in counts[1:]:
        union = union.unionByName(df)
    return union


def refresh_warehouse(spark: SparkSession, extract: DataFrame, root: str) -> DataFrame:
    """Rebuild the whole warehouse in stage order and report every table's row count."""
    wh = open_warehouse(spark, root)
    reset_warehouse(wh)
    load_staging(wh, extract)
    normalize_layer(wh)
    audit(wh)
    star_layer(wh)
    return table_counts(wh)
