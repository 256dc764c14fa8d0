"""Runnable jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the delivery tables as ``<name>.parquet``.  Jobs that read
the warehouse share one build per session and state of the data folder: the first job that
needs a layer builds it (clean staging, normalized layer, star) into the
session's scratch folder, and later jobs read the stored tables, as reports
read a warehouse.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_date, parse_time, round_to, weekday_name
from tallyhouse.operators import dashboard as D
from tallyhouse.operators import reports as R
from tallyhouse.operators.cleaning import checked_lines, complete_rows, incomplete_lines, with_parsed
from tallyhouse.operators.normalize import unmatched_sales as unmatched
from tallyhouse.operators.quality import (
    DUPLICATE_CHECK,
    NEGATIVE_CHECK,
    NULL_CHECK,
    audit_trend as audit_trend_report,
    contradicting_amounts,
    count_check,
    quarantine_by_store,
    quality_report,
    raw_total,
    single_check,
)
from tallyhouse.operators.spelling import standardize_spellings as unified
from tallyhouse.plans import refresh as B
from tallyhouse.schemas import EXTRACT_COLUMNS, LAYERS, MEASURE_TYPES, TEXT_LIMITS
from tallyhouse.session import scratch_path
from tallyhouse.sources.extract import DELIVERY_TABLES, bind_by_position, distinct_lines, read_deliveries, read_table, table_state
from tallyhouse.sources.jdbc import staging_roundtrip
from tallyhouse.sources.store import Warehouse

_LOCK = threading.Lock()
_BUILDS: dict[tuple[str, str], tuple[str, Warehouse, set[str]]] = {}
_STAGES = ("staging", "nds", "dds")


def warehouse(spark: SparkSession, data_dir: str, upto: str = "dds") -> Warehouse:
    """The session's warehouse built from ``data_dir`` up to layer ``upto``.

    Layers are built on first use and shared by later jobs, so a job reading
    only the staging never waits for the star.  Once the delivery files have
    changed, the next job builds anew.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    with _LOCK:
        state = table_state(spark, data_dir, "extract_rows")
        if key not in _BUILDS or _BUILDS[key][0] != state:
            _BUILDS[key] = (state, B.open_warehouse(spark, scratch_path(spark, "warehouse")), set())
        _, wh, built = _BUILDS[key]
        steps = {
            "staging": lambda: B.load_staging(wh, read_deliveries(spark, data_dir)),
            "nds": lambda: B.normalize_layer(wh),
            "dds": lambda: B.star_layer(wh),
        }
        for stage in _STAGES[: _STAGES.index(upto) + 1]:
            if stage not in built:
                steps[stage]()
                built.add(stage)
        return wh


def _star(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The star view with only ``columns`` (all when none are named)."""
    return B.read_star_view(warehouse(spark, data_dir), list(columns) or None)


def star_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The built star view restricted to ``columns``, joining only the dimensions they need."""
    return _star(spark, data_dir, *columns)


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, "staging").read("staging", "sales_data")


# --- Loading ----------------------------------------------------------------


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the extract under the strict rules and list its faults; with any fault nothing is staged."""
    wh = B.open_warehouse(spark, scratch_path(spark, "strict-warehouse"))
    B.reset_warehouse(wh)
    return B.load_staging_strict(wh, bind_by_position(read_table(spark, data_dir, "extract_rows")))


def load_staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean staging: every line all layers accept, once per invoice id."""
    return _staging(spark, data_dir)


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines kept out of the clean staging, with their reasons."""
    return warehouse(spark, data_dir, "staging").read("staging", "quarantine")


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per delivery month and rule broken, to watch delivery quality.

    A line breaking several rules counts once under each.
    """
    quarantined = staging_quarantine(spark, data_dir)
    month = F.regexp_extract("file_name", r"/([0-9]{4}-[0-9]{2})/", 1)
    rules = F.explode(F.split(F.regexp_replace("reason", r"invoice_id on [0-9]+ lines", "invoice_id on several lines"),
                              "; "))
    return (
        quarantined.select(month.alias("delivery_month"), rules.alias("rule"))
        .groupBy("delivery_month", "rule")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def quarantine_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per branch folder and kind of reason, next to the branch's complete lines."""
    return quarantine_by_store(checked_lines(read_deliveries(spark, data_dir)).select("file_name", "reason"))


def append_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the correction deliveries to a clean staging as a whole, or list the faults that forbid it."""
    wh = warehouse(spark, data_dir, "staging").copy(scratch_path(spark, "append-warehouse"))
    return B.append_strict(wh, bind_by_position(read_table(spark, data_dir, "correction_rows")))


def append_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of the correction deliveries that the clean staging lacks, appended to a staging of their own."""
    wh = warehouse(spark, data_dir, "staging").copy(scratch_path(spark, "append-warehouse"))
    return B.append_new_sales(wh, read_deliveries(spark, data_dir, "correction_rows"))


def jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean staging written to a database table and read back in parallel date ranges.

    The database is an in-memory embedded Derby inside this Spark process; the
    rows read back are stored before the database goes away with the session.
    """
    url = f"jdbc:derby:memory:tallyhouse_{uuid.uuid4().hex};create=true"
    back = staging_roundtrip(_staging(spark, data_dir), url, "SALES_DATA")
    path = scratch_path(spark, "jdbc-readback")
    back.write.parquet(path)
    return spark.read.parquet(path)


# --- Line-level checks of the delivered extract ------------------------------


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = distinct_lines(read_deliveries(spark, data_dir).select("file_name", "line_no", "date"))
    d = parse_date("date")
    return lines.select(
        "file_name",
        "line_no",
        "date",
        d.alias("sale_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        weekday_name(d).alias("weekday"),
    )


def parse_sale_times(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = distinct_lines(read_deliveries(spark, data_dir).select("file_name", "line_no", "time"))
    return lines.select("file_name", "line_no", "time", parse_time("time").alias("sale_time"))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return incomplete_lines(read_deliveries(spark, data_dir))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of a complete line that a layer rejects for length or size, with the first such layer."""
    parsed = with_parsed(complete_rows(read_deliveries(spark, data_dir)))
    found = []
    for c, limits in TEXT_LIMITS.items():
        first = F.lit(None).cast("string")
        for layer, limit in reversed(list(zip(LAYERS, limits))):
            first = F.when(F.length(c) > limit, F.lit(layer)).otherwise(first)
        found.append(F.when(first.isNotNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                                         first.alias("first_layer"))))
    for c, (p, s) in MEASURE_TYPES.items():
        v = F.col(f"_p_{c}")
        found.append(F.when(v.isNotNull() & round_to(v, p, s).isNull(),
                            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                     F.lit("nds").alias("first_layer"))))
    exploded = parsed.select("file_name", "line_no", F.explode(F.array_compact(F.array(*found))).alias("v"))
    return distinct_lines(exploded.select("file_name", "line_no", "v.column_name", "v.value", "v.first_layer"))


def invoice_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice ids held by two or more complete lines, with row and distinct-row counts."""
    complete = complete_rows(read_deliveries(spark, data_dir))
    return (
        complete.groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(*[F.col(c) for c in EXTRACT_COLUMNS]).alias("distinct_rows"),
        )
        .where(F.col("rows") >= 2)
        .select("invoice_id", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"))
    )


def _extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "extract_rows").select("invoice_id", "total")
    return quality_report(rows, measure=raw_total("total"))


def null_invoice_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_check(read_table(spark, data_dir, "extract_rows"), NULL_CHECK, F.col("invoice_id").isNull())


def duplicate_invoice_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return single_check(_extract_report(spark, data_dir), DUPLICATE_CHECK)


def negative_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_check(read_table(spark, data_dir, "extract_rows"), NEGATIVE_CHECK, raw_total("total") < 0)


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three checks over the delivered lines in one pass."""
    return _extract_report(spark, data_dir).drop("check_order")


# --- Warehouse layers ---------------------------------------------------------


def normalize_nds(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, "nds").read("nds", "nds_sales")


def nds_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, "nds").read("nds", "nds_customers")


def nds_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, "nds").read("nds", "nds_products")


def nds_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, "nds").read("nds", "nds_branches")


def nds_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, "nds").read("nds", "nds_dates")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).read("dds", "dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).read("dds", "dim_product")


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).read("dds", "dim_branch")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).read("dds", "dim_date")


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).read("dds", "fact_sales")


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir)


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir, "nds")
    return unmatched(wh.read("staging", "sales_data"), wh.read("nds", "nds_products"))


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks on the normalized sales and append them to a copy of the given audit log."""
    wh = Warehouse(spark, scratch_path(spark, "audit-warehouse"))
    wh.append_audit_rows(read_table(spark, data_dir, "audit_log"))
    return B.audit(wh, warehouse(spark, data_dir, "nds").read("nds", "nds_sales"))


def audit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_trend_report(read_table(spark, data_dir, "audit_log"))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.refresh_warehouse(spark, read_deliveries(spark, data_dir), scratch_path(spark, "refresh-warehouse"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and money per layer: staging, normalized sales and fact."""
    wh = warehouse(spark, data_dir)
    staged_rows = wh.read("staging", "sales_data").count()
    layers = [
        ("staging", wh.read("staging", "sales_data")),
        ("nds", wh.read("nds", "nds_sales")),
        ("dds", wh.read("dds", "fact_sales")),
    ]
    parts = [
        df.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(round_to("total", 10, 2)), F.lit(0)).cast("decimal(20,2)").alias("total_cents"),
        ).select(F.lit(name).alias("layer"), "rows", "total_cents",
                 (F.lit(staged_rows) - F.col("rows")).cast("bigint").alias("unmatched"))
        for name, df in layers
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- Dashboard and reports ------------------------------------------------------


def sales_by_city_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_city_payment(_star(spark, data_dir, "city", "payment_method", "total"))


def sales_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_branch(_star(spark, data_dir, "city", "branch_code", "total"))


def total_single_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.total_single_value(_star(spark, data_dir, "city", "total"))


def avg_sale_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_sale_by_day(_star(spark, data_dir, "date", "total"))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_extremes(R.avg_sale_by_day(_star(spark, data_dir, "date", "total")))


def rating_by_product_line(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    return R.rating_by_product_line(_star(spark, data_dir, "month", "product_line", "rating"), month)


def segment_sales_by_product_line(spark: SparkSession, data_dir: str, customer_id: int = 4) -> DataFrame:
    return R.segment_sales_by_product_line(
        _star(spark, data_dir, "customer_id", "product_line", "total"), customer_id
    )


def rating_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_order(R.rating_by_product_line(_star(spark, data_dir, "month", "product_line", "rating"), 1))


def product_line_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_line_order(R.segment_sales_by_product_line(_star(spark, data_dir, "customer_id", "product_line", "total"), 4))


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.segment_labels(warehouse(spark, data_dir).read("dds", "dim_customer"))


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.month_labels(warehouse(spark, data_dir).read("dds", "dim_date"))


def formatted_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.formatted_measures(_star(spark, data_dir, "product_line", "rating", "quantity"))


def sale_date_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sale_date_buckets(_star(spark, data_dir, "invoice_id", "date", "time"))


def cross_filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales on each month's best day of the daily chart, in any year."""
    star = _star(spark, data_dir, "invoice_id", "date", "month", "day", "total")
    best = R.daily_extremes(R.avg_sale_by_day(star)).where("is_max")
    return R.cross_filter(star, best, ["month", "day"]).select("invoice_id", "month", "day", "total")


def normal_customer_sales(spark: SparkSession, data_dir: str, customer_type: str = "Normal") -> DataFrame:
    star = _star(spark, data_dir, "invoice_id", "customer_type", "gender", "product_line", "total")
    return R.filter_customer_type(star, customer_type).select(
        "invoice_id", "customer_type", "gender", "product_line", "total"
    )


def daily_sales_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_sales_by_branch(_star(spark, data_dir, "date", "branch_code", "city", "quantity", "total"))


def monthly_sales_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_sales_by_line(
        _star(spark, data_dir, "year", "month", "product_line", "quantity", "total", "gross_income", "rating")
    )


def payment_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payment_share_by_city(R.sales_by_city_payment(_star(spark, data_dir, "city", "payment_method", "total")))


def segment_product_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.segment_product_matrix(
        _star(spark, data_dir, "customer_id", "customer_type", "gender", "product_line", "total")
    )


def hourly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_sales_profile(_star(spark, data_dir, "date", "time", "total"))


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_sales(_star(spark, data_dir, "city", "date", "total"))


def running_sales_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.running_sales_by_branch(R.daily_sales_by_branch(_star(spark, data_dir, "date", "branch_code", "city", "quantity", "total")))


def top_product_lines_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_product_lines_by_city(_star(spark, data_dir, "city", "product_line", "total"))


def rating_by_branch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_by_branch_month(_star(spark, data_dir, "branch_code", "city", "year", "month", "rating"))


def return_share_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.return_share_by_line(_star(spark, data_dir, "product_line", "quantity", "total"))


def dashboard_data(spark: SparkSession, data_dir: str, month: int = 1, customer_id: int = 4) -> DataFrame:
    """One summary row per dashboard result: its name, row count and summed measure."""
    columns = ["city", "payment_method", "branch_code", "month", "day", "customer_id", "product_line", "total", "rating"]
    return D.dashboard_totals(D.dashboard(_star(spark, data_dir, *columns), month, customer_id))


def linked_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five reports in which what is selected in one filters all others."""
    return D.linked_dashboard(_star(spark, data_dir, *D.LINKED_KEYS, "total", "rating"))


def standardize_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean staging with one spelling for each value; normalized layer and star are rebuilt from it."""
    wh = warehouse(spark, data_dir, "staging").copy(scratch_path(spark, "unified-warehouse"))
    staged = {"sales_data": unified(wh.read("staging", "sales_data")), "quarantine": wh.read("staging", "quarantine")}
    wh.replace_layer("staging", staged)
    B.normalize_layer(wh)
    B.star_layer(wh)
    return wh.read("staging", "sales_data")


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered amounts, of either delivery table, that contradict the line's own price and quantity."""
    extract, resent = (read_deliveries(spark, data_dir, name) for name in DELIVERY_TABLES)
    return contradicting_amounts(extract.unionByName(resent))
