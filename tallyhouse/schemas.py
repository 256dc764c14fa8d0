"""The sales data model: column lists, types and the limits of each layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 columns of a delivered sales extract, in file order.  Files are bound
# by position, whatever their header says.
EXTRACT_COLUMNS = [
    "invoice_id",
    "branch",
    "city",
    "customer_type",
    "gender",
    "product_line",
    "unit_price",
    "quantity",
    "tax_5_percent",
    "total",
    "date",
    "time",
    "payment_method",
    "cogs",
    "gross_margin_percentage",
    "gross_income",
    "rating",
]

# Columns that describe where an extract line came from.
DELIVERY_COLUMNS = ["file_name", "line_no", "received_at"]

# Cell texts that count as a missing value (the default NA tokens of the pandas
# CSV reader).  Matched exactly and case-sensitively; a single space is not
# missing.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

LAYERS = ("staging", "nds", "dds")

# Maximum text length per column in each layer (staging, nds, dds).
TEXT_LIMITS = {
    "invoice_id": (50, 20, 20),
    "branch": (5, 10, 1),
    "city": (50, 50, 50),
    "customer_type": (50, 20, 20),
    "gender": (10, 10, 10),
    "product_line": (100, 100, 50),
    "payment_method": (50, 20, 20),
}

# Fixed-point type of each measure from the normalized layer on.
MEASURE_TYPES = {
    "unit_price": (10, 2),
    "tax_5_percent": (10, 2),
    "total": (10, 2),
    "cogs": (10, 2),
    "gross_margin_percentage": (5, 2),
    "gross_income": (10, 2),
    "rating": (3, 1),
}

MONEY = T.DecimalType(10, 2)
RAW_NUMBER = T.DecimalType(38, 18)
SUM_MONEY = T.DecimalType(20, 2)

DECIMAL_COLUMNS = [
    "unit_price",
    "tax_5_percent",
    "total",
    "cogs",
    "gross_margin_percentage",
    "gross_income",
    "rating",
]

# Typed staging table, one row per sale.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("unit_price", RAW_NUMBER),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("tax_5_percent", RAW_NUMBER),
        T.StructField("total", RAW_NUMBER),
        T.StructField("date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("cogs", RAW_NUMBER),
        T.StructField("gross_margin_percentage", RAW_NUMBER),
        T.StructField("gross_income", RAW_NUMBER),
        T.StructField("rating", RAW_NUMBER),
    ]
)
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

NDS_SALES_COLUMNS = [
    "invoice_id",
    "customer_id",
    "product_id",
    "branch_id",
    "date_id",
    "time",
    "quantity",
    "tax_5_percent",
    "total",
    "payment_method",
    "cogs",
    "gross_margin_percentage",
    "gross_income",
    "rating",
]

FACT_COLUMNS = [
    "invoice_id",
    "customer_id",
    "product_id",
    "branch_id",
    "date_id",
    "time",
    "quantity",
    "total",
    "tax_5_percent",
    "gross_income",
    "cogs",
    "rating",
    "payment_method",
]

STAR_COLUMNS = FACT_COLUMNS + [
    "customer_type",
    "gender",
    "product_line",
    "unit_price",
    "branch_code",
    "city",
    "date",
    "day",
    "month",
    "year",
    "weekday",
]

QUARANTINE_COLUMNS = DELIVERY_COLUMNS + EXTRACT_COLUMNS + ["reason"]

AUDIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("check_description", T.StringType()),
        T.StructField("check_result", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("check_timestamp", T.TimestampNTZType()),
    ]
)


def extract_text_schema(with_delivery: bool = False) -> T.StructType:
    """All-text schema of an extract file (optionally with delivery columns)."""
    fields = [T.StructField(c, T.StringType()) for c in EXTRACT_COLUMNS]
    if with_delivery:
        fields = [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("received_at", T.TimestampNTZType()),
        ] + fields
    return T.StructType(fields)


def layer_limit(column: str, layers: tuple[str, ...] = LAYERS) -> int:
    """Tightest text limit of ``column`` over the given layers."""
    limits = TEXT_LIMITS[column]
    return min(limits[LAYERS.index(layer)] for layer in layers)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_ID = T.LongType()
_TEXT = T.StringType()
_INT = T.IntegerType()

# Typed schemas of the normalized layer and the star.
WAREHOUSE_SCHEMAS = {
    "nds_customers": _struct(("customer_id", _ID), ("customer_type", _TEXT), ("gender", _TEXT)),
    "nds_products": _struct(("product_id", _ID), ("product_line", _TEXT), ("unit_price", MONEY)),
    "nds_branches": _struct(("branch_id", _ID), ("branch_code", _TEXT), ("city", _TEXT)),
    "nds_dates": _struct(
        ("date_id", _ID), ("full_date", T.DateType()), ("day", _INT), ("month", _INT), ("year", _INT),
        ("weekday", _TEXT),
    ),
    "nds_sales": _struct(
        ("invoice_id", _TEXT), ("customer_id", _ID), ("product_id", _ID), ("branch_id", _ID), ("date_id", _ID),
        ("time", _TEXT), ("quantity", _INT), ("tax_5_percent", MONEY), ("total", MONEY), ("payment_method", _TEXT),
        ("cogs", MONEY), ("gross_margin_percentage", T.DecimalType(5, 2)), ("gross_income", MONEY),
        ("rating", T.DecimalType(3, 1)),
    ),
    "dim_customer": _struct(("customer_id", _ID), ("customer_type", _TEXT), ("gender", _TEXT)),
    "dim_product": _struct(("product_id", _ID), ("product_line", _TEXT), ("unit_price", MONEY)),
    "dim_branch": _struct(("branch_id", _ID), ("branch_code", _TEXT), ("city", _TEXT)),
    "dim_date": _struct(
        ("date_id", _ID), ("date", T.DateType()), ("day", _INT), ("month", _INT), ("year", _INT), ("weekday", _TEXT),
    ),
    "fact_sales": _struct(
        ("invoice_id", _TEXT), ("customer_id", _ID), ("product_id", _ID), ("branch_id", _ID), ("date_id", _ID),
        ("time", _TEXT), ("quantity", _INT), ("total", MONEY), ("tax_5_percent", MONEY), ("gross_income", MONEY),
        ("cogs", MONEY), ("rating", T.DecimalType(3, 1)), ("payment_method", _TEXT),
    ),
}
