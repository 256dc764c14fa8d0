"""The normalized layer: four entities with surrogate ids and the sales that point at them.

Natural keys are compared as exact text; ids are numbered 1, 2, ... in code
point order of the natural key, so they are the same however the staging is
partitioned or ordered.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keys import conform_decimal, conform_text, surrogate_keys
from tallyhouse.schemas import MEASURE_TYPES, NDS_SALES_COLUMNS, layer_limit
from tallyhouse.session import saved

# Customer segments are numbered by (gender, customer_type), which gives the
# fixed dashboard labels 1 Female Member, 2 Female Normal, 3 Male Member,
# 4 Male Normal when exactly those four segments occur.
CUSTOMER_ORDER = ["gender", "customer_type"]
PRODUCT_KEY = ["product_line", "unit_price"]
BRANCH_KEY = ["branch_code", "city"]


def _fitted(column: str) -> Column:
    """The column, failing the job where a text is wider than the normalized layer allows."""
    return conform_text(column, column, layer_limit(column, ("nds",))).alias(column)


def natural_keys(staging: DataFrame) -> dict[str, DataFrame]:
    """The distinct natural keys of the four entities: segments, products (price in cents), branches and dates."""
    price = conform_decimal("unit_price", "unit_price", *MEASURE_TYPES["unit_price"]).alias("unit_price")
    return {
        "customer": staging.select(_fitted("customer_type"), _fitted("gender")).distinct(),
        "product": staging.select(_fitted("product_line"), price).distinct(),
        "branch": staging.select(_fitted("branch").alias("branch_code"), _fitted("city")).distinct(),
        "date": staging.select("date", "day", "month", "year", "weekday").distinct(),
    }


def nds_customers(staging: DataFrame) -> DataFrame:
    return surrogate_keys(natural_keys(staging)["customer"], "customer_id", CUSTOMER_ORDER).select("customer_id", "customer_type", "gender")


def nds_products(staging: DataFrame) -> DataFrame:
    """Distinct (product_line, price rounded to cents); two prices that round alike are one product."""
    return surrogate_keys(natural_keys(staging)["product"], "product_id", PRODUCT_KEY).select("product_id", *PRODUCT_KEY)


def nds_branches(staging: DataFrame) -> DataFrame:
    return surrogate_keys(natural_keys(staging)["branch"], "branch_id", BRANCH_KEY).select("branch_id", *BRANCH_KEY)


def nds_dates(staging: DataFrame) -> DataFrame:
    """Dates that have a sale (not a calendar), with parts and weekday name."""
    dates = natural_keys(staging)["date"].withColumnRenamed("date", "full_date")
    return surrogate_keys(dates, "date_id", ["full_date"]).select(
        "date_id", "full_date", "day", "month", "year", "weekday"
    )


def nds_sales(
    staging: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    branches: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Sales with natural keys swapped for entity ids; measures rounded to their types.

    Inner joins: a sale whose unrounded price matches no product (a price in
    fractions of a cent) drops out.  Entities are small next to the sales, so
    adaptive execution broadcasts them; a hot product or branch cannot skew the
    join.  Staging is unique on invoice_id and every entity on its natural
    key, so the joins cannot repeat a sale and no DISTINCT is needed.
    """
    s = staging.alias("s")
    joined = (
        s.join(customers.alias("c"), ["customer_type", "gender"])
        .join(
            products.alias("p"),
            (F.col("s.product_line") == F.col("p.product_line")) & (F.col("s.unit_price") == F.col("p.unit_price")),
        )
        .join(
            branches.alias("b"),
            (F.col("s.branch") == F.col("b.branch_code")) & (F.col("s.city") == F.col("b.city")),
        )
        .join(dates.alias("d"), F.col("s.date") == F.col("d.full_date"))
    )
    cols = {
        "invoice_id": conform_text(F.col("s.invoice_id"), "invoice_id", layer_limit("invoice_id", ("nds",))),
        "customer_id": F.col("c.customer_id"),
        "product_id": F.col("p.product_id"),
        "branch_id": F.col("b.branch_id"),
        "date_id": F.col("d.date_id"),
        "time": F.col("s.time"),
        "quantity": F.col("s.quantity"),
        "payment_method": conform_text(
            F.col("s.payment_method"), "payment_method", layer_limit("payment_method", ("nds",))
        ),
    }
    for m in ("tax_5_percent", "total", "cogs", "gross_margin_percentage", "gross_income", "rating"):
        cols[m] = conform_decimal(F.col(f"s.{m}"), m, *MEASURE_TYPES[m])
    return joined.select(*[cols[c].alias(c) for c in NDS_SALES_COLUMNS])


def normalize(staging: DataFrame) -> dict[str, DataFrame]:
    """All five tables of the normalized layer.

    The four entities are independent; their numbering jobs are submitted
    side by side.  They are stored before the sales join them: the join then
    knows how small they are and never moves the sales.
    """
    builders = {
        "nds_customers": nds_customers,
        "nds_products": nds_products,
        "nds_branches": nds_branches,
        "nds_dates": nds_dates,
    }
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(lambda b=build, n=name: saved(b(staging), n)) for name, build in builders.items()}
        entities = {name: f.result() for name, f in futures.items()}
    sales = nds_sales(staging, entities["nds_customers"], entities["nds_products"], entities["nds_branches"],
                      entities["nds_dates"])
    return {**entities, "nds_sales": sales}


def unmatched_sales(staging: DataFrame, products: DataFrame) -> DataFrame:
    """Staged sales that match no product, so that the normalized sales lack them: (invoice_id, product_line, unit_price)."""
    return staging.select("invoice_id", *PRODUCT_KEY).join(products.select(*PRODUCT_KEY), PRODUCT_KEY, "left_anti").select(
        "invoice_id", *PRODUCT_KEY
    )
