"""The star schema: four dimensions with fresh ids, the re-keyed fact and the wide view."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keys import conform_text, new_members, surrogate_keys
from tallyhouse.operators.normalize import BRANCH_KEY, CUSTOMER_ORDER, PRODUCT_KEY, natural_keys, nds_sales
from tallyhouse.schemas import FACT_COLUMNS, STAR_COLUMNS, layer_limit
from tallyhouse.session import saved


def _dds_text(name: str, limit_of: str | None = None):
    return conform_text(name, name, layer_limit(limit_of or name, ("dds",))).alias(name)


def dim_customer(customers: DataFrame) -> DataFrame:
    segments = customers.select(_dds_text("customer_type"), _dds_text("gender")).distinct()
    return surrogate_keys(segments, "customer_id", CUSTOMER_ORDER).select("customer_id", "customer_type", "gender")


def dim_product(products: DataFrame) -> DataFrame:
    """Distinct (product_line, unit_price); a line over 50 characters fails, never cut."""
    distinct = products.select(_dds_text("product_line"), "unit_price").distinct()
    return surrogate_keys(distinct, "product_id", PRODUCT_KEY).select("product_id", *PRODUCT_KEY)


def dim_branch(branches: DataFrame) -> DataFrame:
    """Branches copied with fresh ids (already unique); codes over one character fail."""
    copied = branches.select(_dds_text("branch_code", "branch"), "city")
    return surrogate_keys(copied, "branch_id", BRANCH_KEY).select("branch_id", *BRANCH_KEY)


def dim_date(dates: DataFrame) -> DataFrame:
    distinct = dates.select(F.col("full_date").alias("date"), "day", "month", "year", "weekday").distinct()
    return surrogate_keys(distinct, "date_id", ["date"]).select("date_id", "date", "day", "month", "year", "weekday")


def _id_map(entity: DataFrame, dim: DataFrame, id_col: str, natural: list[str], dim_natural: list[str]) -> DataFrame:
    """(old id, new id) pairs matched through the natural key; dimension-sized."""
    e = entity.select(F.col(id_col).alias("_old"), *[F.col(a).alias(f"_k{i}") for i, a in enumerate(natural)])
    d = dim.select(F.col(id_col).alias("_new"), *[F.col(a).alias(f"_k{i}") for i, a in enumerate(dim_natural)])
    return e.join(d, [f"_k{i}" for i in range(len(natural))]).select(
        F.col("_old").alias(id_col), F.col("_new").alias(f"_new_{id_col}")
    )


def fact_sales(nds: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Normalized sales re-keyed to dimension ids through natural keys.

    Each entity is joined to its dimension on the natural key to get a small
    old-id to new-id map; the fact then joins the four maps on ids, so the
    large side is joined only to dimension-sized tables.  The maps are stored
    first, as the size of a join is only guessed, and far too high.
    """
    maps = {
        "customer_id": _id_map(nds["nds_customers"], dims["dim_customer"], "customer_id",
                               ["customer_type", "gender"], ["customer_type", "gender"]),
        "product_id": _id_map(nds["nds_products"], dims["dim_product"], "product_id", PRODUCT_KEY, PRODUCT_KEY),
        "branch_id": _id_map(nds["nds_branches"], dims["dim_branch"], "branch_id", BRANCH_KEY, BRANCH_KEY),
        "date_id": _id_map(nds["nds_dates"], dims["dim_date"], "date_id", ["full_date"], ["date"]),
    }
    with ThreadPoolExecutor(max_workers=len(maps)) as pool:
        stored = dict(zip(maps, pool.map(saved, maps.values(), maps)))
    fact = nds["nds_sales"]
    for id_col, m in stored.items():
        fact = fact.join(m, id_col).withColumn(id_col, F.col(f"_new_{id_col}")).drop(f"_new_{id_col}")
    return fact.select(*FACT_COLUMNS)


def build_star(nds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Four dimensions (numbered side by side) and the re-keyed fact."""
    builders = {
        "dim_customer": (dim_customer, "nds_customers"),
        "dim_product": (dim_product, "nds_products"),
        "dim_branch": (dim_branch, "nds_branches"),
        "dim_date": (dim_date, "nds_dates"),
    }
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(lambda b=build, s=source, n=name: saved(b(nds[s]), n)) for name, (build, source) in builders.items()}
        dims = {name: f.result() for name, f in futures.items()}
    return {**dims, "fact_sales": fact_sales(nds, dims)}


# The order in which each dimension's members are numbered.
MEMBER_ORDER = {"customer": CUSTOMER_ORDER, "product": PRODUCT_KEY, "branch": BRANCH_KEY, "date": ["date"]}


def new_dimension_rows(star: dict[str, DataFrame], sales: DataFrame) -> dict[str, DataFrame]:
    """What the dimensions of ``star`` lack to describe the staged ``sales``; their own rows and ids stay."""
    seen = natural_keys(sales)

    def missing(name: str) -> DataFrame:
        dim = star[f"dim_{name}"]
        return new_members(dim, seen[name], f"{name}_id", MEMBER_ORDER[name]).select(*dim.columns)

    with ThreadPoolExecutor(max_workers=len(MEMBER_ORDER)) as pool:
        found = pool.map(missing, MEMBER_ORDER)
        return {f"dim_{name}": rows for name, rows in zip(MEMBER_ORDER, found)}


def fact_rows(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The staged ``sales`` as fact rows under the ids of ``dims``; those priced in fractions of a cent drop out."""
    dates = dims["dim_date"].withColumnRenamed("date", "full_date")
    return nds_sales(sales, dims["dim_customer"], dims["dim_product"], dims["dim_branch"], dates).select(*FACT_COLUMNS)


# Each dimension's key and the columns it adds to the star view.
DIMENSION_COLUMNS = {
    "dim_customer": ("customer_id", ["customer_type", "gender"]),
    "dim_product": ("product_id", ["product_line", "unit_price"]),
    "dim_branch": ("branch_id", ["branch_code", "city"]),
    "dim_date": ("date_id", ["date", "day", "month", "year", "weekday"]),
}


def star_view(star: dict[str, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """The fact joined to its dimensions on ids: 24 columns, no repeated id.

    With ``columns``, only those columns are returned and only the dimensions
    providing one of them are joined.  A published star has passed its
    foreign-key checks, so every fact row finds each dimension and leaving a
    dimension out drops no row; a report then never shuffles the fact for a
    dimension it does not read.
    """
    wanted = STAR_COLUMNS if columns is None else [c for c in STAR_COLUMNS if c in set(columns)]
    view = star["fact_sales"]
    for name, (key, provided) in DIMENSION_COLUMNS.items():
        if set(provided) & set(wanted):
            view = view.join(star[name], key)
    return view.select(*wanted)
