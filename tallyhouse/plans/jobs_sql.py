"""DuckDB SQL stating what the warehouse jobs return.

The delivery tables are views under their own names (``extract_rows``,
``correction_rows``, ``file_runs``, ``audit_log``, ``known_products``).  Each
statement recomputes its job from those tables with plain SQL, independently
of the Spark code, so the two can be compared row for row.  Jobs whose result
is approximate, learned or depends on the run time have no statement.
"""

from __future__ import annotations
from tallyhouse.schemas import EXTRACT_COLUMNS, MEASURE_TYPES, MISSING_TOKENS, TEXT_LIMITS

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_DECIMALS = ["unit_price", "tax_5_percent", "total", "cogs", "gross_margin_percentage", "gross_income", "rating"]


def _missing(c: str) -> str:
    return f'("{c}" IS NULL OR "{c}" IN ({_TOKENS}))'


_ANY_MISSING = " OR ".join(_missing(c) for c in EXTRACT_COLUMNS)
_MISSING_COUNT = " + ".join(f"CAST({_missing(c)} AS INTEGER)" for c in EXTRACT_COLUMNS)
_COLS = ", ".join(f'"{c}"' for c in EXTRACT_COLUMNS)

_PARSE = ",\n".join(
    [f"TRY_CAST(trim({c}, ' ') AS DECIMAL(38,18)) AS p_{c}" for c in _DECIMALS]
    + [
        "CASE WHEN TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,18)) = floor(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,18)))"
        " AND TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,18)) BETWEEN -2147483648 AND 2147483647"
        " THEN CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,18)) AS INTEGER) END AS p_quantity",
        "CASE WHEN regexp_full_match(\"date\", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')"
        " THEN CAST(try_strptime(\"date\", '%m/%d/%Y') AS DATE) END AS p_date",
        "CASE WHEN regexp_full_match(\"time\", '[0-9]{1,2}:[0-9]{1,2}')"
        " AND CAST(split_part(\"time\", ':', 1) AS INTEGER) <= 23 AND CAST(split_part(\"time\", ':', 2) AS INTEGER) <= 59"
        " THEN lpad(CAST(CAST(split_part(\"time\", ':', 1) AS INTEGER) AS VARCHAR), 2, '0') || ':'"
        " || lpad(CAST(CAST(split_part(\"time\", ':', 2) AS INTEGER) AS VARCHAR), 2, '0') || ':00' END AS p_time",
    ]
)

_READABLE = " AND ".join(
    [f"p_{c} IS NOT NULL" for c in _DECIMALS] + ["p_quantity IS NOT NULL", "p_date IS NOT NULL", "p_time IS NOT NULL"]
)
_WITHIN_LIMITS = " AND ".join(f'length("{c}") <= {min(lim)}' for c, lim in TEXT_LIMITS.items())
_FITS = " AND ".join(f"TRY_CAST(p_{c} AS DECIMAL({p},{s})) IS NOT NULL" for c, (p, s) in MEASURE_TYPES.items())
_VALID = f"({_READABLE} AND {_WITHIN_LIMITS} AND {_FITS})"

_STAGED_SELECT = """invoice_id, branch, city, customer_type, gender, product_line,
  p_unit_price AS unit_price, p_quantity AS quantity, p_tax_5_percent AS tax_5_percent, p_total AS total,
  p_date AS "date", CAST(day(p_date) AS INTEGER) AS "day", CAST(month(p_date) AS INTEGER) AS "month",
  CAST(year(p_date) AS INTEGER) AS "year", dayname(p_date) AS weekday, p_time AS "time", payment_method,
  p_cogs AS cogs, p_gross_margin_percentage AS gross_margin_percentage, p_gross_income AS gross_income,
  p_rating AS rating"""


def _lines(name: str, source: str) -> str:
    return f"{name} AS (SELECT DISTINCT file_name, line_no, received_at, {_COLS} FROM {source})"


def _parsed(name: str, lines: str) -> str:
    return f"{name} AS (SELECT *, {_PARSE} FROM {lines} WHERE NOT ({_ANY_MISSING}))"


# Clean staging: complete distinct lines, valid, with an invoice id on no other complete line.
STAGING_CTES = f"""{_lines('lines', 'extract_rows')},
{_parsed('parsed', 'lines')},
shared AS (SELECT invoice_id FROM parsed GROUP BY invoice_id HAVING count(*) > 1),
staging AS (SELECT {_STAGED_SELECT} FROM parsed
  WHERE {_VALID} AND invoice_id NOT IN (SELECT invoice_id FROM shared))"""


def _layers(staging: str) -> str:
    """Entities, normalized sales, and the star (whose ids equal the entity ids) over a staging CTE."""
    return f"""customers AS (SELECT CAST(row_number() OVER (ORDER BY gender, customer_type) AS BIGINT) AS customer_id,
    customer_type, gender FROM (SELECT DISTINCT customer_type, gender FROM {staging})),
products AS (SELECT CAST(row_number() OVER (ORDER BY product_line, unit_price) AS BIGINT) AS product_id,
    product_line, unit_price
    FROM (SELECT DISTINCT product_line, CAST(unit_price AS DECIMAL(10,2)) AS unit_price FROM {staging})),
branches AS (SELECT CAST(row_number() OVER (ORDER BY branch_code, city) AS BIGINT) AS branch_id, branch_code, city
    FROM (SELECT DISTINCT branch AS branch_code, city FROM {staging})),
dates AS (SELECT CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_id, full_date,
    "day", "month", "year", weekday
    FROM (SELECT DISTINCT "date" AS full_date, "day", "month", "year", weekday FROM {staging})),
nds_sales AS (SELECT s.invoice_id, c.customer_id, p.product_id, b.branch_id, d.date_id, s."time", s.quantity,
    CAST(s.tax_5_percent AS DECIMAL(10,2)) AS tax_5_percent, CAST(s.total AS DECIMAL(10,2)) AS total,
    s.payment_method, CAST(s.cogs AS DECIMAL(10,2)) AS cogs,
    CAST(s.gross_margin_percentage AS DECIMAL(5,2)) AS gross_margin_percentage,
    CAST(s.gross_income AS DECIMAL(10,2)) AS gross_income, CAST(s.rating AS DECIMAL(3,1)) AS rating
  FROM {staging} s
  JOIN customers c ON s.customer_type = c.customer_type AND s.gender = c.gender
  JOIN products p ON s.product_line = p.product_line AND s.unit_price = p.unit_price
  JOIN branches b ON s.branch = b.branch_code AND s.city = b.city
  JOIN dates d ON s."date" = d.full_date),
fact_sales AS (SELECT invoice_id, customer_id, product_id, branch_id, date_id, "time", quantity, total,
    tax_5_percent, gross_income, cogs, rating, payment_method FROM nds_sales),
star AS (SELECT f.*, c.customer_type, c.gender, p.product_line, p.unit_price, b.branch_code, b.city,
    d.full_date AS "date", d."day", d."month", d."year", d.weekday
  FROM fact_sales f JOIN customers c USING (customer_id) JOIN products p USING (product_id)
  JOIN branches b USING (branch_id) JOIN dates d USING (date_id))"""


WAREHOUSE_CTES = f"WITH {STAGING_CTES},\n{_layers('staging')}"


def _on_star(select: str) -> str:
    return f"{WAREHOUSE_CTES}\n{select}"


CLEAN_STAGING_SQL = f"WITH {STAGING_CTES}\nSELECT * FROM staging"

# Correction lines that are complete, readable and within every limit, as versions.
_CORRECTION_CTES = f"""{_lines('c_lines', 'correction_rows')},
{_parsed('c_parsed', 'c_lines')},
c_valid AS (SELECT received_at, file_name, line_no, {_STAGED_SELECT} FROM c_parsed WHERE {_VALID}),
versions AS (
  SELECT *, 0 AS v_rank, CAST(NULL AS TIMESTAMP) AS v_received, CAST(NULL AS VARCHAR) AS v_file,
         CAST(NULL AS BIGINT) AS v_line FROM staging
  UNION ALL BY NAME
  SELECT * EXCLUDE (received_at, file_name, line_no), 1 AS v_rank, received_at AS v_received,
         file_name AS v_file, line_no AS v_line FROM c_valid),
merged AS (SELECT * EXCLUDE (v_rank, v_received, v_file, v_line, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_id
    ORDER BY v_rank DESC, v_received DESC NULLS LAST, v_file DESC NULLS LAST, v_line DESC NULLS LAST) AS rn
  FROM versions) WHERE rn = 1)"""

MERGED_STAGING_SQL = f"WITH {STAGING_CTES},\n{_CORRECTION_CTES}\nSELECT * FROM merged"

_STAGED_NAMES = [
    "invoice_id", "branch", "city", "customer_type", "gender", "product_line", "unit_price", "quantity",
    "tax_5_percent", "total", "date", "day", "month", "year", "weekday", "time", "payment_method", "cogs",
    "gross_margin_percentage", "gross_income", "rating",
]

_DIFF_FLAGS = ", ".join(
    f"CASE WHEN b.\"{c}\" IS DISTINCT FROM a.\"{c}\" THEN '{c}' END" for c in _STAGED_NAMES if c != "invoice_id"
)

_FILES_CTE = """files AS (SELECT file_name, max(received_at) AS received_at, count(DISTINCT line_no) AS lines FROM (
    SELECT file_name, line_no, received_at FROM extract_rows
    UNION ALL SELECT file_name, line_no, received_at FROM correction_rows) GROUP BY file_name),
runs AS (SELECT file_name, CAST(count(*) AS INTEGER) AS attempts,
    CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS INTEGER) AS successes,
    arg_max(status, (started_at, attempt)) AS last_status FROM file_runs GROUP BY file_name),
status AS (SELECT f.file_name, f.received_at, CAST(f.lines AS BIGINT) AS lines,
    CAST(coalesce(r.attempts, 0) AS INTEGER) AS attempts, CAST(coalesce(r.successes, 0) AS INTEGER) AS successes,
    r.last_status, coalesce(r.successes, 0) = 0 AS needs_load
  FROM files f LEFT JOIN runs r USING (file_name))"""

_CHECKS = """SELECT 'Check NULL invoice_id' AS check_name, count(*) FILTER (WHERE invoice_id IS NULL) AS row_count FROM extract_rows
UNION ALL SELECT 'Check Duplicate invoice_id', count(*) FROM (SELECT invoice_id FROM extract_rows GROUP BY invoice_id HAVING count(*) > 1)
UNION ALL SELECT 'Check Negative Total', count(*) FILTER (WHERE TRY_CAST(trim(total, ' ') AS DECIMAL(38,18)) < 0) FROM extract_rows"""


def _check(name: str) -> str:
    return (
        f"SELECT check_name, CASE WHEN row_count > 0 THEN 'FAIL' ELSE 'PASS' END AS check_result, "
        f"CAST(row_count AS BIGINT) AS row_count FROM ({_CHECKS}) WHERE check_name = '{name}'"
    )


_WEEK_NO = 'CAST(floor((dayofyear("date") - 1 + isodow(date_trunc(\'year\', "date")) - 1) / 7) + 1 AS INTEGER)'

_TYPE_VIOLATIONS = " UNION ALL ".join(
    [
        f"SELECT file_name, line_no, '{c}' AS column_name, \"{c}\" AS value, CASE "
        + " ".join(
            f"WHEN length(\"{c}\") > {limit} THEN '{layer}'"
            for layer, limit in zip(("staging", "nds", "dds"), lim)
        )
        + f" END AS first_layer FROM parsed WHERE length(\"{c}\") > {min(lim)}"
        for c, lim in TEXT_LIMITS.items()
    ]
    + [
        f"SELECT file_name, line_no, '{c}', \"{c}\", 'nds' FROM parsed "
        f"WHERE p_{c} IS NOT NULL AND TRY_CAST(p_{c} AS DECIMAL({p},{s})) IS NULL"
        for c, (p, s) in MEASURE_TYPES.items()
    ]
)

# Dimensions that keep their rows and number new members of the merged sales after the largest id.
def _extended(name: str, old: str, id_col: str, keys: str, order: str, seen: str) -> str:
    return f"""{name} AS (SELECT {id_col}, {keys} FROM {old} UNION ALL
    SELECT (SELECT max({id_col}) FROM {old}) + row_number() OVER (ORDER BY {order}), {keys}
    FROM (SELECT {seen} FROM merged EXCEPT SELECT {keys} FROM {old}))"""


_KEPT_IDS = ",\n".join([
    _extended("customers2", "customers", "customer_id", "customer_type, gender", "gender, customer_type", "customer_type, gender"),
    _extended("products2", "products", "product_id", "product_line, unit_price", "product_line, unit_price",
              "product_line, CAST(unit_price AS DECIMAL(10,2)) AS unit_price"),
    _extended("branches2", "branches", "branch_id", "branch_code, city", "branch_code, city", "branch AS branch_code, city"),
    _extended("dates2", "dates", "date_id", "full_date", "full_date", '"date" AS full_date'),
])

_SPELLED = ["branch", "city", "customer_type", "gender", "product_line", "payment_method"]
_SPELLINGS = ",\n".join(
    f"""best_{c} AS (SELECT {c} AS text, first_value({c}) OVER (PARTITION BY lower(trim({c}, ' ')) ORDER BY n DESC, {c}) AS spelling
    FROM (SELECT {c}, count(*) AS n FROM staging GROUP BY {c}))"""
    for c in _SPELLED
)

_IMPLIED = {
    "cogs": "p * q", "tax_5_percent": "p * q / 20", "gross_income": "p * q / 20", "total": "p * q * 21 / 20", "gross_margin_percentage": "100.0 / 21",
}
_MISMATCHES = " UNION ALL ".join(
    f"""SELECT file_name, line_no, '{c}' AS column_name, {c} AS value, CAST(round({implied}, 2) AS DECIMAL(38,2)) AS expected
    FROM priced WHERE abs(CAST(TRY_CAST(trim({c}, ' ') AS DECIMAL(38,18)) AS DOUBLE) - {implied}) > 0.01 + 1e-9"""
    for c, implied in _IMPLIED.items()
)

_LINKED = {
    "segment": ["customer_type", "gender"], "day": ["month", "day"], "place": ["branch_code", "city", "payment_method"],
    "segment_line": ["customer_type", "gender", "product_line"], "line": ["product_line"],
}
_LINKED_KEYS = ["customer_type", "gender", "product_line", "branch_code", "city", "payment_method", "month", "day"]


def _tuple(keys: list[str]) -> str:
    return "(" + ", ".join(f'"{k}"' for k in keys) + ")"


def _linked() -> str:
    """Each report as a plain query that filters the star by the other four selections."""
    chosen = ["on_segment AS (SELECT 'Normal' AS customer_type, 'Male' AS gender)"]
    for report, keys in _LINKED.items():
        if report != "segment":
            names = ", ".join(f'"{k}"' for k in keys)
            chosen.append(f"""all_{report} AS (SELECT {names}, sum(total) AS s FROM star GROUP BY ALL),
            on_{report} AS (SELECT {names} FROM all_{report} WHERE s * (SELECT count(*) FROM all_{report}) > (SELECT sum(s) FROM all_{report}))""")

    def meets(report: str) -> str:
        names = ", ".join(f'"{k}"' for k in _LINKED[report])
        return f"{_tuple(_LINKED[report])} IN (SELECT ({names}) FROM on_{report})"

    parts = []
    for report, keys in _LINKED.items():
        shown = ", ".join(f'"{k}"' if k in keys else f'NULL AS "{k}"' for k in _LINKED_KEYS)
        others = " AND ".join(meets(r) for r in _LINKED if r != report)
        parts.append(f"""SELECT '{report}' AS report, {shown}, count(*) AS sales, sum(total) AS total_sales, sum(rating) AS sum_rating,
            {meets(report)} AS selected FROM star WHERE {others} GROUP BY {", ".join(f'"{k}"' for k in keys)}""")
    return f"{WAREHOUSE_CTES},\n" + ",\n".join(chosen) + "\n" + "\nUNION ALL BY NAME ".join(parts)



ORACLE_SQL: dict[str, str] = {
    "load_staging_quarantine": CLEAN_STAGING_SQL,
    "jdbc_roundtrip": CLEAN_STAGING_SQL,
    "nds_customers": _on_star("SELECT * FROM customers"),
    "nds_products": _on_star("SELECT * FROM products"),
    "nds_branches": _on_star("SELECT * FROM branches"),
    "nds_dates": _on_star("SELECT * FROM dates"),
    "normalize_nds": _on_star("SELECT * FROM nds_sales"),
    "dim_customer": _on_star("SELECT * FROM customers"),
    "dim_product": _on_star("SELECT * FROM products"),
    "dim_branch": _on_star("SELECT * FROM branches"),
    "dim_date": _on_star('SELECT date_id, full_date AS "date", "day", "month", "year", weekday FROM dates'),
    "build_star": _on_star("SELECT * FROM fact_sales"),
    "star_view": _on_star("SELECT * FROM star"),
    "unmatched_sales": _on_star(
        "SELECT invoice_id, product_line, unit_price FROM staging "
        "WHERE invoice_id NOT IN (SELECT invoice_id FROM nds_sales)"
    ),
    "fact_orphan_check": _on_star("SELECT invoice_id, product_id FROM fact_sales WHERE product_id % 50 = 0"),
    "layer_reconciliation": _on_star(
        """SELECT 'staging' AS layer, count(*) AS rows,
             CAST(coalesce(sum(CAST(total AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS total_cents,
             CAST(0 AS BIGINT) AS unmatched FROM staging
           UNION ALL SELECT 'nds', count(*), CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)),
             (SELECT count(*) FROM staging) - count(*) FROM nds_sales
           UNION ALL SELECT 'dds', count(*), CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)),
             (SELECT count(*) FROM staging) - count(*) FROM fact_sales"""
    ),
    "sales_by_city_payment": _on_star(
        "SELECT city, payment_method, CAST(sum(total) AS DECIMAL(20,2)) AS total_sales FROM star GROUP BY ALL"
    ),
    "sales_by_branch": _on_star(
        "SELECT city, branch_code, CAST(sum(total) AS DECIMAL(20,2)) AS total_sales FROM star GROUP BY ALL"
    ),
    "total_single_value": _on_star(
        """SELECT city,
             CASE WHEN count(total) = 0 OR (min(total) = max(total) AND count(total) = count(*)) THEN min(total) END AS total,
             count(total) > 0 AND (min(total) <> max(total) OR count(total) < count(*)) AS many_values
           FROM star GROUP BY city"""
    ),
    "avg_sale_by_day": _on_star(
        'SELECT CAST(month("date") AS INTEGER) AS "month", CAST(day("date") AS INTEGER) AS "day", '
        "CAST(sum(total) AS DOUBLE) / count(total) AS avg_total FROM star GROUP BY 1, 2"
    ),
    "daily_extremes": _on_star(
        """SELECT "month", "day", avg_total,
             avg_total = min(avg_total) OVER (PARTITION BY "month") AS is_min,
             avg_total = max(avg_total) OVER (PARTITION BY "month") AS is_max
           FROM (SELECT CAST(month("date") AS INTEGER) AS "month", CAST(day("date") AS INTEGER) AS "day",
                 CAST(sum(total) AS DOUBLE) / count(total) AS avg_total FROM star GROUP BY 1, 2)"""
    ),
    "rating_by_product_line": _on_star(
        """SELECT product_line, 1 AS "month", CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating,
             CAST(sum(rating) AS DECIMAL(13,1)) AS sum_rating FROM star WHERE "month" = 1 GROUP BY product_line"""
    ),
    "rating_order": _on_star(
        """SELECT CAST(row_number() OVER (ORDER BY product_line, sum_rating, "month") AS BIGINT) AS position, * FROM (
             SELECT product_line, 1 AS "month", CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating,
             CAST(sum(rating) AS DECIMAL(13,1)) AS sum_rating FROM star WHERE "month" = 1 GROUP BY product_line)"""
    ),
    "segment_sales_by_product_line": _on_star(
        "SELECT product_line, CAST(4 AS BIGINT) AS customer_id, CAST(sum(total) AS DECIMAL(20,2)) AS total_sales "
        "FROM star WHERE customer_id = 4 GROUP BY product_line"
    ),
    "month_labels": _on_star(
        """SELECT DISTINCT "month", ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август',
             'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь']["month"] AS label FROM dates"""
    ),
    "segment_labels": _on_star("SELECT customer_id, gender || ' ' || customer_type AS label FROM customers"),
    "sale_date_buckets": _on_star(
        f"""SELECT invoice_id, "date", {_WEEK_NO} AS week_no,
             CAST(date_trunc('week', "date") AS DATE) AS week_start, CAST(isodow("date") AS INTEGER) AS weekday_no,
             CAST(date_trunc('month', "date") AS DATE) AS month_start, CAST(year("date") AS INTEGER) AS "year",
             CAST(substr("time", 1, 2) AS INTEGER) AS hour FROM star"""
    ),
    "cross_filter_sales": _on_star(
        """SELECT invoice_id, "month", "day", total FROM star WHERE ("month", "day") IN (
             SELECT ("month", "day") FROM (
               SELECT "month", "day", avg_total = max(avg_total) OVER (PARTITION BY "month") AS is_max FROM (
                 SELECT CAST(month("date") AS INTEGER) AS "month", CAST(day("date") AS INTEGER) AS "day",
                 CAST(sum(total) AS DOUBLE) / count(total) AS avg_total FROM star GROUP BY 1, 2)) WHERE is_max)"""
    ),
    "normal_customer_sales": _on_star(
        "SELECT invoice_id, customer_type, gender, product_line, total FROM star WHERE customer_type = 'Normal'"
    ),
    "daily_sales_by_branch": _on_star(
        """SELECT "date", branch_code, city, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(total) AS DECIMAL(20,2)) AS total_sales FROM star GROUP BY ALL"""
    ),
    "monthly_sales_by_line": _on_star(
        """SELECT "year", "month", product_line, CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(total) AS DECIMAL(20,2)) AS total_sales, CAST(sum(gross_income) AS DECIMAL(20,2)) AS gross_income,
             CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating FROM star GROUP BY ALL"""
    ),
    "payment_share_by_city": _on_star(
        """SELECT city, payment_method, total_sales,
             CASE WHEN sum(total_sales) OVER (PARTITION BY city) <> 0 THEN
               CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY city) AS DOUBLE) * 100 END AS share
           FROM (SELECT city, payment_method, CAST(sum(total) AS DECIMAL(20,2)) AS total_sales FROM star GROUP BY ALL)"""
    ),
    "segment_product_matrix": _on_star(
        """SELECT customer_id, customer_type, gender, product_line, count(*) AS sales,
             CAST(sum(total) AS DECIMAL(20,2)) AS total_sales FROM star GROUP BY ALL"""
    ),
    "hourly_sales_profile": _on_star(
        """SELECT CAST(isodow("date") AS INTEGER) AS weekday_no, CAST(substr("time", 1, 2) AS INTEGER) AS hour,
             count(*) AS sales, CAST(sum(total) AS DECIMAL(20,2)) AS total_sales,
             CAST(CAST(sum(total) AS DECIMAL(20,2)) AS DOUBLE) / count(*) AS avg_total FROM star GROUP BY 1, 2"""
    ),
    "weekly_sales": _on_star(
        f"""SELECT city, CAST(year("date") AS INTEGER) AS "year", {_WEEK_NO} AS week_no,
             min(CAST(date_trunc('week', "date") AS DATE)) AS week_start, count(*) AS sales,
             CAST(sum(total) AS DECIMAL(20,2)) AS total_sales FROM star GROUP BY 1, 2, 3"""
    ),
    "running_sales_by_branch": _on_star(
        """SELECT "date", branch_code, city, day_total,
             CAST(sum(day_total) OVER (PARTITION BY branch_code, city, year("date") ORDER BY "date"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS ytd_total
           FROM (SELECT "date", branch_code, city, CAST(sum(total) AS DECIMAL(20,2)) AS day_total FROM star GROUP BY ALL)"""
    ),
    "top_product_lines_by_city": _on_star(
        """SELECT city, "rank", product_line, total_sales FROM (
             SELECT city, product_line, total_sales, CAST(row_number() OVER (PARTITION BY city
               ORDER BY total_sales DESC, product_line) AS INTEGER) AS "rank"
             FROM (SELECT city, product_line, CAST(sum(total) AS DECIMAL(20,2)) AS total_sales FROM star GROUP BY ALL))
           WHERE "rank" <= 3"""
    ),
    "rating_by_branch_month": _on_star(
        """SELECT branch_code, city, "year", "month", count(*) AS ratings,
             CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating,
             CAST(count(*) FILTER (WHERE rating < 5.0) AS DOUBLE) / count(*) AS low_share FROM star GROUP BY ALL"""
    ),
    "return_share_by_line": _on_star(
        """SELECT product_line, count(*) FILTER (WHERE quantity < 0) AS returns,
             CAST(-coalesce(sum(total) FILTER (WHERE quantity < 0), 0) AS DECIMAL(20,2)) AS returned_value,
             CAST(coalesce(sum(total) FILTER (WHERE quantity > 0), 0) AS DECIMAL(20,2)) AS gross_value,
             CASE WHEN coalesce(sum(total) FILTER (WHERE quantity > 0), 0) <> 0 THEN
               CAST(CAST(-coalesce(sum(total) FILTER (WHERE quantity < 0), 0) AS DECIMAL(20,2)) AS DOUBLE)
               / CAST(CAST(sum(total) FILTER (WHERE quantity > 0) AS DECIMAL(20,2)) AS DOUBLE) END AS return_rate
           FROM star GROUP BY product_line"""
    ),
    "null_invoice_check": _check("Check NULL invoice_id"),
    "duplicate_invoice_check": _check("Check Duplicate invoice_id"),
    "negative_total_check": _check("Check Negative Total"),
    "invoice_key_violations": f"""SELECT invoice_id, count(*) AS rows, count(DISTINCT ({_COLS})) AS distinct_rows
        FROM extract_rows WHERE NOT ({_ANY_MISSING}) GROUP BY invoice_id HAVING count(*) >= 2""",
    "drop_incomplete_rows": f"""SELECT file_name, line_no, CAST({_MISSING_COUNT} AS INTEGER) AS missing_cells
        FROM (SELECT DISTINCT * FROM extract_rows) WHERE {_ANY_MISSING}""",
    "type_violations": f"WITH {_lines('lines', 'extract_rows')},\n{_parsed('parsed', 'lines')}\n{_TYPE_VIOLATIONS}",
    "parse_sale_dates": f"""WITH {_lines('lines', 'extract_rows')}, p AS (SELECT file_name, line_no, "date",
          CASE WHEN regexp_full_match("date", '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            THEN CAST(try_strptime("date", '%m/%d/%Y') AS DATE) END AS sale_date FROM lines)
        SELECT file_name, line_no, "date", sale_date, CAST(day(sale_date) AS INTEGER) AS "day",
          CAST(month(sale_date) AS INTEGER) AS "month", CAST(year(sale_date) AS INTEGER) AS "year",
          dayname(sale_date) AS weekday FROM p""",
    "parse_sale_times": f"""WITH {_lines('lines', 'extract_rows')}
        SELECT file_name, line_no, "time", CASE WHEN regexp_full_match("time", '[0-9]{{1,2}}:[0-9]{{1,2}}')
          AND CAST(split_part("time", ':', 1) AS INTEGER) <= 23 AND CAST(split_part("time", ':', 2) AS INTEGER) <= 59
          THEN lpad(CAST(CAST(split_part("time", ':', 1) AS INTEGER) AS VARCHAR), 2, '0') || ':'
            || lpad(CAST(CAST(split_part("time", ':', 2) AS INTEGER) AS VARCHAR), 2, '0') || ':00' END AS sale_time
        FROM lines""",
    "read_extract_csv": "SELECT "
    + ", ".join(f'CASE WHEN {_missing(c)} THEN NULL ELSE "{c}" END AS "{c}"' for c in EXTRACT_COLUMNS)
    + " FROM extract_rows",
    "audit_trend": """SELECT check_name, CAST(year(check_timestamp) AS INTEGER) AS "year",
          CAST(month(check_timestamp) AS INTEGER) AS "month", count(*) AS runs,
          count(*) FILTER (WHERE check_result = 'FAIL') AS failures, max(row_count) AS max_row_count,
          arg_max(check_result, (check_timestamp, check_id)) AS last_result
        FROM audit_log GROUP BY 1, 2, 3""",
    "linked_dashboard": _linked(),
    "standardize_spellings": f"""WITH {STAGING_CTES},
        {_SPELLINGS}
        SELECT s.* REPLACE ({", ".join(f"best_{c}.spelling AS {c}" for c in _SPELLED)})
        FROM staging s {" ".join(f"JOIN best_{c} ON s.{c} = best_{c}.text" for c in _SPELLED)}""",
    "amount_mismatches": f"""WITH both_tables AS (SELECT * FROM extract_rows UNION ALL BY NAME SELECT * FROM correction_rows),
        {_lines('lines', 'both_tables')},
        {_parsed('parsed', 'lines')},
        priced AS (SELECT *, CAST(p_unit_price AS DOUBLE) AS p, p_quantity AS q FROM parsed WHERE p_unit_price IS NOT NULL AND p_quantity IS NOT NULL)
        {_MISMATCHES}""",
}
