"""Data-quality audit jobs over the raw feeds in a folder.

The ``*_SQL`` constants state the same results in DuckDB over the raw
feeds registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.jobs import star_schema, workspace
from bazaar.jobs.builds import (
    SILVER_PRODUCTS_ROWS_SQL,
    DIM_CUSTOMERS_ROWS_SQL,
    DIM_DATE_ROWS_SQL,
    DIM_PRODUCTS_ROWS_SQL,
    FACT_ROWS_SQL,
    INT_TEXT_SQL,
    REGION_PAIRS_SQL,
    SILVER_BRANDS_ROWS_SQL,
    SILVER_CALENDAR_ROWS_SQL,
    SILVER_CATEGORIES_ROWS_SQL,
    SILVER_CUSTOMERS_ROWS_SQL,
)
from bazaar.plans import audits
from bazaar.session import configure, open_files
from bazaar.sources.feeds import FEEDS, ORDER_ITEM_FIELDS, PRODUCTS, read_feed, read_feed_as_landed
from bazaar.sources.storage import path_exists


def _feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_feed(configure(spark), base, name)


def _landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_feed_as_landed(configure(spark), base, name)


def duplicate_category_codes(spark: SparkSession, base: str) -> DataFrame:
    """Category codes repeated in the feed once case and spaces are ignored."""
    return audits.duplicate_category_codes(_feed(spark, base, "raw_categories"))


def duplicate_product_ids(spark: SparkSession, base: str) -> DataFrame:
    """Product ids the feed repeats, and how many distinct versions they have."""
    raw = _feed(spark, base, "raw_products")
    return audits.versioned_keys(raw.where(raw.product_id.isNotNull()), ["product_id"],
                                 PRODUCTS.fieldNames())


def duplicate_customer_ids(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids the feed repeats, and how many distinct versions they have."""
    raw = _feed(spark, base, "raw_customers")
    return audits.versioned_keys(raw.where(raw.customer_id.isNotNull()), ["customer_id"], raw.columns)


def repaired_category_codes(spark: SparkSession, base: str) -> DataFrame:
    """Brand category codes after repair and whether each is a known category."""
    star = star_schema(spark, base)
    return audits.repaired_category_codes(star.silver_brands, star.silver_categories)


def rating_count_audit(spark: SparkSession, base: str) -> DataFrame:
    """Negative and missing rating counts before and after repair."""
    return audits.rating_count_audit(_feed(spark, base, "raw_products"))


def row_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each silver build against its raw feed."""
    star = star_schema(spark, base)
    return audits.row_reconciliation({
        "silver_order_items": (star.raw("raw_order_items"), star.silver_order_items),
        "silver_products": (star.raw("raw_products"), star.silver_products),
        "silver_customers": (star.raw("raw_customers"), star.silver_customers),
        "silver_brands": (star.raw("raw_brands"), star.silver_brands),
        "silver_categories": (star.raw("raw_categories"), star.silver_categories),
        "silver_calendar": (star.raw("raw_calendar"), star.silver_calendar),
    })


def fact_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first ten fact lines in a stable order."""
    return audits.fact_preview(star_schema(spark, base).fact, 10)


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """NULLs, blanks and distinct values of every column of every raw feed."""
    return audits.column_null_profile({n: _landed(spark, base, n) for n in FEEDS})


def parse_failure_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw values that are present but fail to parse, per parsed field."""
    return audits.parse_failure_counts(
        {n: _feed(spark, base, n) for n in ("raw_order_items", "raw_products", "raw_calendar")}
    )


def unmatched_regions(spark: SparkSession, base: str) -> DataFrame:
    """Customer (country, state) pairs the region map does not cover."""
    return audits.unmatched_regions(star_schema(spark, base).silver_customers)


def fact_orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    """Fact lines whose product or customer is missing from its dimension."""
    star = star_schema(spark, base)
    return audits.fact_orphan_keys(star.fact, star.dim_products, star.dim_customers)


def currency_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Fact lines that do and do not convert to INR, per matched currency."""
    return audits.currency_coverage(star_schema(spark, base).fact)


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row and column count of each raw feed."""
    return audits.table_profile({n: _landed(spark, base, n) for n in FEEDS})


def fact_dates_missing_from_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Fact date keys that the date dimension lacks."""
    star = star_schema(spark, base)
    return audits.fact_dates_missing_from_calendar(star.fact, star.dim_date)


def order_items_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Raw order lines that fail validation, with reasons, written to a quarantine table.

    One pass writes every line partitioned by its check outcome; the two
    partitions are then named as the ``order_items_quarantine`` table and
    the ``order_items_validated`` table that the silver build can read.
    """
    lake = workspace(spark, "quarantine")
    raw = _feed(spark, base, "raw_order_items")
    checked = audits.checked_order_lines(raw)
    with open_files(spark, 2):  # one per outcome, so that lines needn't be sorted by it
        lake.replace(checked, "bronze", "order_items_checked", partition_by=[audits.CHECK])
    folder = lake.location("bronze", "order_items_checked")
    for outcome, table in (("valid", "order_items_validated"), ("quarantine", "order_items_quarantine")):
        path = f"{folder}/{audits.CHECK}={outcome}"
        if path_exists(spark, path):
            lake.register("bronze", table, path)
        else:
            lake.replace(checked.where(F.lit(False)).drop(audits.CHECK), "bronze", table)
    return lake.table("bronze", "order_items_quarantine").select(*audits.QUARANTINE_COLUMNS, "failed_fields")


def order_line_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Order lines sent more than once and how their versions disagree."""
    return audits.order_line_conflicts(_feed(spark, base, "raw_order_items"), ORDER_ITEM_FIELDS)


def late_arriving_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per landing file, lines that arrived more than a day after their order time."""
    return audits.late_arriving_lines(_feed(spark, base, "raw_order_items"))


def product_category_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Products whose category code differs from their brand's."""
    star = star_schema(spark, base)
    return audits.product_category_mismatch(star.silver_products, star.silver_brands)


def landing_latency_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per landing day, how many files and lines landed and how late they were."""
    return audits.landing_latency_daily(_feed(spark, base, "raw_order_items"))


# --- DuckDB statements of the same results -------------------------------------------

DUPLICATE_CATEGORY_CODES_SQL = """
SELECT upper(trim(category_code, ' ')) AS category_code, count(*) AS row_count,
  count(DISTINCT category_code) AS spellings, count(DISTINCT category_name) AS names
FROM raw_categories GROUP BY 1 HAVING count(*) > 1"""

DUPLICATE_PRODUCT_IDS_SQL = """
WITH versions AS (
  SELECT product_id, count(*) AS n FROM raw_products WHERE product_id IS NOT NULL
  GROUP BY product_id, sku, category_code, brand_code, color, size, material, weight_grams, length_cm,
    width_cm, height_cm, rating_count
)
SELECT product_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count
FROM versions GROUP BY 1 HAVING sum(n) > 1"""

DUPLICATE_CUSTOMER_IDS_SQL = """
WITH versions AS (
  SELECT customer_id, count(*) AS n FROM raw_customers WHERE customer_id IS NOT NULL
  GROUP BY customer_id, phone, country_code, country, state
)
SELECT customer_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count
FROM versions GROUP BY 1 HAVING sum(n) > 1"""

REPAIRED_CATEGORY_CODES_SQL = f"""WITH {SILVER_BRANDS_ROWS_SQL}, {SILVER_CATEGORIES_ROWS_SQL}
SELECT b.category_code, count(*) AS brand_rows,
  bool_or(b.category_code IN (SELECT category_code FROM silver_categories WHERE category_code IS NOT NULL))
    IS TRUE AS known
FROM silver_brands b GROUP BY 1"""

RATING_COUNT_AUDIT_SQL = """
SELECT CAST(count_if(COALESCE(rating_count < 0, false)) AS BIGINT) AS negative_before,
  CAST(count_if(rating_count IS NULL) AS BIGINT) AS null_before,
  CAST(0 AS BIGINT) AS negative_after, CAST(0 AS BIGINT) AS null_after,
  CAST(count_if(rating_count IS NULL OR COALESCE(rating_count = 0, false)) AS BIGINT) AS zero_after
FROM raw_products"""

ROW_RECONCILIATION_SQL = f"""WITH {SILVER_CATEGORIES_ROWS_SQL}, {SILVER_CALENDAR_ROWS_SQL},
counts(table_name, rows_before, rows_after) AS (
  SELECT 'silver_order_items', (SELECT count(*) FROM raw_order_items),
    (SELECT count(*) FROM (SELECT DISTINCT order_id, item_seq FROM raw_order_items))
  UNION ALL SELECT 'silver_products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM raw_products)
  UNION ALL SELECT 'silver_customers', (SELECT count(*) FROM raw_customers),
    (SELECT count(*) FROM raw_customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'silver_brands', (SELECT count(*) FROM raw_brands), (SELECT count(*) FROM raw_brands)
  UNION ALL SELECT 'silver_categories', (SELECT count(*) FROM raw_categories),
    (SELECT count(*) FROM silver_categories)
  UNION ALL SELECT 'silver_calendar', (SELECT count(*) FROM raw_calendar), (SELECT count(*) FROM silver_calendar)
)
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_removed FROM counts"""

FACT_PREVIEW_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT * FROM fact ORDER BY transaction_id NULLS LAST, seq_no NULLS LAST, date_id NULLS LAST,
  transaction_date NULLS LAST, transaction_ts NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST,
  channel NULLS LAST, coupon_code NULLS LAST, coupon_flag NULLS LAST, unit_price_currency NULLS LAST,
  quantity NULLS LAST, unit_price NULLS LAST, gross_amount NULLS LAST, discount_percent NULLS LAST,
  discount_amount NULLS LAST, tax_amount NULLS LAST, net_amount NULLS LAST, net_amount_inr NULLS LAST
LIMIT 10"""

ORDER_TS_PARSE_SQL = """COALESCE(
  CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(order_ts, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}')
       THEN try_strptime(order_ts, '%d-%m-%Y %H:%M') END)"""

# Per raw field, when its present text fails the silver parse.
PARSE_FAILS_SQL = {
    "raw_order_items": {
        "dt": "dt IS NOT NULL AND (NOT regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "OR try_strptime(dt, '%Y-%m-%d') IS NULL)",
        "order_ts": f"order_ts IS NOT NULL AND {ORDER_TS_PARSE_SQL} IS NULL",
        "item_seq": f"item_seq IS NOT NULL AND (NOT regexp_full_match(item_seq, {INT_TEXT_SQL}) "
                    "OR TRY_CAST(item_seq AS INTEGER) IS NULL)",
        "quantity": f"quantity IS NOT NULL AND quantity <> 'Two' AND (NOT regexp_full_match(quantity, "
                    f"{INT_TEXT_SQL}) OR TRY_CAST(quantity AS INTEGER) IS NULL)",
        "unit_price": "unit_price IS NOT NULL AND TRY_CAST(replace(unit_price, '$', '') AS DECIMAL(18,4)) IS NULL",
        "discount_pct": "discount_pct IS NOT NULL "
                        "AND TRY_CAST(replace(discount_pct, '%', '') AS DECIMAL(9,4)) IS NULL",
        "tax_amount": "tax_amount IS NOT NULL "
                      "AND TRY_CAST(regexp_replace(tax_amount, '[^0-9.\\-]', '', 'g') AS DECIMAL(18,4)) IS NULL",
    },
    "raw_products": {
        "weight_grams": f"weight_grams IS NOT NULL AND (NOT regexp_full_match(replace(weight_grams, 'g', ''), "
                        f"{INT_TEXT_SQL}) OR TRY_CAST(replace(weight_grams, 'g', '') AS INTEGER) IS NULL)",
        "length_cm": "length_cm IS NOT NULL AND TRY_CAST(replace(length_cm, ',', '.') AS FLOAT) IS NULL",
    },
    "raw_calendar": {
        "date": "date IS NOT NULL AND (NOT regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
                "OR try_strptime(date, '%d-%m-%Y') IS NULL)",
    },
}

PARSE_FAILURE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{field}' AS column_name, count({field}) AS present, "
    f"CAST(count_if(COALESCE({fails}, false)) AS BIGINT) AS failed FROM {table}"
    for table, fields in PARSE_FAILS_SQL.items()
    for field, fails in fields.items()
)

_LINE_FAILS = PARSE_FAILS_SQL["raw_order_items"]
_QUARANTINE_CHECKS = {
    "dt": _LINE_FAILS["dt"],
    "order_ts": _LINE_FAILS["order_ts"],
    "order_id": "order_id IS NULL",
    "item_seq": f"item_seq IS NULL OR ({_LINE_FAILS['item_seq']})",
    "product_id": "product_id IS NULL",
    "quantity": _LINE_FAILS["quantity"],
    "unit_price": _LINE_FAILS["unit_price"],
    "discount_pct": _LINE_FAILS["discount_pct"],
    "tax_amount": _LINE_FAILS["tax_amount"],
}

ORDER_ITEMS_QUARANTINE_SQL = """
WITH checked AS (
  SELECT *, list_filter([""" + ",\n    ".join(
    f"CASE WHEN {cond} THEN '{field}' END" for field, cond in _QUARANTINE_CHECKS.items()
) + """], lambda x: x IS NOT NULL) AS failed_fields
  FROM raw_order_items
)
SELECT order_id, item_seq, dt, order_ts, product_id, quantity, unit_price, discount_pct, tax_amount,
  customer_id, unit_price_currency, channel, coupon_code, landing_file, failed_fields
FROM checked WHERE len(failed_fields) > 0"""

UNMATCHED_REGIONS_SQL = f"""WITH {SILVER_CUSTOMERS_ROWS_SQL}, {REGION_PAIRS_SQL}
SELECT c.country, c.state, count(*) AS customer_rows
FROM silver_customers c LEFT JOIN region_map m ON c.country = m.country AND c.state = m.state
WHERE m.region IS NULL GROUP BY 1, 2"""

FACT_ORPHAN_KEYS_SQL = f"""WITH {FACT_ROWS_SQL}, {DIM_PRODUCTS_ROWS_SQL}, {DIM_CUSTOMERS_ROWS_SQL}
SELECT 'product' AS kind, product_id AS id, count(*) AS line_count,
  CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
FROM fact WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_products
  WHERE product_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'customer', customer_id, count(*), CAST(sum(net_amount_inr) AS BIGINT)
FROM fact WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customers
  WHERE customer_id IS NOT NULL)
GROUP BY 2"""

CURRENCY_COVERAGE_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT upper(trim(unit_price_currency, ' ')) AS currency_key,
  CAST(CASE upper(trim(unit_price_currency, ' '))
    WHEN 'INR' THEN 1.00 WHEN 'AED' THEN 24.18 WHEN 'AUD' THEN 57.55 WHEN 'CAD' THEN 62.93
    WHEN 'GBP' THEN 117.98 WHEN 'SGD' THEN 68.18 WHEN 'USD' THEN 88.29 END AS DOUBLE) AS inr_rate,
  count(DISTINCT unit_price_currency) AS raw_spellings, count(*) AS line_count,
  CAST(count_if(net_amount_inr IS NULL) AS BIGINT) AS unconverted_lines
FROM fact GROUP BY 1, 2"""

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {n})) AS INTEGER) AS column_count"
    for n in FEEDS
)

FACT_DATES_MISSING_FROM_CALENDAR_SQL = f"""WITH {FACT_ROWS_SQL}, {DIM_DATE_ROWS_SQL}
SELECT date_id, min(transaction_date) AS transaction_date, count(*) AS line_count,
  CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
FROM fact WHERE date_id IS NOT NULL
  AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)
GROUP BY 1"""

ORDER_LINE_CONFLICTS_SQL = """
WITH versions AS (
  SELECT order_id, item_seq, count(*) AS n, min(landed_at) AS first_at, max(landed_at) AS last_at
  FROM raw_order_items
  GROUP BY dt, order_ts, customer_id, order_id, item_seq, product_id, quantity, unit_price_currency,
    unit_price, discount_pct, tax_amount, channel, coupon_code
),
files AS (
  SELECT order_id, item_seq, count(DISTINCT landing_file) AS file_count FROM raw_order_items GROUP BY 1, 2
),
keyed AS (
  SELECT order_id, item_seq, CAST(sum(n) AS BIGINT) AS line_count, count(*) AS version_count,
    min(first_at) AS first_landed_at, max(last_at) AS last_landed_at
  FROM versions GROUP BY 1, 2
)
SELECT k.order_id, k.item_seq, k.line_count, k.version_count, f.file_count, k.first_landed_at,
  k.last_landed_at
FROM keyed k JOIN files f ON k.order_id IS NOT DISTINCT FROM f.order_id
  AND k.item_seq IS NOT DISTINCT FROM f.item_seq
WHERE k.line_count > 1"""

LATE_ARRIVING_LINES_SQL = """
WITH parsed AS (
  SELECT landing_file, landed_at, COALESCE(
    CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(order_ts, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_ts, '%d-%m-%Y %H:%M') END) AS ts
  FROM raw_order_items
)
SELECT landing_file, max(landed_at) AS landed_at, count(*) AS line_count,
  CAST(count_if(ts IS NULL) AS BIGINT) AS unparsed_ts_lines,
  CAST(count_if(COALESCE(epoch(landed_at) - epoch(ts) > 86400, false)) AS BIGINT) AS late_lines,
  CAST(max(epoch(landed_at) - epoch(ts)) AS BIGINT) AS max_delay_seconds
FROM parsed GROUP BY 1"""



# Columns of each feed as landed, and whether each is text (blanks are counted for text only).
LANDED_COLUMNS = {
    "raw_order_items": [(c, True) for c in ORDER_ITEM_FIELDS] + [("landing_file", True), ("landed_at", False)],
    "raw_products": [(f.name, f.dataType.simpleString() == "string") for f in PRODUCTS.fields]
    + [("file_name", True), ("ingest_timestamp", False)],
    "raw_customers": [(c, True) for c in ("customer_id", "phone", "country_code", "country", "state")],
    "raw_brands": [(c, True) for c in ("brand_id", "brand_name", "category_code")],
    "raw_categories": [(c, True) for c in ("category_code", "category_name")],
    "raw_calendar": [("date", True), ("year", False), ("day_name", True), ("quarter", False),
                     ("week_of_year", False)],
}

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
    f"CAST(count_if({col} IS NULL) AS BIGINT) AS null_count, "
    + (f"CAST(count_if(COALESCE(trim({col}, ' ') = '', false)) AS BIGINT)" if is_text else "CAST(0 AS BIGINT)")
    + f" AS blank_count, count(DISTINCT {col}) AS distinct_count FROM {table}"
    for table, cols in LANDED_COLUMNS.items()
    for col, is_text in cols
)

PRODUCT_CATEGORY_MISMATCH_SQL = f"""WITH {SILVER_PRODUCTS_ROWS_SQL}, {SILVER_BRANDS_ROWS_SQL},
brand_category AS (
  SELECT brand_code, min(category_code) AS brand_category_code FROM silver_brands
  WHERE brand_code IS NOT NULL GROUP BY 1
)
SELECT DISTINCT p.product_id, p.brand_code, p.category_code AS product_category_code, b.brand_category_code
FROM silver_products p JOIN brand_category b ON p.brand_code = b.brand_code
WHERE p.category_code IS DISTINCT FROM b.brand_category_code"""

LANDING_LATENCY_DAILY_SQL = f"""
WITH parsed AS (
  SELECT landing_file, landed_at, {ORDER_TS_PARSE_SQL} AS ts FROM raw_order_items
),
delays AS (
  SELECT *, (epoch(landed_at) - epoch(ts)) / 60 AS delay_minutes FROM parsed
)
SELECT CAST(landed_at AS DATE) AS landed_date, count(DISTINCT landing_file) AS files, count(*) AS line_count,
  CAST(count_if(ts IS NULL) AS BIGINT) AS unparsed_ts_lines, avg(delay_minutes) AS avg_delay_minutes,
  CAST(trunc(max(delay_minutes)) AS BIGINT) AS max_delay_minutes,
  CAST(count_if(COALESCE(delay_minutes > 1440, false)) AS BIGINT) AS late_lines
FROM delays GROUP BY 1"""
