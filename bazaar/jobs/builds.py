"""Table-build jobs: bronze, silver, gold and the full refresh.

Each job replaces its table (and the stored tables it reads) in the feeds'
lakehouse and returns the stored table. The ``*_SQL`` constants state the
same results in DuckDB SQL over the raw feeds registered as views under
their names; the tests compare both engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.jobs import lakehouse
from bazaar.plans.refresh import Refresh


def build_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Write one build, after the stored tables it reads, and return it."""
    return Refresh(spark, base, lakehouse(spark, base)).stored(name)


def bronze_order_items(spark: SparkSession, base: str) -> DataFrame:
    """Order-line files landed as text with their landing file and one load time."""
    return build_table(spark, base, "bronze_order_items")


def bronze_products(spark: SparkSession, base: str) -> DataFrame:
    """The product feed under its declared types, with lineage."""
    return build_table(spark, base, "bronze_products")


def bronze_customers(spark: SparkSession, base: str) -> DataFrame:
    """The customer feed as text, with lineage."""
    return build_table(spark, base, "bronze_customers")


def bronze_brands(spark: SparkSession, base: str) -> DataFrame:
    """The brand feed as text, with lineage."""
    return build_table(spark, base, "bronze_brands")


def bronze_categories(spark: SparkSession, base: str) -> DataFrame:
    """The category feed as text, with lineage."""
    return build_table(spark, base, "bronze_categories")


def bronze_calendar(spark: SparkSession, base: str) -> DataFrame:
    """The calendar feed under its declared types, with lineage."""
    return build_table(spark, base, "bronze_calendar")


def silver_order_items(spark: SparkSession, base: str) -> DataFrame:
    """Latest landed version of each order line, typed and repaired."""
    return build_table(spark, base, "silver_order_items")


def silver_products(spark: SparkSession, base: str) -> DataFrame:
    """Products with numeric sizes, upper-case codes and repaired materials and ratings."""
    return build_table(spark, base, "silver_products")


def silver_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers with an id, missing phones filled."""
    return build_table(spark, base, "silver_customers")


def silver_brands(spark: SparkSession, base: str) -> DataFrame:
    """Brands with tidy names and codes."""
    return build_table(spark, base, "silver_brands")


def silver_categories(spark: SparkSession, base: str) -> DataFrame:
    """One row per upper-cased category code."""
    return build_table(spark, base, "silver_categories")


def silver_calendar(spark: SparkSession, base: str) -> DataFrame:
    """One row per parsed date with tidy day names and labels."""
    return build_table(spark, base, "silver_calendar")


def dim_products(spark: SparkSession, base: str) -> DataFrame:
    """Product dimension with brand and category names."""
    return build_table(spark, base, "dim_products")


def dim_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customer dimension with sales regions."""
    return build_table(spark, base, "dim_customers")


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    """Date dimension with integer key, month name and weekend flag."""
    return build_table(spark, base, "dim_date")


def dim_categories(spark: SparkSession, base: str) -> DataFrame:
    """Category dimension."""
    return build_table(spark, base, "dim_categories")


def fact_order_items(spark: SparkSession, base: str) -> DataFrame:
    """The order-line fact, checked to have one row per silver order line."""
    return build_table(spark, base, "fact_order_items")


def full_refresh_all_layers(spark: SparkSession, base: str) -> DataFrame:
    """Every bronze, silver and gold table in dependency order; one row per table written."""
    return Refresh(spark, base, lakehouse(spark, base)).run_all()


# --- DuckDB statements of the same results -------------------------------------------

INT_TEXT_SQL = r"'\s*[+-]?[0-9]+\s*'"

RAW_FIELDS_SQL = ("dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id", "quantity",
                  "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel", "coupon_code")

RAW_TIE_ORDER_SQL = ", ".join(f"{c} NULLS LAST" for c in RAW_FIELDS_SQL)


def typed_lines_sql(source: str, where: str = "TRUE") -> str:
    """A ``silver_lines`` CTE typing the raw order lines of CTE ``source`` that pass ``where``."""
    return f"""
silver_lines AS (
  SELECT
    CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS dt,
    COALESCE(
      CASE WHEN regexp_full_match(order_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(order_ts, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(order_ts, '%d-%m-%Y %H:%M') END) AS order_ts,
    customer_id,
    order_id,
    CASE WHEN regexp_full_match(item_seq, {INT_TEXT_SQL}) THEN TRY_CAST(item_seq AS INTEGER) END AS item_seq,
    product_id,
    CASE WHEN quantity = 'Two' THEN 2
         WHEN regexp_full_match(quantity, {INT_TEXT_SQL}) THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
    unit_price_currency,
    TRY_CAST(replace(unit_price, '$', '') AS DECIMAL(18,4)) AS unit_price,
    TRY_CAST(replace(discount_pct, '%', '') AS DECIMAL(9,4)) AS discount_pct,
    TRY_CAST(regexp_replace(tax_amount, '[^0-9.\\-]', '', 'g') AS DECIMAL(18,4)) AS tax_amount,
    CASE WHEN channel = 'web' THEN 'Website' WHEN channel = 'app' THEN 'Mobile' ELSE channel END AS channel,
    lower(trim(coupon_code, ' ')) AS coupon_code,
    landing_file AS _source_file
  FROM {source} WHERE {where}
)"""


SILVER_ORDER_LINES_SQL = f"""
ranked_lines AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id, item_seq ORDER BY landed_at DESC NULLS LAST, {RAW_TIE_ORDER_SQL}
  ) AS rn
  FROM raw_order_items
),""" + typed_lines_sql("ranked_lines", "rn = 1")

PRICING_SQL = """
priced_lines AS (
  SELECT *,
    CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(20,4)) AS gross,
    CAST(CASE upper(trim(unit_price_currency, ' '))
      WHEN 'INR' THEN 1.00 WHEN 'AED' THEN 24.18 WHEN 'AUD' THEN 57.55 WHEN 'CAD' THEN 62.93
      WHEN 'GBP' THEN 117.98 WHEN 'SGD' THEN 68.18 WHEN 'USD' THEN 88.29 END AS DECIMAL(10,4)) AS rate
  FROM silver_lines
),
discounted_lines AS (
  SELECT *, CAST(ceil(gross * CAST(discount_pct AS DECIMAL(9,4)) * 0.01) AS BIGINT) AS discount
  FROM priced_lines
),
netted_lines AS (
  SELECT *, CAST(gross - CAST(discount AS DECIMAL(20,0)) + CAST(tax_amount AS DECIMAL(20,4)) AS DECIMAL(20,4)) AS net
  FROM discounted_lines
),
fact AS (
  SELECT
    CAST(year(dt) * 10000 + month(dt) * 100 + day(dt) AS INTEGER) AS date_id,
    dt AS transaction_date,
    order_ts AS transaction_ts,
    order_id AS transaction_id,
    customer_id,
    item_seq AS seq_no,
    product_id,
    channel,
    coupon_code,
    CASE WHEN coupon_code IS NULL THEN 0 ELSE 1 END AS coupon_flag,
    unit_price_currency,
    quantity,
    CAST(unit_price AS DOUBLE) AS unit_price,
    CAST(gross AS DOUBLE) AS gross_amount,
    CAST(discount_pct AS DOUBLE) AS discount_percent,
    discount AS discount_amount,
    CAST(tax_amount AS DOUBLE) AS tax_amount,
    CAST(net AS DOUBLE) AS net_amount,
    CAST(ceil(net * rate) AS BIGINT) AS net_amount_inr
  FROM netted_lines
)"""

FACT_ROWS_SQL = SILVER_ORDER_LINES_SQL + "," + PRICING_SQL

FACT_ORDER_ITEMS_SQL = f"WITH {FACT_ROWS_SQL}\nSELECT * FROM fact"

SILVER_PRODUCTS_ROWS_SQL = r"""
silver_products AS (
  SELECT product_id, sku,
    upper(trim(category_code, ' ')) AS category_code,
    upper(trim(brand_code, ' ')) AS brand_code,
    color, size,
    CASE material WHEN 'Coton' THEN 'Cotton' WHEN 'Alumium' THEN 'Aluminum'
                  WHEN 'Ruber' THEN 'Rubber' ELSE material END AS material,
    CASE WHEN regexp_full_match(replace(weight_grams, 'g', ''), '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(replace(weight_grams, 'g', '') AS INTEGER) END AS weight_grams,
    TRY_CAST(replace(length_cm, ',', '.') AS FLOAT) AS length_cm,
    width_cm, height_cm,
    COALESCE(abs(rating_count), 0) AS rating_count
  FROM raw_products
)"""

SILVER_PRODUCTS_SQL = f"WITH {SILVER_PRODUCTS_ROWS_SQL}\nSELECT * FROM silver_products"

SILVER_CUSTOMERS_ROWS_SQL = """
silver_customers AS (
  SELECT customer_id, COALESCE(phone, 'Not Available') AS phone, country_code, country, state
  FROM raw_customers WHERE customer_id IS NOT NULL
)"""

SILVER_CUSTOMERS_SQL = f"WITH {SILVER_CUSTOMERS_ROWS_SQL}\nSELECT * FROM silver_customers"

SILVER_BRANDS_ROWS_SQL = r"""
silver_brands AS (
  SELECT trim(brand_name, ' ') AS brand_name,
    CASE upper(trim(category_code, ' '))
      WHEN 'GROCERY' THEN 'GRCY' WHEN 'BOOKS' THEN 'BKS' WHEN 'TOYS' THEN 'TOY'
      ELSE upper(trim(category_code, ' ')) END AS category_code,
    upper(trim(regexp_replace(brand_id, '[^A-Za-z0-9\s]', '', 'g'), ' ')) AS brand_code
  FROM raw_brands
)"""

SILVER_BRANDS_SQL = f"WITH {SILVER_BRANDS_ROWS_SQL}\nSELECT * FROM silver_brands"

SILVER_CATEGORIES_ROWS_SQL = """
silver_categories AS (
  SELECT upper(trim(category_code, ' ')) AS category_code, min(category_name) AS category_name
  FROM raw_categories GROUP BY 1
)"""

SILVER_CATEGORIES_SQL = f"WITH {SILVER_CATEGORIES_ROWS_SQL}\nSELECT * FROM silver_categories"

SILVER_CALENDAR_ROWS_SQL = """
parsed_calendar AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                 THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS parsed_date
  FROM raw_calendar
),
first_calendar AS (
  SELECT *, row_number() OVER (PARTITION BY parsed_date ORDER BY date NULLS LAST, year NULLS LAST,
    day_name NULLS LAST, quarter NULLS LAST, week_of_year NULLS LAST) AS rn
  FROM parsed_calendar
),
silver_calendar AS (
  SELECT parsed_date AS date, year,
    CASE WHEN day_name IS NOT NULL THEN array_to_string(list_transform(string_split(lower(day_name), ' '),
         lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END AS day_name,
    'Q' || CAST(quarter AS VARCHAR) || '-' || CAST(year AS VARCHAR) AS quarter,
    'Week' || CAST(abs(week_of_year) AS VARCHAR) || '-' || CAST(year AS VARCHAR) AS week
  FROM first_calendar WHERE rn = 1
)"""

SILVER_CALENDAR_SQL = f"WITH {SILVER_CALENDAR_ROWS_SQL}\nSELECT * FROM silver_calendar"

DIM_CATEGORIES_SQL = f"WITH {SILVER_CATEGORIES_ROWS_SQL}\nSELECT category_code, category_name FROM silver_categories"

DIM_DATE_ROWS_SQL = SILVER_CALENDAR_ROWS_SQL + """,
dim_date AS (
  SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_id,
    date, year, monthname(date) AS month_name, day_name,
    CASE WHEN day_name IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS is_weekend,
    quarter, week
  FROM silver_calendar
)"""

DIM_DATE_SQL = f"WITH {DIM_DATE_ROWS_SQL}\nSELECT * FROM dim_date"

REGION_PAIRS_SQL = """
region_map(country, state, region) AS (VALUES
  ('India', 'MH', 'West'), ('India', 'GJ', 'West'), ('India', 'RJ', 'West'),
  ('India', 'KA', 'South'), ('India', 'TN', 'South'), ('India', 'TS', 'South'),
  ('India', 'AP', 'South'), ('India', 'KL', 'South'),
  ('India', 'UP', 'North'), ('India', 'WB', 'North'), ('India', 'DL', 'North'),
  ('Australia', 'VIC', 'SouthEast'), ('Australia', 'WA', 'West'),
  ('Australia', 'NSW', 'East'), ('Australia', 'QLD', 'NorthEast'),
  ('United Kingdom', 'ENG', 'England'), ('United Kingdom', 'WLS', 'Wales'),
  ('United Kingdom', 'NIR', 'Northern Ireland'), ('United Kingdom', 'SCT', 'Scotland'),
  ('United States', 'MA', 'NorthEast'), ('United States', 'NJ', 'NorthEast'),
  ('United States', 'NY', 'NorthEast'), ('United States', 'FL', 'South'),
  ('United States', 'TX', 'South'), ('United States', 'CA', 'West'),
  ('United Arab Emirates', 'AUH', 'Abu Dhabi'), ('United Arab Emirates', 'DU', 'Dubai'),
  ('United Arab Emirates', 'SHJ', 'Sharjah'),
  ('Singapore', 'SG', 'Singapore'),
  ('Canada', 'BC', 'West'), ('Canada', 'AB', 'West'), ('Canada', 'ON', 'East'),
  ('Canada', 'QC', 'East'), ('Canada', 'NS', 'East'), ('Canada', 'IL', 'Other')
)"""

DIM_CUSTOMERS_ROWS_SQL = SILVER_CUSTOMERS_ROWS_SQL + "," + REGION_PAIRS_SQL + """,
dim_customers AS (
  SELECT c.country, c.state, c.customer_id, c.phone, c.country_code, COALESCE(m.region, 'Other') AS region
  FROM silver_customers c LEFT JOIN region_map m ON c.country = m.country AND c.state = m.state
)"""

DIM_CUSTOMERS_SQL = f"WITH {DIM_CUSTOMERS_ROWS_SQL}\nSELECT * FROM dim_customers"

DIM_PRODUCTS_ROWS_SQL = ",".join(
    [SILVER_PRODUCTS_ROWS_SQL, SILVER_BRANDS_ROWS_SQL, SILVER_CATEGORIES_ROWS_SQL]
) + """,
ranked_brands AS (
  SELECT b.brand_code, b.brand_name, c.category_name,
    row_number() OVER (PARTITION BY b.brand_code ORDER BY b.brand_name IS NULL, b.brand_name,
                       c.category_name IS NULL, c.category_name) AS rn
  FROM silver_brands b JOIN silver_categories c ON b.category_code = c.category_code
),
dim_products AS (
  SELECT p.product_id, p.sku, p.category_code,
    COALESCE(b.category_name, 'Not Available') AS category_name,
    p.brand_code,
    COALESCE(b.brand_name, 'Not Available') AS brand_name,
    p.color, p.size, p.material, p.weight_grams, p.length_cm, p.width_cm, p.height_cm, p.rating_count
  FROM silver_products p LEFT JOIN (SELECT * FROM ranked_brands WHERE rn = 1) b
    ON p.brand_code = b.brand_code
)"""

DIM_PRODUCTS_SQL = f"WITH {DIM_PRODUCTS_ROWS_SQL}\nSELECT * FROM dim_products"

# Rows and columns of every table a full refresh writes, in build order.
_REFRESH_COUNTS = [
    ("bronze", "bronze_order_items", "SELECT count(*) FROM raw_order_items", 15),
    ("bronze", "bronze_products", "SELECT count(*) FROM raw_products", 14),
    ("bronze", "bronze_customers", "SELECT count(*) FROM raw_customers", 7),
    ("bronze", "bronze_brands", "SELECT count(*) FROM raw_brands", 5),
    ("bronze", "bronze_categories", "SELECT count(*) FROM raw_categories", 4),
    ("bronze", "bronze_calendar", "SELECT count(*) FROM raw_calendar", 7),
    ("silver", "silver_order_items", "SELECT count(*) FROM (SELECT DISTINCT order_id, item_seq FROM raw_order_items)", 15),
    ("silver", "silver_products", "SELECT count(*) FROM raw_products", 12),
    ("silver", "silver_customers", "SELECT count(*) FROM raw_customers WHERE customer_id IS NOT NULL", 5),
    ("silver", "silver_brands", "SELECT count(*) FROM raw_brands", 3),
    ("silver", "silver_categories", "SELECT count(*) FROM silver_categories", 2),
    ("silver", "silver_calendar", "SELECT count(*) FROM silver_calendar", 5),
    ("gold", "dim_products", "SELECT count(*) FROM raw_products", 14),
    ("gold", "dim_customers", "SELECT count(*) FROM raw_customers WHERE customer_id IS NOT NULL", 6),
    ("gold", "dim_date", "SELECT count(*) FROM silver_calendar", 8),
    ("gold", "dim_categories", "SELECT count(*) FROM silver_categories", 2),
    ("gold", "fact_order_items", "SELECT count(*) FROM (SELECT DISTINCT order_id, item_seq FROM raw_order_items)", 19),
]

FULL_REFRESH_ALL_LAYERS_SQL = f"WITH {SILVER_CATEGORIES_ROWS_SQL}, {SILVER_CALENDAR_ROWS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, ({count}) AS row_count, "
    f"CAST({columns} AS INTEGER) AS column_count"
    for layer, name, count, columns in _REFRESH_COUNTS
)
