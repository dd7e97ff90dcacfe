"""Basket, identity and model jobs over the raw feeds in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import lookups
from bazaar.jobs import star_schema
from bazaar.jobs.builds import FACT_ROWS_SQL, SILVER_CUSTOMERS_ROWS_SQL
from bazaar.jobs.reports import PRODUCT_CATEGORY_SQL
from bazaar.plans import basket, customers, history, lifetime, models, patterns, returns
from bazaar.session import configure
from bazaar.sources.feeds import CUSTOMER_SNAPSHOTS, read_feed
from bazaar.streaming import sessions


def frequently_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs bought together in at least three orders, with support and confidence."""
    return basket.frequently_bought_together(star_schema(spark, base).fact, 3)


def customer_identity_components(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids linked by shared phone numbers, with their component."""
    return basket.customer_identity_components(star_schema(spark, base).silver_customers)


def dim_customers_history(spark: SparkSession, base: str) -> DataFrame:
    """Dated versions of each customer's attributes, from the monthly exports of the customer list."""
    exports = read_feed(configure(spark), base, "raw_customer_snapshots", CUSTOMER_SNAPSHOTS)
    attributes = ("phone", "country_code", "country", "state")
    versions = history.dated_versions(exports.fillna({"phone": basket.MISSING_PHONE}), "customer_id", "snapshot_date", attributes)
    return versions.withColumn("region", lookups.region_for(F.col("country"), F.col("state")))


def fact_customer_as_of_order(spark: SparkSession, base: str) -> DataFrame:
    """Each order line with its customer's address and region on the order date."""
    return history.fact_customer_as_of_order(star_schema(spark, base).fact, dim_customers_history(spark, base))


def customer_segments(spark: SparkSession, base: str) -> DataFrame:
    """Behavioural segments from recency, frequency and spend."""
    summary = customers.customer_purchase_summary(star_schema(spark, base).fact)
    return models.customer_segments(customers.buying_behaviour(summary))


def category_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Daily units per category for the 28 days after the last sale."""
    star = star_schema(spark, base)
    return models.category_demand_forecast(models.daily_category_units(star.fact, star.dim_products))


def product_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ten recommended products per customer from purchase history."""
    return models.product_recommendations(star_schema(spark, base).fact, 10)


def purchase_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Product sequences that at least 5% of all customers, and 20 of them, bought one after another."""
    return patterns.purchase_sequences(star_schema(spark, base).fact)


def product_price_response(spark: SparkSession, base: str) -> DataFrame:
    """How strongly the quantity on an order line reacts to the price paid, per product."""
    return patterns.price_response(star_schema(spark, base).fact)


def unusual_sales_days(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a category sold far more or fewer units than is usual for the weekday and season."""
    star = star_schema(spark, base)
    return patterns.unusual_sales_days(models.daily_category_units(star.fact, star.dim_products).checkpoint())


def returns_matched_to_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Each returned unit with the purchase it came from, oldest first, or with none."""
    return returns.match_returns(star_schema(spark, base).fact)


def customer_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    """Orders and INR spend expected from each customer in the next 180 days."""
    return lifetime.lifetime_value(star_schema(spark, base).fact)


def event_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's visits, with their events and purchases."""
    events = configure(spark).read.parquet(f"{base.rstrip('/')}/events.parquet")
    return sessions.event_sessions(events.withColumn("ts", F.col("ts").cast("timestamp")))


# --- DuckDB statements of the same results -------------------------------------------

FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""WITH {FACT_ROWS_SQL},
basket_items AS (
  SELECT DISTINCT transaction_id, product_id FROM fact
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
),
basket_count AS (SELECT count(DISTINCT transaction_id) AS n FROM basket_items),
item_baskets AS (SELECT product_id, count(*) AS c FROM basket_items GROUP BY 1),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS order_count
  FROM basket_items x JOIN basket_items y
    ON x.transaction_id = y.transaction_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT p.product_a, p.product_b, p.order_count, p.order_count / n.n AS support,
  p.order_count / a.c AS confidence_a_b, p.order_count / b.c AS confidence_b_a
FROM pairs p, basket_count n, item_baskets a, item_baskets b
WHERE a.product_id = p.product_a AND b.product_id = p.product_b"""

CUSTOMER_IDENTITY_COMPONENTS_SQL = f"""WITH RECURSIVE {SILVER_CUSTOMERS_ROWS_SQL},
links AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
  FROM silver_customers a JOIN silver_customers b ON a.phone = b.phone
  WHERE a.phone <> 'Not Available'
),
reach(src, dst) AS (
  SELECT DISTINCT customer_id, customer_id FROM silver_customers
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
)
SELECT src AS customer_id, min(dst) AS component_id, count(DISTINCT dst) AS component_size
FROM reach GROUP BY 1"""

PRODUCT_PRICE_RESPONSE_SQL = f"""WITH {FACT_ROWS_SQL},
lines AS (
  SELECT product_id, upper(trim(unit_price_currency, ' ')) AS currency,
    ln(unit_price * (1 - discount_percent / 100)) AS x, ln(quantity) AS y
  FROM fact WHERE product_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND discount_percent < 100
    AND unit_price_currency IS NOT NULL
),
centred AS (
  SELECT product_id, currency, x - avg(x) OVER w AS x, y - avg(y) OVER w AS y, max(x) OVER w > min(x) OVER w AS varies
  FROM lines WINDOW w AS (PARTITION BY product_id, currency)
),
sums AS (
  SELECT product_id, count(*) AS n, count(*) - count(DISTINCT currency) - 1 AS freedom,
    sum(x * x) FILTER (varies) AS xx, sum(x * y) FILTER (varies) AS xy, sum(y * y) AS yy
  FROM centred GROUP BY 1
)
SELECT product_id, n AS line_count, round(xy / xx, 6) AS elasticity,
  CASE WHEN freedom >= 1 THEN round(sqrt(greatest(yy - xy * xy / xx, 0) / freedom / xx), 6) END AS standard_error
FROM sums"""

UNUSUAL_SALES_DAYS_SQL = f"""{PRODUCT_CATEGORY_SQL},
span AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM fact),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
names AS (SELECT DISTINCT category_name FROM named_fact WHERE transaction_date IS NOT NULL),
daily AS (
  SELECT n.category_name, d.day, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units
  FROM names n CROSS JOIN days d LEFT JOIN named_fact f
    ON f.transaction_date = d.day AND f.category_name IS NOT DISTINCT FROM n.category_name
  GROUP BY 1, 2
),
around AS (
  SELECT a.category_name, a.day, a.units, median(b.units) AS expected_units
  FROM daily a JOIN daily b ON a.category_name IS NOT DISTINCT FROM b.category_name
    AND b.day <> a.day AND abs(b.day - a.day) <= 56 AND (b.day - a.day) % 7 = 0
  GROUP BY 1, 2, 3
),
spread AS (
  SELECT category_name, greatest(1, 1.4826 * median(abs(units - expected_units))) AS spread FROM around GROUP BY 1
)
SELECT a.category_name, a.day AS transaction_date, a.units, a.expected_units, (a.units - a.expected_units) / s.spread AS score
FROM around a JOIN spread s ON a.category_name IS NOT DISTINCT FROM s.category_name
WHERE abs((a.units - a.expected_units) / s.spread) > 4"""

EVENT_SESSIONS_SQL = """WITH known AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
  SELECT *, count_if(gap IS NULL OR gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM known
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS event_count,
  count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit"""
