"""Sales, order and customer report jobs over the raw feeds in a folder.

Each job builds the fact (and any dimension it needs) as a lazy plan
straight from the raw feeds and aggregates it, so Catalyst sees the
whole chain and prunes every column the report does not use down to the
Parquet scan. The ``*_SQL`` constants state the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.jobs import lakehouse, star_schema
from bazaar.jobs.builds import (
    DIM_CUSTOMERS_ROWS_SQL,
    DIM_DATE_ROWS_SQL,
    DIM_PRODUCTS_ROWS_SQL,
    FACT_ROWS_SQL,
    PRICING_SQL,
    RAW_TIE_ORDER_SQL,
    SILVER_PRODUCTS_ROWS_SQL,
    typed_lines_sql,
)
from bazaar.plans import customers, gold, reports, silver
from bazaar.plans.refresh import Refresh
from bazaar.sources.sql import table_from_query


def sales_trend_daily(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and INR net sales per transaction date."""
    return reports.sales_trend(star_schema(spark, base).fact, "day")


def sales_trend_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and INR net sales per week starting Monday."""
    return reports.sales_trend(star_schema(spark, base).fact, "week")


def sales_trend_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and INR net sales per calendar month."""
    return reports.sales_trend(star_schema(spark, base).fact, "month")


def sales_trend_quarterly(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and INR net sales per calendar quarter."""
    return reports.sales_trend(star_schema(spark, base).fact, "quarter")


def sales_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and INR net sales per category name."""
    star = star_schema(spark, base)
    return reports.sales_by_category(star.fact, star.dim_products)


def sales_by_category_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly lines, units and INR net sales per category name."""
    star = star_schema(spark, base)
    return reports.sales_by_category_month(star.fact, star.dim_products)


def sales_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Lines, distinct buyers and INR net sales per customer region."""
    star = star_schema(spark, base)
    return reports.sales_by_region(star.fact, star.dim_customers)


def sales_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Lines, orders and INR net sales per sales channel."""
    return reports.sales_by_channel(star_schema(spark, base).fact)


def sales_by_brand(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and INR net sales per brand code."""
    star = star_schema(spark, base)
    return reports.sales_by_brand(star.fact, star.silver_products)


def top_products_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The 20 products with the highest INR net sales."""
    return reports.top_products_by_revenue(star_schema(spark, base).fact, 20)


def top_products_per_category(spark: SparkSession, base: str) -> DataFrame:
    """The five best-selling products in each category."""
    star = star_schema(spark, base)
    return reports.top_products_per_category(star.fact, star.dim_products, 5)


def sales_rollup_category_channel(spark: SparkSession, base: str) -> DataFrame:
    """Subtotals by category and channel, by category, and the grand total."""
    star = star_schema(spark, base)
    return reports.sales_rollup_category_channel(star.fact, star.dim_products)


def channel_month_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Monthly INR net sales with one column per channel."""
    return reports.channel_month_pivot(star_schema(spark, base).fact)


def coupon_usage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Lines, orders, discount and INR net sales per coupon code."""
    return reports.coupon_usage_summary(star_schema(spark, base).fact)


def weekend_vs_weekday_sales(spark: SparkSession, base: str) -> DataFrame:
    """Weekend against weekday sales by the date dimension's flag."""
    star = star_schema(spark, base)
    return reports.weekend_vs_weekday_sales(star.fact, star.dim_date)


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    """One row per order with its lines, units, gross and INR totals."""
    return customers.order_totals(star_schema(spark, base).fact)


def average_order_value_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Average INR order value per month."""
    return customers.average_order_value_monthly(customers.order_totals(star_schema(spark, base).fact))


def approx_order_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per month."""
    return customers.approx_order_value_quantiles(customers.order_totals(star_schema(spark, base).fact))


def customer_purchase_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders, lines, units, spend and first and last order date per customer."""
    return customers.customer_purchase_summary(star_schema(spark, base).fact)


def customer_rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return customers.customer_rfm_scores(customers.customer_purchase_summary(star_schema(spark, base).fact))


def repeat_customer_rate_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per month, buying customers who had bought in an earlier month."""
    return customers.repeat_customer_rate_monthly(star_schema(spark, base).fact)


def customer_first_purchase_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Cohorts by first purchase month and their activity in later months."""
    return customers.customer_first_purchase_cohorts(star_schema(spark, base).fact)


def rolling_7day_sales(spark: SparkSession, base: str) -> DataFrame:
    """Daily INR net sales with a trailing seven-day total."""
    return customers.rolling_7day_sales(reports.sales_trend(star_schema(spark, base).fact, "day"))


def month_over_month_growth(spark: SparkSession, base: str) -> DataFrame:
    """Monthly INR net sales with the change against the previous month."""
    return customers.month_over_month_growth(reports.sales_trend(star_schema(spark, base).fact, "month"))


def approx_distinct_customers_daily(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct buyers per day."""
    return customers.approx_distinct_customers_daily(star_schema(spark, base).fact)


def heavy_hitter_products(spark: SparkSession, base: str) -> DataFrame:
    """Products holding at least 1% of all order lines."""
    return customers.heavy_hitter_products(star_schema(spark, base).fact, 0.01)


def returns_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly returned lines, units and refunded INR, and the share of lines returned."""
    return reports.returns_summary(star_schema(spark, base).fact)


def product_performance(spark: SparkSession, base: str) -> DataFrame:
    """Sales, buyers, returns and category rank per product."""
    star = star_schema(spark, base)
    return reports.product_performance(star.fact, star.dim_products)


def customer_churn(spark: SparkSession, base: str) -> DataFrame:
    """Customers without an order in the feed's last 90 days, with their last order date and lifetime spend."""
    fact = star_schema(spark, base).fact
    last_sale = fact.select(F.max("transaction_date")).scalar()
    return customers.customer_churn(customers.customer_purchase_summary(fact), last_sale, 90)


def product_repurchase_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Buyers and repeat buyers per product, and the mean and median days until they come back."""
    return customers.product_repurchase_intervals(star_schema(spark, base).fact)


def monthly_sales_restatement(spark: SparkSession, base: str) -> DataFrame:
    """INR sales per month as they stood when it closed and as they stand now, after late lines and corrections."""
    star = star_schema(spark, base)
    at_close = silver.type_order_lines(silver.lines_at_month_close(star.raw("raw_order_items")), star.run_ts)
    return customers.monthly_sales_restatement(gold.fact_order_items(at_close), star.fact)


#: Defined in SQL over the stored fact, as analysts define their own reports.
DISCOUNT_EFFECTIVENESS_QUERY = """
SELECT CASE WHEN discount_percent < 0 THEN 'negative' WHEN discount_percent = 0 THEN 'none'
            WHEN discount_percent <= 10 THEN '0-10' WHEN discount_percent <= 20 THEN '10-20'
            WHEN discount_percent <= 30 THEN '20-30' WHEN discount_percent > 30 THEN 'over 30' END AS discount_band,
       count(*) AS line_count, sum(quantity) AS units,
       sum(quantity) / count(quantity) AS units_per_line, sum(net_amount_inr) AS net_amount_inr
FROM {fact} GROUP BY 1"""


def discount_effectiveness(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and INR sales per discount band, stored as a report table of the lakehouse."""
    lake = lakehouse(spark, base)
    Refresh(spark, base, lake).stored("fact_order_items")
    query = DISCOUNT_EFFECTIVENESS_QUERY.format(fact=lake.name("gold", "fact_order_items"))
    return table_from_query(lake, query, "gold", "discount_effectiveness")


# --- DuckDB statements of the same results -------------------------------------------

LINE_MEASURES_SQL = """count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr,
  CAST(count_if(net_amount_inr IS NULL) AS BIGINT) AS unconverted_lines"""


def _trend_sql(name: str, expr: str) -> str:
    return f"WITH {FACT_ROWS_SQL}\nSELECT {expr} AS {name}, {LINE_MEASURES_SQL} FROM fact GROUP BY 1"


SALES_TREND_DAILY_SQL = _trend_sql("transaction_date", "transaction_date")
SALES_TREND_WEEKLY_SQL = _trend_sql("week_start", "CAST(date_trunc('week', transaction_date) AS DATE)")
SALES_TREND_MONTHLY_SQL = _trend_sql("month_start", "CAST(date_trunc('month', transaction_date) AS DATE)")
SALES_TREND_QUARTERLY_SQL = _trend_sql("quarter_start", "CAST(date_trunc('quarter', transaction_date) AS DATE)")

PRODUCT_CATEGORY_SQL = f"""WITH {FACT_ROWS_SQL}, {DIM_PRODUCTS_ROWS_SQL},
product_category AS (
  SELECT product_id, min(category_name) AS category_name FROM dim_products
  WHERE product_id IS NOT NULL GROUP BY 1
),
named_fact AS (
  SELECT f.*, pc.category_name FROM fact f LEFT JOIN product_category pc ON f.product_id = pc.product_id
)"""

SALES_BY_CATEGORY_SQL = f"""{PRODUCT_CATEGORY_SQL}
SELECT category_name, {LINE_MEASURES_SQL} FROM named_fact GROUP BY 1"""

SALES_BY_CATEGORY_MONTH_SQL = f"""{PRODUCT_CATEGORY_SQL}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, category_name,
  count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
FROM named_fact GROUP BY 1, 2"""

SALES_BY_BRAND_SQL = f"""WITH {FACT_ROWS_SQL}, {SILVER_PRODUCTS_ROWS_SQL},
product_brand AS (
  SELECT product_id, min(brand_code) AS brand_code FROM silver_products
  WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT pb.brand_code, count(*) AS line_count, CAST(sum(f.quantity) AS BIGINT) AS units,
  CAST(sum(f.net_amount_inr) AS BIGINT) AS net_amount_inr
FROM fact f LEFT JOIN product_brand pb ON f.product_id = pb.product_id GROUP BY 1"""

SALES_BY_REGION_SQL = f"""WITH {FACT_ROWS_SQL}, {DIM_CUSTOMERS_ROWS_SQL},
customer_region AS (
  SELECT customer_id, min(region) AS region FROM dim_customers GROUP BY 1
)
SELECT cr.region, count(*) AS line_count, count(DISTINCT f.customer_id) AS customers,
  CAST(sum(f.net_amount_inr) AS BIGINT) AS net_amount_inr,
  CAST(count_if(f.net_amount_inr IS NULL) AS BIGINT) AS unconverted_lines
FROM fact f LEFT JOIN customer_region cr ON f.customer_id = cr.customer_id GROUP BY 1"""

SALES_BY_CHANNEL_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT channel, count(*) AS line_count, count(DISTINCT transaction_id) AS orders,
  CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr,
  CAST(count_if(net_amount_inr IS NULL) AS BIGINT) AS unconverted_lines
FROM fact GROUP BY 1"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH {FACT_ROWS_SQL},
per_product AS (
  SELECT product_id, CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr, count(*) AS line_count,
    CAST(sum(quantity) AS BIGINT) AS units
  FROM fact WHERE product_id IS NOT NULL GROUP BY 1
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY net_amount_inr DESC NULLS LAST, product_id) AS INTEGER) AS rank, *
  FROM per_product
)
SELECT rank, product_id, net_amount_inr, line_count, units FROM ranked WHERE rank <= 20"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{PRODUCT_CATEGORY_SQL},
per_product AS (
  SELECT category_name, product_id, CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr,
    count(*) AS line_count
  FROM named_fact WHERE product_id IS NOT NULL AND category_name IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT category_name, CAST(row_number() OVER (PARTITION BY category_name
    ORDER BY net_amount_inr DESC NULLS LAST, product_id) AS INTEGER) AS rank,
    product_id, net_amount_inr, line_count
  FROM per_product
)
SELECT * FROM ranked WHERE rank <= 5"""

SALES_ROLLUP_CATEGORY_CHANNEL_SQL = f"""{PRODUCT_CATEGORY_SQL}
SELECT CASE grouping(category_name, channel) WHEN 0 THEN 'category_channel' WHEN 1 THEN 'category'
         ELSE 'total' END AS level,
  category_name, channel, count(*) AS line_count, CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
FROM named_fact GROUP BY ROLLUP (category_name, channel)"""

CHANNEL_MONTH_PIVOT_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
  CAST(sum(CASE WHEN channel = 'Website' THEN net_amount_inr END) AS BIGINT) AS website_inr,
  CAST(sum(CASE WHEN channel = 'Mobile' THEN net_amount_inr END) AS BIGINT) AS mobile_inr,
  CAST(sum(CASE WHEN channel = 'store' THEN net_amount_inr END) AS BIGINT) AS store_inr,
  CAST(sum(CASE WHEN channel IS NULL OR channel NOT IN ('Website', 'Mobile', 'store')
           THEN net_amount_inr END) AS BIGINT) AS other_inr
FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1"""

COUPON_USAGE_SUMMARY_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT coupon_code, CAST(max(coupon_flag) AS INTEGER) AS coupon_flag, count(*) AS line_count,
  count(DISTINCT transaction_id) AS orders, CAST(sum(discount_amount) AS BIGINT) AS discount_amount,
  CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
FROM fact GROUP BY 1"""

WEEKEND_VS_WEEKDAY_SALES_SQL = f"""WITH {FACT_ROWS_SQL}, {DIM_DATE_ROWS_SQL}
SELECT d.is_weekend, count(*) AS line_count, count(DISTINCT f.transaction_date) AS days,
  CAST(sum(f.net_amount_inr) AS BIGINT) AS net_amount_inr
FROM fact f LEFT JOIN (SELECT * FROM dim_date WHERE date_id IS NOT NULL) d ON f.date_id = d.date_id
GROUP BY 1"""

ORDER_TOTALS_ROWS_SQL = FACT_ROWS_SQL + """,
order_totals AS (
  SELECT transaction_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units,
    CAST(sum(gross_amount) AS DOUBLE) AS gross_amount, CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr,
    CAST(count_if(net_amount_inr IS NULL) AS BIGINT) AS unconverted_lines,
    min(transaction_date) AS order_date, min(customer_id) AS customer_id
  FROM fact GROUP BY 1
),
valued_orders AS (
  SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month_start FROM order_totals
  WHERE transaction_id IS NOT NULL AND order_date IS NOT NULL AND net_amount_inr IS NOT NULL
)"""

ORDER_TOTALS_SQL = f"WITH {ORDER_TOTALS_ROWS_SQL}\nSELECT * FROM order_totals"

AVERAGE_ORDER_VALUE_MONTHLY_SQL = f"""WITH {ORDER_TOTALS_ROWS_SQL}
SELECT month_start, count(*) AS orders, CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr,
  CAST(sum(net_amount_inr) AS DOUBLE) / count(*) AS avg_order_value_inr,
  max(net_amount_inr) AS max_order_value_inr
FROM valued_orders GROUP BY 1"""

PURCHASE_SUMMARY_ROWS_SQL = FACT_ROWS_SQL + """,
purchase_summary AS (
  SELECT customer_id, count(DISTINCT transaction_id) AS orders, count(*) AS line_count,
    CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr,
    min(transaction_date) AS first_order_date, max(transaction_date) AS last_order_date
  FROM fact WHERE customer_id IS NOT NULL GROUP BY 1
)"""

CUSTOMER_PURCHASE_SUMMARY_SQL = f"WITH {PURCHASE_SUMMARY_ROWS_SQL}\nSELECT * FROM purchase_summary"

CUSTOMER_RFM_SCORES_SQL = f"""WITH {PURCHASE_SUMMARY_ROWS_SQL},
rfm_base AS (
  SELECT customer_id, CAST(date_diff('day', last_order_date, DATE '2026-01-01') AS INTEGER) AS recency_days,
    orders AS frequency, CAST(COALESCE(net_amount_inr, 0) AS BIGINT) AS monetary,
    count(*) OVER () AS n
  FROM purchase_summary WHERE last_order_date IS NOT NULL
),
scored AS (
  SELECT *,
    CAST(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) // n + 1 AS INTEGER) AS r_score,
    CAST(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) // n + 1 AS INTEGER) AS f_score,
    CAST(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) // n + 1 AS INTEGER) AS m_score
  FROM rfm_base
)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM scored"""

CUSTOMER_MONTHS_ROWS_SQL = FACT_ROWS_SQL + """,
customer_month AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start
  FROM fact WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
customer_first AS (
  SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS first_month FROM customer_month
)"""

REPEAT_CUSTOMER_RATE_MONTHLY_SQL = f"""WITH {CUSTOMER_MONTHS_ROWS_SQL}
SELECT month_start, count(*) AS active_customers,
  CAST(count_if(first_month < month_start) AS BIGINT) AS returning_customers,
  CAST(count_if(first_month < month_start) AS DOUBLE) / count(*) AS repeat_rate
FROM customer_first GROUP BY 1"""

CUSTOMER_FIRST_PURCHASE_COHORTS_SQL = f"""WITH {CUSTOMER_MONTHS_ROWS_SQL},
cohorts AS (
  SELECT first_month AS cohort_month,
    CAST((year(month_start) - year(first_month)) * 12 + month(month_start) - month(first_month) AS INTEGER)
      AS months_since,
    count(*) AS active_customers
  FROM customer_first GROUP BY 1, 2
)
SELECT *, max(CASE WHEN months_since = 0 THEN active_customers END)
  OVER (PARTITION BY cohort_month) AS cohort_size
FROM cohorts"""

ROLLING_7DAY_SALES_SQL = f"""WITH {FACT_ROWS_SQL},
daily AS (
  SELECT transaction_date, count(*) AS line_count, CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
  FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1
),
days AS (
  SELECT CAST(unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)) AS DATE)
    AS transaction_date
  FROM daily
),
filled AS (
  SELECT d.transaction_date, CAST(COALESCE(x.line_count, 0) AS BIGINT) AS line_count,
    CAST(COALESCE(x.net_amount_inr, 0) AS BIGINT) AS net_amount_inr
  FROM days d LEFT JOIN daily x ON d.transaction_date = x.transaction_date
)
SELECT *, CAST(sum(net_amount_inr) OVER (ORDER BY transaction_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
  AS BIGINT) AS rolling_7d_inr
FROM filled"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""WITH {FACT_ROWS_SQL},
monthly AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
    CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
  FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1
),
months AS (
  SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
    AS month_start
  FROM monthly
),
filled AS (
  SELECT m.month_start, CAST(COALESCE(x.net_amount_inr, 0) AS BIGINT) AS net_amount_inr
  FROM months m LEFT JOIN monthly x ON m.month_start = x.month_start
),
lagged AS (
  SELECT *, lag(net_amount_inr) OVER (ORDER BY month_start) AS prev_net_amount_inr FROM filled
)
SELECT month_start, net_amount_inr, prev_net_amount_inr,
  CASE WHEN prev_net_amount_inr <> 0
       THEN CAST(net_amount_inr - prev_net_amount_inr AS DOUBLE) / prev_net_amount_inr * 100 END AS growth_pct
FROM lagged"""

HEAVY_HITTER_PRODUCTS_SQL = f"""WITH {FACT_ROWS_SQL},
counts AS (
  SELECT product_id, count(*) AS c, sum(count(*)) OVER () AS t
  FROM fact WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT product_id, CAST(c AS DOUBLE) AS est_lines, CAST(c AS DOUBLE) / t AS share
FROM counts WHERE c >= 0.01 * t"""

RETURNS_SUMMARY_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, count(*) AS line_count,
  CAST(count_if(COALESCE(quantity < 0, false)) AS BIGINT) AS return_lines,
  CAST(sum(CASE WHEN quantity < 0 THEN -quantity END) AS BIGINT) AS returned_units,
  CAST(sum(CASE WHEN quantity < 0 THEN -net_amount_inr END) AS BIGINT) AS refunded_inr,
  CAST(count_if(COALESCE(quantity < 0, false)) AS DOUBLE) / count(*) AS return_rate
FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1"""

PRODUCT_PERFORMANCE_SQL = f"""{PRODUCT_CATEGORY_SQL},
per_product AS (
  SELECT f.product_id, count(*) AS line_count, CAST(sum(f.quantity) AS BIGINT) AS units,
    CAST(sum(f.net_amount_inr) AS BIGINT) AS net_amount_inr, count(DISTINCT f.customer_id) AS buyers,
    CAST(count_if(COALESCE(f.quantity < 0, false)) AS BIGINT) AS return_lines,
    min(f.transaction_date) AS first_sale_date, max(f.transaction_date) AS last_sale_date
  FROM fact f WHERE f.product_id IS NOT NULL GROUP BY 1
)
SELECT p.product_id, pc.category_name, p.line_count, p.units, p.net_amount_inr, p.buyers, p.return_lines,
  p.first_sale_date, p.last_sale_date,
  CAST(rank() OVER (PARTITION BY pc.category_name ORDER BY p.net_amount_inr DESC NULLS LAST) AS INTEGER)
    AS category_rank
FROM per_product p LEFT JOIN product_category pc ON p.product_id = pc.product_id"""

CUSTOMER_CHURN_SQL = f"""WITH {PURCHASE_SUMMARY_ROWS_SQL},
last_sale AS (SELECT max(transaction_date) AS day FROM fact)
SELECT customer_id, last_order_date, CAST(date_diff('day', last_order_date, day) AS INTEGER) AS days_since_last_order,
  orders, net_amount_inr
FROM purchase_summary, last_sale WHERE date_diff('day', last_order_date, day) > 90"""

PRODUCT_REPURCHASE_INTERVALS_SQL = f"""WITH {FACT_ROWS_SQL},
days AS (
  SELECT DISTINCT product_id, customer_id, transaction_date FROM fact
  WHERE quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
gaps AS (
  SELECT product_id, customer_id, date_diff('day', lag(transaction_date) OVER (
    PARTITION BY product_id, customer_id ORDER BY transaction_date), transaction_date) AS gap
  FROM days
)
SELECT product_id, count(DISTINCT customer_id) AS buyers,
  count(DISTINCT CASE WHEN gap IS NOT NULL THEN customer_id END) AS repeat_buyers,
  count(gap) AS intervals, avg(gap) AS mean_days, median(gap) AS median_days
FROM gaps GROUP BY 1"""

DISCOUNT_EFFECTIVENESS_SQL = f"WITH {FACT_ROWS_SQL}" + DISCOUNT_EFFECTIVENESS_QUERY.format(fact="fact")

MONTHLY_SALES_RESTATEMENT_SQL = f"""WITH {FACT_ROWS_SQL},
months AS (
  SELECT DISTINCT date_trunc('month', CAST(try_strptime(dt, '%Y-%m-%d') AS DATE)) AS month FROM raw_order_items
),
landed_by_close AS (
  SELECT r.*, m.month, row_number() OVER (
    PARTITION BY m.month, order_id, item_seq ORDER BY landed_at DESC NULLS LAST, {RAW_TIE_ORDER_SQL}) AS rn
  FROM raw_order_items r JOIN months m ON r.landed_at < m.month + INTERVAL 1 MONTH
),
{typed_lines_sql("landed_by_close", "rn = 1 AND date_trunc('month', CAST(try_strptime(dt, '%Y-%m-%d') AS DATE)) = month")
 .replace("silver_lines AS", "closing_silver_lines AS")},
{PRICING_SQL.replace("silver_lines", "closing_silver_lines").replace("priced_lines", "closing_priced_lines")
 .replace("discounted_lines", "closing_discounted_lines").replace("netted_lines", "closing_netted_lines")
 .replace("fact AS", "closing_fact AS")},
closed AS (SELECT date_trunc('month', transaction_date) AS month_start, count(*) AS n, sum(net_amount_inr) AS net
           FROM closing_fact WHERE transaction_date IS NOT NULL GROUP BY 1),
now AS (SELECT date_trunc('month', transaction_date) AS month_start, count(*) AS n, sum(net_amount_inr) AS net
        FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT CAST(month_start AS DATE) AS month_start, COALESCE(c.n, 0) AS lines_at_close, COALESCE(f.n, 0) AS final_lines,
  CAST(c.net AS BIGINT) AS net_inr_at_close, CAST(f.net AS BIGINT) AS final_net_inr,
  CAST(COALESCE(f.net, 0) - COALESCE(c.net, 0) AS BIGINT) AS restated_inr
FROM closed c FULL JOIN now f USING (month_start)"""
