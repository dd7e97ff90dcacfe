"""Order and customer analytics: order totals, purchase histories, RFM, cohorts, trends.

Per-order and per-customer rollups are hash aggregates with map-side
combining. Month-level steps work on distinct (customer, month) pairs,
which are bounded by the number of months per customer however many
lines a customer has. Calendar series (daily, monthly) are bounded by the
time span, not the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import dates
from bazaar.operators.ranking import global_position, ntile_by_position
from bazaar.session import shared_folder

NET = "net_amount_inr"


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per order (a NULL id forms one group)."""
    return fact.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("gross_amount").cast("double").alias("gross_amount"),
        F.sum(NET).cast("bigint").alias(NET),
        F.count_if(F.col(NET).isNull()).alias("unconverted_lines"),
        F.min("transaction_date").alias("order_date"),
        F.min("customer_id").alias("customer_id"),
    )


def valued_orders(totals: DataFrame) -> DataFrame:
    """Orders with an id, a date and an INR value, with their month."""
    return totals.where(
        F.col("transaction_id").isNotNull() & F.col("order_date").isNotNull() & F.col(NET).isNotNull()
    ).withColumn("month_start", dates.month_start(F.col("order_date")))


def average_order_value_monthly(totals: DataFrame) -> DataFrame:
    return valued_orders(totals).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(NET).cast("bigint").alias(NET),
        (F.sum(NET) / F.count(F.lit(1))).cast("double").alias("avg_order_value_inr"),
        F.max(NET).alias("max_order_value_inr"),
    )


def approx_order_value_quantiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile order value per month.

    ``percentile_approx`` keeps a mergeable quantile summary per month, so
    the rank error is at most N / ``accuracy``.
    """
    q = F.percentile_approx(NET, [0.5, 0.9, 0.99], accuracy)
    return valued_orders(totals).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    ).select(
        "month_start", "orders",
        F.col("q")[0].cast("bigint").alias("p50_inr"),
        F.col("q")[1].cast("bigint").alias("p90_inr"),
        F.col("q")[2].cast("bigint").alias("p99_inr"),
    )


def customer_purchase_summary(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct("transaction_id").alias("orders"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(NET).cast("bigint").alias(NET),
        F.min("transaction_date").alias("first_order_date"),
        F.max("transaction_date").alias("last_order_date"),
    )


RFM_AS_OF = dt.date(2026, 1, 1)


def buying_behaviour(summary: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and spend of every customer with a dated order."""
    return summary.where(F.col("last_order_date").isNotNull()).select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.coalesce(F.col(NET), F.lit(0)).cast("bigint").alias("monetary"),
    )


def customer_rfm_scores(summary: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Quintile scores on recency, frequency and spend, exact and distributed.

    Each score ranks all customers; ``global_position`` gives the exact
    rank without moving every customer into one task. The per-customer
    inputs are checkpointed once, so the three rankings and the count
    read them back instead of recomputing the fact.
    """
    shared_folder(summary.sparkSession)
    base = buying_behaviour(summary, as_of).checkpoint()
    total = base.select(F.count(F.lit(1))).scalar()
    scored = base
    for score, key in (("r_score", F.col("recency_days").desc()),
                       ("f_score", F.col("frequency").asc()),
                       ("m_score", F.col("monetary").asc())):
        scored = global_position(scored, [key, F.col("customer_id").asc()], "__pos")
        scored = scored.withColumn(score, ntile_by_position(F.col("__pos"), total, 5)).drop("__pos")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]).alias("rfm"),
    )


def customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with the customer's first month."""
    pairs = (
        fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("customer_id", dates.month_start(F.col("transaction_date")).alias("month_start"))
        .distinct()
    )
    return pairs.withColumn("first_month", F.min("month_start").over(Window.partitionBy("customer_id")))


def repeat_customer_rate_monthly(fact: DataFrame) -> DataFrame:
    return customer_months(fact).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("first_month") < F.col("month_start")).alias("returning_customers"),
    ).withColumn("repeat_rate", (F.col("returning_customers") / F.col("active_customers")).cast("double"))


def customer_first_purchase_cohorts(fact: DataFrame) -> DataFrame:
    """Active customers per (cohort month, months since); the cohort size is month 0's count."""
    cohorts = customer_months(fact).groupBy(
        F.col("first_month").alias("cohort_month"),
        dates.months_apart(F.col("month_start"), F.col("first_month")).alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cohorts.withColumn("cohort_size", size)


def _fill_gaps(rows: DataFrame, column: str, step: str, values: list[str]) -> DataFrame:
    """Every day or month from the first to the last ``column`` value, missing ones with 0 values.

    Each row emits itself and the empty periods up to the next row, so
    the rows are read once; the ordered window runs over one row per
    period of the span, which is bounded by time, not by data volume.
    """
    unit = F.expr(f"INTERVAL 1 {step}")
    with_next = rows.withColumn("__next", F.lead(column).over(Window.orderBy(column)))
    nxt = F.col("__next")
    last_in_gap = F.coalesce(F.add_months(nxt, -1) if step == "MONTH" else F.date_sub(nxt, 1), F.col(column))
    spans = with_next.select("*", F.explode(F.sequence(F.col(column), last_in_gap, unit)).alias("__period"))
    own = F.col("__period") == F.col(column)
    return spans.select(
        F.col("__period").cast("date").alias(column),
        *[F.when(own, F.coalesce(F.col(v), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(v)
          for v in values],
    )


def rolling_7day_sales(daily: DataFrame) -> DataFrame:
    """Daily totals over every calendar day with a trailing seven-day total.

    ``daily`` is one row per date (``sales_trend`` by day). The series has
    one row per day of the span, so the ordered window is small at any
    data volume.
    """
    days = daily.where(F.col("transaction_date").isNotNull()).select("transaction_date", "line_count", NET)
    filled = _fill_gaps(days, "transaction_date", "DAY", ["line_count", NET])
    window = Window.orderBy(F.unix_date("transaction_date")).rangeBetween(-6, 0)
    return filled.withColumn("rolling_7d_inr", F.sum(NET).over(window).cast("bigint"))


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Monthly totals over every calendar month with the change against the month before."""
    months = monthly.where(F.col("month_start").isNotNull()).select("month_start", NET)
    filled = _fill_gaps(months, "month_start", "MONTH", [NET])
    prev = F.lag(NET).over(Window.orderBy("month_start"))
    growth = F.when(F.col("prev_net_amount_inr") != 0,
                    (F.col(NET) - F.col("prev_net_amount_inr")) / F.col("prev_net_amount_inr") * 100)
    return filled.withColumn("prev_net_amount_inr", prev.cast("bigint")).withColumn(
        "growth_pct", growth.cast("double")
    )


def approx_distinct_customers_daily(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact lines and a HyperLogLog estimate of distinct buyers per day.

    The DataSketches HLL sketch keeps an exact list of hashed ids while a
    day's count is small and switches to 2^``lg_k`` registers (about 0.8%
    standard error at 14) as it grows; sketches merge map-side, so a day's
    buyers are never collected in one place. Sketches skip empty text, so
    ids are counted behind a fixed word.
    """
    return fact.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("id "), "customer_id"), lg_k)).cast("double").alias("approx_customers"),
    )


def heavy_hitter_products(fact: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all lines with a product.

    Counts are per-product hash aggregates combined map-side, so the
    estimate is exact. The counts, one row per product, are checkpointed
    so the total and the filter read them instead of the order lines twice.
    """
    shared_folder(fact.sparkSession)
    lines = fact.where(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("__count")).checkpoint()
    total = counts.select(F.sum("__count")).scalar()
    return counts.where(F.col("__count") >= F.lit(threshold) * total).select(
        "product_id",
        F.col("__count").cast("double").alias("est_lines"),
        (F.col("__count") / total).cast("double").alias("share"),
    )


def customer_churn(summary: DataFrame, last_sale, days: int = 90) -> DataFrame:
    """Customers whose last order is more than ``days`` before ``last_sale``, the feed's last order date."""
    gone = F.datediff(last_sale, F.col("last_order_date"))
    return summary.withColumn("days_since_last_order", gone).where(gone > days).select(
        "customer_id", "last_order_date", "days_since_last_order", "orders", NET
    )


def product_repurchase_intervals(fact: DataFrame) -> DataFrame:
    """Per product its buyers, those who came back, and the days between their purchase days.

    Purchase days are distinct per product and customer. How often each
    interval occurs is counted per product before means and medians are
    taken, so a best seller costs one row per number of days.
    """
    bought = fact.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    days = bought.where(F.col("transaction_date").isNotNull()).select("product_id", "customer_id", "transaction_date").distinct()
    order = Window.partitionBy("product_id", "customer_id").orderBy("transaction_date")
    gap = F.datediff("transaction_date", F.lag("transaction_date").over(order))
    counted = days.select(
        "product_id", gap.alias("days"), (F.row_number().over(order)).alias("visit")
    ).groupBy("product_id", "days").agg(
        F.count(F.lit(1)).alias("times"), F.count_if(F.col("visit") == 2).alias("returned")
    )
    times = F.when(F.col("days").isNotNull(), F.col("times")).otherwise(0)
    return counted.groupBy("product_id").agg(
        F.sum(F.when(F.col("days").isNull(), F.col("times"))).cast("bigint").alias("buyers"),
        F.sum("returned").cast("bigint").alias("repeat_buyers"),
        F.sum(times).cast("bigint").alias("intervals"),
        (F.sum(F.col("days") * times) / F.nullif(F.sum(times), F.lit(0))).cast("double").alias("mean_days"),
        F.percentile("days", 0.5, times).cast("double").alias("median_days"),
    )


def monthly_sales_restatement(at_close: DataFrame, final: DataFrame) -> DataFrame:
    """Per month its lines and INR sales as known when it closed, as known now, and the difference.

    ``at_close`` has the fact lines that stood when their month closed;
    ``final`` is the fact.
    """
    def monthly(rows: DataFrame, lines: str, net: str) -> DataFrame:
        return rows.where(F.col("transaction_date").isNotNull()).groupBy(
            dates.month_start(F.col("transaction_date")).alias("month_start")
        ).agg(F.count(F.lit(1)).alias(lines), F.sum(NET).cast("bigint").alias(net))

    closed = monthly(at_close, "lines_at_close", "net_inr_at_close")
    return closed.join(monthly(final, "final_lines", "final_net_inr"), "month_start", "full_outer").select(
        "month_start",
        F.coalesce("lines_at_close", F.lit(0)).alias("lines_at_close"),
        F.coalesce("final_lines", F.lit(0)).alias("final_lines"),
        "net_inr_at_close",
        "final_net_inr",
        (F.coalesce("final_net_inr", F.lit(0)) - F.coalesce("net_inr_at_close", F.lit(0))).alias("restated_inr"),
    )
