"""Approximate queries stay within their stated error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from bazaar.jobs import reports
from bazaar.plans import customers
from bazaar.plans.star import Star
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, scale):
    base = data_dir(scale)
    approx = reports.approx_distinct_customers_daily(spark, base)
    fact = Star(spark, base).fact.where("transaction_date IS NOT NULL")
    exact = fact.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("customer_id").alias("exact"))
    rows = approx.join(exact, "transaction_date", "full_outer").collect()
    assert all(r.line_count == r.lines for r in rows)
    for r in rows:
        assert (r.approx_customers == 0) == (r.exact == 0)
        assert abs(r.approx_customers - r.exact) <= 0.05 * r.exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    base = data_dir(scale)
    approx = {r.month_start: r for r in reports.approx_order_value_quantiles(spark, base).collect()}
    orders = customers.valued_orders(customers.order_totals(Star(spark, base).fact))
    values = {}
    for r in orders.select("month_start", "net_amount_inr").collect():
        values.setdefault(r.month_start, []).append(r.net_amount_inr)
    assert set(values) == set(approx)
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        got = approx[month]
        assert got.orders == n
        for q, value in ((0.5, got.p50_inr), (0.9, got.p90_inr), (0.99, got.p99_inr)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            slack = max(1, 0.01 * n)
            assert any(abs(rank - q * n) <= slack for rank in ranks), (month, q, value)
