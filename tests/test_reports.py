import pytest

from bazaar.jobs import reports
from tests.compare import assert_same_rows, data_dir

NAMES = [
    "sales_trend_daily", "sales_trend_weekly", "sales_trend_monthly", "sales_trend_quarterly",
    "sales_by_category", "sales_by_category_month", "sales_by_brand", "sales_by_region",
    "sales_by_channel", "top_products_by_revenue", "top_products_per_category",
    "sales_rollup_category_channel", "channel_month_pivot", "coupon_usage_summary",
    "weekend_vs_weekday_sales", "order_totals", "average_order_value_monthly",
    "customer_purchase_summary", "customer_rfm_scores", "repeat_customer_rate_monthly",
    "customer_first_purchase_cohorts", "rolling_7day_sales", "month_over_month_growth",
    "heavy_hitter_products", "returns_summary", "product_performance", "customer_churn",
    "product_repurchase_intervals", "discount_effectiveness", "monthly_sales_restatement",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_duckdb(spark, scale, name):
    base = data_dir(scale)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same_rows(getattr(reports, name)(spark, base), base, sql)
