import pytest

from bazaar.jobs import builds
from tests.compare import assert_same_rows, data_dir

CASES = [
    (builds.silver_products, builds.SILVER_PRODUCTS_SQL),
    (builds.silver_customers, builds.SILVER_CUSTOMERS_SQL),
    (builds.silver_brands, builds.SILVER_BRANDS_SQL),
    (builds.silver_categories, builds.SILVER_CATEGORIES_SQL),
    (builds.silver_calendar, builds.SILVER_CALENDAR_SQL),
    (builds.dim_products, builds.DIM_PRODUCTS_SQL),
    (builds.dim_customers, builds.DIM_CUSTOMERS_SQL),
    (builds.dim_date, builds.DIM_DATE_SQL),
    (builds.dim_categories, builds.DIM_CATEGORIES_SQL),
    (builds.fact_order_items, builds.FACT_ORDER_ITEMS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_build_matches_duckdb(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same_rows(job(spark, base), base, sql)


SILVER_ORDER_ITEMS_BUT_RUN_TIME_SQL = f"""WITH {builds.SILVER_ORDER_LINES_SQL}
SELECT dt, order_ts, customer_id, order_id, item_seq, product_id, quantity, unit_price_currency,
  CAST(unit_price AS DOUBLE) AS unit_price, CAST(discount_pct AS DOUBLE) AS discount_pct,
  CAST(tax_amount AS DOUBLE) AS tax_amount, channel, coupon_code, _source_file
FROM silver_lines"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_order_items_match_duckdb_but_for_run_time(spark, scale):
    base = data_dir(scale)
    out = builds.silver_order_items(spark, base)
    assert out.select("processed_time").distinct().count() == 1
    assert dict(out.dtypes)["processed_time"] == "timestamp"
    assert_same_rows(out.drop("processed_time"), base, SILVER_ORDER_ITEMS_BUT_RUN_TIME_SQL)
