import pytest

from bazaar.jobs import insights
from bazaar.sources.feeds import FEEDS
from tests.compare import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [
    "frequently_bought_together", "customer_identity_components", "product_price_response", "unusual_sales_days", "event_sessions",
])
def test_insight_matches_duckdb(spark, scale, name):
    base = data_dir(scale)
    sql = getattr(insights, name.upper() + "_SQL")
    tables = ["events"] if name == "event_sessions" else FEEDS
    assert_same_rows(getattr(insights, name)(spark, base), base, sql, tables)
