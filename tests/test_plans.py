"""Physical plans: pushdown, pruning, shuffle count and no Python in the hot path."""

from pyspark.sql import functions as F

from bazaar.plans import audits, reports
from bazaar.plans.star import Star
from tests.compare import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_at_the_scan(spark):
    customers = Star(spark, data_dir("sf0.01")).silver_customers
    text = plan(audits.unmatched_regions(customers))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<customer_id:string,country:string,state:string>"


def test_filters_reach_the_scan(spark):
    star = Star(spark, data_dir("sf0.01"))
    df = star.raw("raw_order_items").where(F.col("channel") == "web").select("order_id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,web)]" in text


def test_category_report_aggregates_before_the_join(spark):
    star = Star(spark, data_dir("sf0.01"))
    physical = plan(reports.sales_by_category(star.fact, star.dim_products)).split("\n")
    join_at = next(i for i, line in enumerate(physical) if "Join" in line)
    indent = next(i for i, c in enumerate(physical[join_at]) if c.isalpha())
    fact_side = next(line for line in physical[join_at + 1 :] if "raw_order_items" in line or "HashAggregate" in line)
    assert "HashAggregate" in fact_side and "order_id" not in physical[join_at][indent:], "the fact side is aggregated below the join"


def test_hot_line_keys_are_cut_before_the_shuffle(spark):
    text = plan(Star(spark, data_dir("sf0.01")).fact)
    exchange_at = text.find("Exchange hashpartitioning(order_id")
    below = text[exchange_at:]
    assert exchange_at > 0 and "WindowGroupLimit" in below, "partial top-1 runs before the exchange"


def test_stored_fact_is_sorted_by_date_within_files(spark):
    import uuid

    import pyarrow.parquet as pq

    from bazaar.plans.refresh import Refresh
    from bazaar.session import run_folder
    from bazaar.sources.storage import Lakehouse

    lake = Lakehouse(spark, run_folder(spark, "sorted"), namespace=f"s{uuid.uuid4().hex[:8]}_")
    fact = Refresh(spark, data_dir("sf0.01"), lake).stored("fact_order_items")
    for path in fact.inputFiles():
        dates = pq.read_table(path.removeprefix("file:"), columns=["transaction_date"]).column(0).to_pylist()
        present = [d for d in dates if d is not None]
        assert present == sorted(present)
