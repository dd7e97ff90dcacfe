import pytest

from bazaar.jobs import audits
from tests.compare import assert_same_rows, data_dir

NAMES = [
    "duplicate_category_codes", "duplicate_product_ids", "duplicate_customer_ids",
    "repaired_category_codes", "rating_count_audit", "row_reconciliation", "fact_preview",
    "column_null_profile", "parse_failure_counts", "unmatched_regions", "fact_orphan_keys", "currency_coverage",
    "table_profile", "fact_dates_missing_from_calendar", "order_items_quarantine",
    "order_line_conflicts", "late_arriving_lines", "product_category_mismatch", "landing_latency_daily",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_audit_matches_duckdb(spark, scale, name):
    base = data_dir(scale)
    sql = getattr(audits, name.upper() + "_SQL")
    assert_same_rows(getattr(audits, name)(spark, base), base, sql)


def test_quarantine_of_clean_lines_is_an_empty_table(spark):
    """Made-up lines that all pass their checks."""
    import datetime

    from bazaar.jobs import audits as jobs
    from bazaar.sources.feeds import ORDER_ITEMS_LANDED
    import tempfile

    row = ("2025-01-02", "2025-01-02 10:00:00", "C1", "O1", "1", "P1", "2", "INR", "10.00", "5%", "1.00",
           "web", None, "f1", datetime.datetime(2025, 1, 2, 11))
    folder = tempfile.mkdtemp(prefix="clean-", dir="/tmp")
    spark.createDataFrame([row], ORDER_ITEMS_LANDED).write.parquet(f"{folder}/raw_order_items.parquet")
    out = jobs.order_items_quarantine(spark, folder)
    assert out.count() == 0
    assert out.columns[-1] == "failed_fields"


def test_checks_name_each_failing_field_once_in_order(spark):
    """Made-up dirty lines: a NULL key, unparseable numbers and a day-first date."""
    import datetime

    from pyspark.sql import functions as F

    from bazaar.plans import audits as plans
    from bazaar.sources.feeds import ORDER_ITEMS_LANDED

    at = datetime.datetime(2025, 1, 2)
    good = ("2025-01-02", "2025-01-02 10:00:00", "C1", "O1", "1", "P1", "2", "INR", "10.00", "5%", "1.00",
            "web", None, "f", at)
    bad = ("02/01/2025", None, "C1", None, "x1", None, "two", "INR", "1,0.0", "5%", "n/a", "web", None, "f", at)
    rows = plans.checked_order_lines(spark.createDataFrame([good, bad], ORDER_ITEMS_LANDED)) \
        .orderBy(F.col("order_id").asc_nulls_last()).collect()
    assert [r._check for r in rows] == ["valid", "quarantine"]
    assert rows[0].failed_fields == []
    assert rows[1].failed_fields == ["dt", "order_id", "item_seq", "product_id", "quantity", "unit_price",
                                     "tax_amount"]


def test_quarantine_writes_both_outcomes_without_sorting(spark, monkeypatch):
    from bazaar.sources.storage import Lakehouse

    name, replace, allowed = "spark.sql.maxConcurrentOutputFileWriters", Lakehouse.replace, []
    before = spark.conf.get(name)

    def noted(lake, *args, partition_by=()):
        if partition_by:
            allowed.append(spark.conf.get(name))
        return replace(lake, *args, partition_by=partition_by)

    monkeypatch.setattr(Lakehouse, "replace", noted)
    assert audits.order_items_quarantine(spark, data_dir("odd")).count() > 0
    assert allowed == ["2"]
    assert spark.conf.get(name) == before
