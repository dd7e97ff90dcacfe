"""A full refresh over CSV landing folders written from the small odd tables."""

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from bazaar.plans import gold
from bazaar.plans.refresh import Refresh
from bazaar.session import run_folder
from bazaar.sources import feeds
from bazaar.sources.storage import Lakehouse
from tests.compare import data_dir


def test_refresh_over_csv_landing_folders(spark):
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    source = feeds.parquet_feeds(spark, data_dir("odd"))
    for name in feeds.FEEDS:
        schema = feeds.ORDER_ITEMS if name == "raw_order_items" else feeds.SCHEMAS[name]
        (source(name).select(*schema.fieldNames()).coalesce(3).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{root}/{name}"))
    order_files = sorted(f for f in os.listdir(f"{root}/raw_order_items") if f.endswith(".csv"))
    for i, name in enumerate(order_files):
        stamp = 1_730_000_000 + 3600 * i
        os.utime(f"{root}/raw_order_items/{name}", (stamp, stamp))

    reader = feeds.csv_feeds(spark, root)
    lake = Lakehouse(spark, run_folder(spark, "csv_refresh"), namespace="csvtest_")
    refresh = Refresh(spark, root, lake, datetime(2026, 1, 1, tzinfo=timezone.utc), reader=reader)
    out = {r.table_name: r for r in refresh.run_all().collect()}
    assert out["bronze_order_items"].row_count == source("raw_order_items").count()
    assert out["fact_order_items"].row_count == out["silver_order_items"].row_count

    stored = lake.table("gold", "fact_order_items")
    lazy = gold.fact_from_raw(reader("raw_order_items"))
    assert stored.count() == lazy.count()
    assert stored.exceptAll(lazy).count() == 0 and lazy.exceptAll(stored).count() == 0
    landed = lake.table("bronze", "order_items").select("_source_file").distinct().collect()
    assert {os.path.basename(r[0]) for r in landed} == set(order_files)
    assert lake.table("bronze", "brands").where(F.col("_source_file").isNull()).count() == 0
