"""Bronze builds: the feeds landed unchanged, under fixed schemas, with lineage.

Nothing is filtered, trimmed, parsed or deduplicated. ``_source_file``
is the file each row came from (for order lines, the landing file the
feed names) and ``_ingested_at`` one load time shared by a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.sources import feeds
from bazaar.sources.feeds import with_lineage
from bazaar.sources.storage import Lakehouse

BRONZE_FEEDS = {
    "bronze_order_items": "raw_order_items",
    "bronze_products": "raw_products",
    "bronze_customers": "raw_customers",
    "bronze_brands": "raw_brands",
    "bronze_categories": "raw_categories",
    "bronze_calendar": "raw_calendar",
}


def land(raw: DataFrame, business_columns, loaded_at, source: str | None = None) -> DataFrame:
    """Business columns in declared order, then ``_source_file`` and ``_ingested_at``."""
    landed = with_lineage(raw, loaded_at, source)
    return landed.select(*business_columns, "_source_file", "_ingested_at")


def land_feed(read, build: str, loaded_at) -> DataFrame:
    """The rows of one bronze build; ``read`` maps a feed name to its scan."""
    feed = BRONZE_FEEDS[build]
    raw = read(feed)
    if feed == "raw_order_items":
        return land(raw, feeds.ORDER_ITEM_FIELDS, loaded_at, source="landing_file")
    return land(raw, feeds.SCHEMAS[feed].fieldNames(), loaded_at)


def bronze_frame(spark: SparkSession, base: str, build: str, loaded_at) -> DataFrame:
    """The rows of one bronze build, read from the Parquet feed in ``base``."""
    return land_feed(feeds.parquet_feeds(spark, base), build, loaded_at)


def bronze_from_csv(spark: SparkSession, glob: str, feed: str, loaded_at, sep: str = ",") -> DataFrame:
    """Land headed CSV files of one feed under its fixed business schema, with file lineage.

    Order-line files carry only the 13 text fields; their lineage is the
    path of the file each line was read from.
    """
    schema = feeds.ORDER_ITEMS if feed == "raw_order_items" else feeds.SCHEMAS[feed]
    raw = feeds.csv_scan(spark, glob, schema, sep)
    return land(raw, schema.fieldNames(), loaded_at)


def replace_from_csv(lake: Lakehouse, folder: str, loaded_at, sep: str = ",") -> dict[str, DataFrame]:
    """Replace all bronze tables with the CSV files in ``folder/<feed>``; returns the stored tables by feed."""
    return {
        feed: lake.replace(
            bronze_from_csv(lake.spark, f"{folder}/{feed}/*.csv", feed, loaded_at, sep), "bronze", build.removeprefix("bronze_")
        )
        for build, feed in BRONZE_FEEDS.items()
    }
