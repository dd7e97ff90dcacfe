"""The star schema as lazy DataFrames over the raw feeds in one folder.

``Star`` wires the silver and gold builds together without storing
anything, so a report over it is a single Spark plan from the raw scans:
Catalyst prunes the columns each report needs down to the scan and the
whole chain runs with the minimum of shuffles. ``plans.refresh`` stores
the same builds as tables.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bazaar.plans import gold, silver
from bazaar.sources.feeds import read_feed


class Star:
    def __init__(self, spark: SparkSession, base: str, run_ts: datetime | None = None):
        self.spark = spark
        self.base = base
        self.run_ts = run_ts or datetime.now(timezone.utc)

    def raw(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.base, name)

    @cached_property
    def silver_brands(self) -> DataFrame:
        return silver.brands(self.raw("raw_brands"))

    @cached_property
    def silver_categories(self) -> DataFrame:
        return silver.categories(self.raw("raw_categories"))

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.products(self.raw("raw_products"))

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.customers(self.raw("raw_customers"))

    @cached_property
    def silver_calendar(self) -> DataFrame:
        return silver.calendar(self.raw("raw_calendar"))

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return silver.order_items(self.raw("raw_order_items"), self.run_ts)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_from_raw(self.raw("raw_order_items"), self.run_ts)

    @cached_property
    def dim_products(self) -> DataFrame:
        brands = gold.known_brands(self.silver_brands, self.silver_categories)
        return gold.dim_products(self.silver_products, brands)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.silver_customers)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.silver_calendar)

    @cached_property
    def dim_categories(self) -> DataFrame:
        return gold.dim_categories(self.silver_categories)


class StoredStar:
    """The same star schema read back from stored tables of a ``Lakehouse``.

    Reports run over it read the compact gold and silver tables instead
    of re-deduplicating the raw order lines, which is how a scheduled
    reporting job should consume a refresh.
    """

    def __init__(self, lake):
        self.lake = lake

    @property
    def fact(self) -> DataFrame:
        return self.lake.table("gold", "fact_order_items")

    @property
    def dim_products(self) -> DataFrame:
        return self.lake.table("gold", "dim_products")

    @property
    def dim_customers(self) -> DataFrame:
        return self.lake.table("gold", "dim_customers")

    @property
    def dim_date(self) -> DataFrame:
        return self.lake.table("gold", "dim_date")

    @property
    def dim_categories(self) -> DataFrame:
        return self.lake.table("gold", "dim_categories")

    @property
    def silver_products(self) -> DataFrame:
        return self.lake.table("silver", "products")

    @property
    def silver_customers(self) -> DataFrame:
        return self.lake.table("silver", "customers")
