"""Stored builds: bronze, silver and gold tables in dependency order.

``Refresh`` writes each table at most once per run and reads stored
tables back for the builds that depend on them, so each gold build reads
compact Parquet rather than recomputing the cleaning chain, and the
lineage Spark would replay after a lost executor stops at the last write.
All tables of a run share one load time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from bazaar.plans import bronze, gold, silver
from bazaar.session import scans_of
from bazaar.sources.feeds import parquet_feeds
from bazaar.sources.storage import LAYERS, Lakehouse


# A task sorts the fact lines that it reads, so silver order lines are stored in files of bounded length and read few at a time.
LINES_PER_FILE = 1_000_000
SORTED_BYTES = 32 << 20


@dataclass(frozen=True)
class Build:
    layer: str
    table: str
    needs: tuple[str, ...]
    make: Callable[["Refresh"], DataFrame]
    merge_schema: bool = False


def _raw(name):
    return lambda r: r.read(name)


BUILDS: dict[str, Build] = {
    **{
        name: Build("bronze", name.removeprefix("bronze_"), (),
                    (lambda n: lambda r: bronze.land_feed(r.read, n, r.run_ts))(name),
                    merge_schema=name in ("bronze_products", "bronze_brands"))
        for name in bronze.BRONZE_FEEDS
    },
    "silver_order_items": Build(
        "silver", "order_items", (),
        lambda r: silver.order_items(_raw("raw_order_items")(r), r.run_ts), merge_schema=True),
    "silver_products": Build(
        "silver", "products", (), lambda r: silver.products(_raw("raw_products")(r)), merge_schema=True),
    "silver_customers": Build(
        "silver", "customers", (), lambda r: silver.customers(_raw("raw_customers")(r)), merge_schema=True),
    "silver_brands": Build(
        "silver", "brands", (), lambda r: silver.brands(_raw("raw_brands")(r)), merge_schema=True),
    "silver_categories": Build(
        "silver", "categories", (), lambda r: silver.categories(_raw("raw_categories")(r)), merge_schema=True),
    "silver_calendar": Build(
        "silver", "calendar", (), lambda r: silver.calendar(_raw("raw_calendar")(r)), merge_schema=True),
    "dim_products": Build(
        "gold", "dim_products", ("silver_products", "silver_brands", "silver_categories"),
        lambda r: gold.dim_products(
            r.stored("silver_products"),
            gold.known_brands(r.stored("silver_brands"), r.stored("silver_categories")),
        )),
    "dim_customers": Build(
        "gold", "dim_customers", ("silver_customers",),
        lambda r: gold.dim_customers(r.stored("silver_customers"))),
    "dim_date": Build(
        "gold", "dim_date", ("silver_calendar",), lambda r: gold.dim_date(r.stored("silver_calendar"))),
    "dim_categories": Build(
        "gold", "dim_categories", ("silver_categories",),
        lambda r: gold.dim_categories(r.stored("silver_categories"))),
    # Sorting each task's rows by date gives tight per-file date ranges, so readers
    # filtering on a date range skip most row groups by their min/max statistics.
    "fact_order_items": Build(
        "gold", "fact_order_items", ("silver_order_items",),
        lambda r: gold.fact_order_items(r.stored("silver_order_items")).sortWithinPartitions("transaction_date")),
}

# Builds in an order where each comes after the ones it reads.
ORDER = (
    "bronze_order_items", "bronze_products", "bronze_customers", "bronze_brands",
    "bronze_categories", "bronze_calendar",
    "silver_order_items", "silver_products", "silver_customers", "silver_brands",
    "silver_categories", "silver_calendar",
    "dim_products", "dim_customers", "dim_date", "dim_categories", "fact_order_items",
)


# The builds that read the order-line feed; no other build depends on them.
ORDER_LINE_CHAIN = ("bronze_order_items", "silver_order_items", "fact_order_items")


class RowCountMismatch(RuntimeError):
    pass


class Refresh:
    """Builds tables from the feeds in ``base`` into ``lakehouse``.

    ``reader`` maps a feed name to its DataFrame; by default the feeds are
    Parquet tables in ``base`` (see ``sources.feeds.csv_feeds`` for CSV
    landing folders).
    """

    def __init__(self, spark: SparkSession, base: str, lakehouse: Lakehouse,
                 run_ts: datetime | None = None, reader: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self.lakehouse = lakehouse
        self.run_ts = run_ts or datetime.now(timezone.utc)
        self.read = reader or parquet_feeds(spark, base)
        self.done: dict[str, DataFrame] = {}

    def stored(self, name: str) -> DataFrame:
        """The stored table of a build, building it (and what it needs) first."""
        if name not in self.done:
            self.done[name] = self._write(name)
        return self.done[name]

    def _write(self, name: str) -> DataFrame:
        build = BUILDS[name]
        for need in build.needs:
            self.stored(need)
        df = build.make(self)
        if name == "fact_order_items":
            with scans_of(self.spark, SORTED_BYTES):
                out = self.lakehouse.replace(df, build.layer, build.table)
            self._check_fact(out)
        elif build.merge_schema:
            rows_per_file = LINES_PER_FILE if name == "silver_order_items" else 0
            out = self.lakehouse.replace_merging_schema(df, build.layer, build.table, rows_per_file)
        else:
            out = self.lakehouse.replace(df, build.layer, build.table)
        return out

    def _check_fact(self, fact: DataFrame) -> None:
        facts, lines = fact.count(), self.stored("silver_order_items").count()
        if facts != lines:
            raise RowCountMismatch(f"fact has {facts} rows, silver order items {lines}")

    def _run_chain(self, names: tuple[str, ...]) -> dict[str, tuple]:
        out = {}
        for name in names:
            df = self.stored(name)
            out[name] = (BUILDS[name].layer, name, df.count(), len(df.columns))
        return out

    def run_all(self, parallel: bool = True) -> DataFrame:
        """Build every table in dependency order; one row per table written.

        The order-line chain and the dimension chain share no inputs, so
        with ``parallel`` they are submitted from two threads and Spark
        schedules their jobs side by side.
        """
        self.lakehouse.ensure_layers(*LAYERS)
        chains = [ORDER_LINE_CHAIN, tuple(n for n in ORDER if n not in ORDER_LINE_CHAIN)]
        if parallel:
            with ThreadPoolExecutor(max_workers=len(chains)) as pool:
                results = [f.result() for f in [pool.submit(self._run_chain, c) for c in chains]]
        else:
            results = [self._run_chain(c) for c in chains]
        rows = {k: v for part in results for k, v in part.items()}
        return self.spark.createDataFrame(
            [rows[name] for name in ORDER], "layer string, table_name string, row_count bigint, column_count int"
        )
