"""The six raw retail feeds: fixed schemas and readers.

Feeds are read under declared schemas, never inferred. Every field is
nullable: a file scan does not enforce non-null declarations, and the
cleaning steps handle NULLs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


ORDER_ITEM_FIELDS = (
    "dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id", "quantity",
    "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel", "coupon_code",
)

ORDER_ITEMS = T.StructType(_text(*ORDER_ITEM_FIELDS))

# Landing metadata that travels with each order line.
ORDER_ITEMS_LANDED = T.StructType(
    ORDER_ITEMS.fields
    + [T.StructField("landing_file", T.StringType(), True),
       T.StructField("landed_at", T.TimestampType(), True)]
)

PRODUCTS = T.StructType(
    _text("product_id", "sku", "category_code", "brand_code", "color", "size", "material",
          "weight_grams", "length_cm")
    + [T.StructField("width_cm", T.FloatType(), True),
       T.StructField("height_cm", T.FloatType(), True),
       T.StructField("rating_count", T.IntegerType(), True)]
)

CUSTOMERS = T.StructType(_text("customer_id", "phone", "country_code", "country", "state"))

CUSTOMER_SNAPSHOTS = T.StructType([T.StructField("snapshot_date", T.DateType(), True), *CUSTOMERS.fields])

BRANDS = T.StructType(_text("brand_id", "brand_name", "category_code"))

CATEGORIES = T.StructType(_text("category_code", "category_name"))

CALENDAR = T.StructType(
    [T.StructField("date", T.StringType(), True),
     T.StructField("year", T.IntegerType(), True),
     T.StructField("day_name", T.StringType(), True),
     T.StructField("quarter", T.IntegerType(), True),
     T.StructField("week_of_year", T.IntegerType(), True)]
)

SCHEMAS = {
    "raw_order_items": ORDER_ITEMS_LANDED,
    "raw_products": PRODUCTS,
    "raw_customers": CUSTOMERS,
    "raw_brands": BRANDS,
    "raw_categories": CATEGORIES,
    "raw_calendar": CALENDAR,
}

FEEDS = tuple(SCHEMAS)


def feed_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one landed feed from ``base`` under its fixed schema (no inference)."""
    schema = SCHEMAS[name] if schema is None else schema
    return spark.read.schema(schema).parquet(feed_path(base, name))


def read_feed_as_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a feed with every column it carries, for audits of the feed as delivered."""
    return spark.read.parquet(feed_path(base, name))


def csv_scan(spark: SparkSession, glob: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read many headed CSV files under a fixed schema, bound by position.

    Padding is kept: the repairs downstream decide what to trim. CSV has
    no NULL distinct from an empty field, so empty fields read as NULL;
    malformed fields of typed columns read as NULL too.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')  # a quote in a field is doubled, and a backslash is an ordinary character
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(glob)
    )


def with_lineage(df: DataFrame, loaded_at, source: str | None = None) -> DataFrame:
    """Add ``_source_file`` (the file each row was read from, or ``source`` column) and ``_ingested_at``."""
    src = F.col(source) if source else F.col("_metadata.file_path")
    return df.withColumns({"_source_file": src, "_ingested_at": F.lit(loaded_at).cast("timestamp")})


def parquet_feeds(spark: SparkSession, base: str):
    """A feed reader over Parquet tables named after the feeds in ``base``."""
    return lambda name: read_feed(spark, base, name)


def csv_feeds(spark: SparkSession, root: str, sep: str = ","):
    """A feed reader over landing folders of headed CSV files, ``root/<feed>/*.csv``.

    Order-line files carry no landing columns of their own: each line's
    ``landing_file`` is the path of its file and ``landed_at`` the file's
    modification time, as the landing system stamps them.
    """
    def read(name: str) -> DataFrame:
        if name == "raw_order_items":
            lines = csv_scan(spark, f"{root}/{name}/*.csv", ORDER_ITEMS, sep)
            return lines.select(
                *ORDER_ITEM_FIELDS,
                F.col("_metadata.file_path").alias("landing_file"),
                F.col("_metadata.file_modification_time").alias("landed_at"),
            )
        return csv_scan(spark, f"{root}/{name}/*.csv", SCHEMAS[name], sep)

    return read
