"""Gold builds: the star schema's dimensions and the order-line fact.

The fact needs no dimension, so the dimension and fact chains are
independent. Currency conversion and regions are map lookups inside a
projection: the fact build is a scan, one dedupe shuffle and a
projection, with no join at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import dates, lookups, money
from bazaar.plans import silver

NOT_AVAILABLE = "Not Available"

FACT_COLUMNS = (
    "date_id", "transaction_date", "transaction_ts", "transaction_id", "customer_id", "seq_no",
    "product_id", "channel", "coupon_code", "coupon_flag", "unit_price_currency", "quantity",
    "unit_price", "gross_amount", "discount_percent", "discount_amount", "tax_amount",
    "net_amount", "net_amount_inr",
)


def fact_order_items(silver_items: DataFrame, rates: dict | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Amounts, date key, coupon flag and INR conversion for every silver order line.

    Money is exact: prices, percentages and taxes are read as decimals (a
    double of up to 15 digits converts back exactly), products are rounded
    up in decimal and published as doubles. Columns named in ``keep`` are
    carried through after the fact's own.
    """
    rate = money.rate_for(F.col("unit_price_currency"), rates)
    gross = money.gross_amount(F.col("quantity"), F.col("unit_price"))
    discount = money.discount_amount(gross, F.col("discount_pct"))
    net = money.net_amount(gross, discount, F.col("tax_amount"))
    inr = money.convert_currency(net, rate)
    return silver_items.select(
        dates.date_key(F.col("dt")).alias("date_id"),
        F.col("dt").alias("transaction_date"),
        F.col("order_ts").alias("transaction_ts"),
        F.col("order_id").alias("transaction_id"),
        "customer_id",
        F.col("item_seq").alias("seq_no"),
        "product_id",
        "channel",
        "coupon_code",
        F.col("coupon_code").isNotNull().cast("int").alias("coupon_flag"),
        "unit_price_currency",
        "quantity",
        "unit_price",
        gross.cast("double").alias("gross_amount"),
        F.col("discount_pct").alias("discount_percent"),
        discount.alias("discount_amount"),
        "tax_amount",
        net.cast("double").alias("net_amount"),
        inr.alias("net_amount_inr"),
        *keep,
    )


def fact_from_raw(raw_items: DataFrame, processed_at=None) -> DataFrame:
    """The fact straight from raw order lines, as one lazy plan."""
    lines = silver.latest_order_lines(raw_items)
    typed = silver.type_order_lines(lines, processed_at)
    return fact_order_items(typed)


def known_brands(silver_brands: DataFrame, silver_categories: DataFrame) -> DataFrame:
    """One row per brand code whose category is known, with brand and category names.

    Brands and categories are small fixed feeds; reducing them to one row
    per code first guarantees the product join neither loses nor
    multiplies products, whatever the feeds repeat.
    """
    cats = silver_categories.where(F.col("category_code").isNotNull())
    joined = silver_brands.join(cats, "category_code", "inner")
    return joined.groupBy("brand_code").agg(
        F.min_by(
            F.struct("brand_name", "category_name"),
            F.struct(F.col("brand_name").isNull(), "brand_name", F.col("category_name").isNull(), "category_name"),
        ).alias("names")
    ).select("brand_code", "names.brand_name", "names.category_name")


def dim_products(silver_products: DataFrame, brands: DataFrame) -> DataFrame:
    """Products with their brand's name and the brand's category name, or 'Not Available'.

    ``brands`` is ``known_brands``: one row per code, so a left join keeps
    every product exactly once. Its size is bounded by the brand feed, not
    by the product count, and adaptive execution broadcasts it.
    """
    b = brands.select(
        F.col("brand_code").alias("__brand_code"),
        F.col("brand_name").alias("__brand_name"),
        F.col("category_name").alias("__category_name"),
    )
    joined = silver_products.join(b, F.col("brand_code") == F.col("__brand_code"), "left")
    return joined.select(
        "product_id",
        "sku",
        "category_code",
        F.coalesce("__category_name", F.lit(NOT_AVAILABLE)).alias("category_name"),
        "brand_code",
        F.coalesce("__brand_name", F.lit(NOT_AVAILABLE)).alias("brand_name"),
        "color",
        "size",
        "material",
        "weight_grams",
        "length_cm",
        "width_cm",
        "height_cm",
        "rating_count",
    )


def dim_customers(silver_customers: DataFrame, regions: dict | None = None) -> DataFrame:
    """Customers with a sales region from (country, state); unmatched pairs are 'Other'."""
    return silver_customers.select(
        "country",
        "state",
        "customer_id",
        "phone",
        "country_code",
        lookups.region_for(F.col("country"), F.col("state"), regions).alias("region"),
    )


def dim_date(silver_calendar: DataFrame) -> DataFrame:
    """Integer key, full month name and a weekend flag on the exact day name."""
    return silver_calendar.select(
        dates.date_key(F.col("date")).alias("date_id"),
        "date",
        "year",
        dates.month_name(F.col("date")).alias("month_name"),
        "day_name",
        F.when(F.col("day_name").isin("Saturday", "Sunday"), 1).otherwise(0).alias("is_weekend"),
        "quarter",
        "week",
    )


def dim_categories(silver_categories: DataFrame) -> DataFrame:
    """One row per category code with its name."""
    return silver_categories.select("category_code", "category_name")
