"""Sales reports over the order-line fact.

Reports that need a dimension attribute first aggregate the fact by the
join key (product, customer or date), then join the much smaller
per-key totals to the dimension, then aggregate again. The partial
aggregation runs map-side, so a hot key (the best seller holds about a
tenth of all lines) becomes one row per map task before any shuffle and
the join never sees the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import dates
from bazaar.operators.ranking import global_position
from bazaar.session import shared_folder

NET = "net_amount_inr"


def line_measures(units: bool = True, unconverted: bool = True) -> list[Column]:
    """Rows, summed quantity, summed INR net and lines without an INR amount."""
    out = [F.count(F.lit(1)).alias("line_count")]
    if units:
        out.append(F.sum("quantity").cast("bigint").alias("units"))
    out.append(F.sum(NET).cast("bigint").alias(NET))
    if unconverted:
        out.append(F.count_if(F.col(NET).isNull()).alias("unconverted_lines"))
    return out


def rolled_measures(units: bool = True, unconverted: bool = True) -> list[Column]:
    """Re-aggregate partial ``line_measures`` (sums of sums)."""
    out = [F.sum("line_count").cast("bigint").alias("line_count")]
    if units:
        out.append(F.sum("units").cast("bigint").alias("units"))
    out.append(F.sum(NET).cast("bigint").alias(NET))
    if unconverted:
        out.append(F.sum("unconverted_lines").cast("bigint").alias("unconverted_lines"))
    return out


def sales_trend(fact: DataFrame, grain: str) -> DataFrame:
    """Lines, units and INR net sales per day, week, month or quarter of transaction date."""
    name = {"day": "transaction_date", "week": "week_start", "month": "month_start",
            "quarter": "quarter_start"}[grain]
    return fact.groupBy(dates.period_start(F.col("transaction_date"), grain).alias(name)).agg(
        *line_measures()
    )


def one_per_key(dim: DataFrame, key: str, attribute: str) -> DataFrame:
    """One row per key with the smallest non-NULL attribute (keys may repeat in a dimension)."""
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(attribute).alias(attribute))


def by_attribute(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    attribute: str,
    extra_keys: tuple[Column, ...] = (),
    units: bool = True,
    unconverted: bool = True,
) -> DataFrame:
    """Fact totals per dimension attribute (plus ``extra_keys``), pre-aggregated per ``key``.

    Lines whose key is NULL or matches no dimension row fall into the
    NULL attribute group.
    """
    partial = fact.groupBy(key, *extra_keys).agg(*line_measures(units, unconverted))
    extra_names = [n for n in partial.columns if n not in
                   {key, "line_count", "units", NET, "unconverted_lines"}]
    joined = partial.join(one_per_key(dim, key, attribute), key, "left")
    return joined.groupBy(*extra_names, attribute).agg(*rolled_measures(units, unconverted))


def sales_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    out = by_attribute(fact, dim_products, "product_id", "category_name")
    return out.select("category_name", "line_count", "units", NET, "unconverted_lines")


def sales_by_category_month(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    month = dates.month_start(F.col("transaction_date")).alias("month_start")
    out = by_attribute(fact, dim_products, "product_id", "category_name", (month,), unconverted=False)
    return out.select("month_start", "category_name", "line_count", "units", NET)


def sales_by_brand(fact: DataFrame, silver_products: DataFrame) -> DataFrame:
    out = by_attribute(fact, silver_products, "product_id", "brand_code", unconverted=False)
    return out.select("brand_code", "line_count", "units", NET)


def sales_by_region(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Lines, distinct buyers and INR net per region, pre-aggregated per customer."""
    per_customer = fact.groupBy("customer_id").agg(*line_measures(units=False))
    joined = per_customer.join(one_per_key(dim_customers, "customer_id", "region"), "customer_id", "left")
    return joined.groupBy("region").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.count("customer_id").alias("customers"),
        F.sum(NET).cast("bigint").alias(NET),
        F.sum("unconverted_lines").cast("bigint").alias("unconverted_lines"),
    )


def sales_by_channel(fact: DataFrame) -> DataFrame:
    return fact.groupBy("channel").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("transaction_id").alias("orders"),
        F.sum(NET).cast("bigint").alias(NET),
        F.count_if(F.col(NET).isNull()).alias("unconverted_lines"),
    )


def top_products_by_revenue(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest INR net sales.

    ``orderBy().limit()`` plans as a take-ordered: every task keeps its own
    top ``n`` and only those reach the final merge, so no task ever sorts
    all products.
    """
    per_product = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(NET).cast("bigint").alias(NET),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    top = per_product.orderBy(F.col(NET).desc_nulls_last(), F.col("product_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(NET).desc_nulls_last(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", NET, "line_count", "units")


def top_products_per_category(fact: DataFrame, dim_products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products within each category.

    The per-category ranking runs after a partial top-``n`` per map task
    (Spark's ``WindowGroupLimit``), so each category ships at most ``n``
    rows per task to the final ranking.
    """
    per_product = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(NET).cast("bigint").alias(NET), F.count(F.lit(1)).alias("line_count")
    )
    named = per_product.join(one_per_key(dim_products, "product_id", "category_name"), "product_id")
    named = named.where(F.col("category_name").isNotNull())
    window = Window.partitionBy("category_name").orderBy(F.col(NET).desc_nulls_last(), F.col("product_id"))
    ranked = named.withColumn("rank", F.row_number().over(window).cast("int")).where(F.col("rank") <= n)
    return ranked.select("category_name", "rank", "product_id", NET, "line_count")


def sales_rollup_category_channel(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Totals by (category, channel), by category and overall, in one ``ROLLUP``."""
    partial = fact.groupBy("product_id", "channel").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(NET).cast("bigint").alias(NET)
    )
    named = partial.join(one_per_key(dim_products, "product_id", "category_name"), "product_id", "left")
    rolled = named.rollup("category_name", "channel").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum(NET).cast("bigint").alias(NET),
        F.grouping_id().alias("gid"),
    )
    level = (F.when(F.col("gid") == 0, "category_channel")
             .when(F.col("gid") == 1, "category").otherwise("total"))
    return rolled.select(level.alias("level"), "category_name", "channel", "line_count", NET)


CHANNEL_COLUMNS = {"Website": "website_inr", "Mobile": "mobile_inr", "store": "store_inr"}


def channel_month_pivot(fact: DataFrame) -> DataFrame:
    """Monthly INR net sales, one column per channel; every other channel value is 'other'."""
    bucket = F.coalesce(
        *[F.when(F.col("channel") == k, F.lit(v)) for k, v in CHANNEL_COLUMNS.items()],
        F.lit("other_inr"),
    )
    columns = list(CHANNEL_COLUMNS.values()) + ["other_inr"]
    pivoted = (
        fact.where(F.col("transaction_date").isNotNull())
        .select(dates.month_start(F.col("transaction_date")).alias("month_start"),
                bucket.alias("bucket"), NET)
        .groupBy("month_start").pivot("bucket", columns).agg(F.sum(NET).cast("bigint"))
    )
    return pivoted.select("month_start", *[F.col(c).cast("bigint").alias(c) for c in columns])


def coupon_usage_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("coupon_code").agg(
        F.max("coupon_flag").alias("coupon_flag"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("transaction_id").alias("orders"),
        F.sum("discount_amount").cast("bigint").alias("discount_amount"),
        F.sum(NET).cast("bigint").alias(NET),
    )


def weekend_vs_weekday_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Totals by the date dimension's weekend flag, pre-aggregated per date key."""
    per_day = fact.groupBy("date_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(NET).cast("bigint").alias(NET)
    )
    flags = dim_date.where(F.col("date_id").isNotNull()).select("date_id", "is_weekend")
    joined = per_day.join(flags, "date_id", "left")
    return joined.groupBy("is_weekend").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.countDistinct("transaction_date").alias("days"),
        F.sum(NET).cast("bigint").alias(NET),
    )


def returns_summary(fact: DataFrame) -> DataFrame:
    """Per month: lines, returned lines (negative quantity), returned units, refunded INR, return rate."""
    is_return = F.col("quantity") < 0
    return fact.where(F.col("transaction_date").isNotNull()).groupBy(
        dates.month_start(F.col("transaction_date")).alias("month_start")
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(is_return).alias("return_lines"),
        F.sum(F.when(is_return, -F.col("quantity"))).cast("bigint").alias("returned_units"),
        F.sum(F.when(is_return, -F.col(NET))).cast("bigint").alias("refunded_inr"),
    ).withColumn("return_rate", (F.col("return_lines") / F.col("line_count")).cast("double"))


def product_performance(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per product: lines, units, INR net sales, distinct buyers, returned lines, first and last sale,
    and its sales rank within its category.

    The per-product aggregate runs before the category join. Ranks come from
    positions in one order of all products, so no task sorts a whole category.
    The totals are checkpointed, as ordering reads them twice.
    """
    shared_folder(fact.sparkSession)
    per_product = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(NET).cast("bigint").alias(NET),
        F.countDistinct("customer_id").alias("buyers"),
        F.count_if(F.col("quantity") < 0).alias("return_lines"),
        F.min("transaction_date").alias("first_sale_date"),
        F.max("transaction_date").alias("last_sale_date"),
    )
    named = per_product.join(one_per_key(dim_products, "product_id", "category_name"), "product_id", "left").checkpoint()
    placed = global_position(named, [F.col("category_name").asc_nulls_last(), F.col(NET).desc_nulls_last(), F.col("product_id")])
    starts = placed.groupBy(F.col("category_name").alias("__name")).agg(F.min("position").alias("__start"))
    first_equal = F.min("position").over(Window.partitionBy("category_name", NET))
    ranked = placed.withColumn("__first", first_equal).join(starts, F.col("category_name").eqNullSafe(F.col("__name")))
    return ranked.select(
        "product_id", "category_name", "line_count", "units", NET, "buyers", "return_lines",
        "first_sale_date", "last_sale_date", (F.col("__first") - F.col("__start") + 1).cast("int").alias("category_rank"),
    )
