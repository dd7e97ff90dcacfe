"""Silver builds: typed, repaired and deduplicated versions of the raw feeds.

Each build is a pure DataFrame -> DataFrame function; the caller decides
whether the result is stored (see ``plans.refresh``) or consumed lazily by
a report. Every repair is a native expression in a single ``select``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import dates, numbers, text
from bazaar.operators.dedupe import ascending_nulls_last, keep_first, keep_latest_of_few, split_repeated
from bazaar.sources.feeds import ORDER_ITEM_FIELDS

ORDER_LINE_KEY = ("order_id", "item_seq")


def brands(raw: DataFrame) -> DataFrame:
    """Trimmed names, punctuation-free upper-case brand codes, canonical category codes."""
    return raw.select(
        text.trim_text(F.col("brand_name")).alias("brand_name"),
        text.replace_whole(text.upper_code(F.col("category_code")), text.CATEGORY_ALIASES).alias(
            "category_code"
        ),
        text.upper_code(text.strip_punctuation(F.col("brand_id"))).alias("brand_code"),
    )


def categories(raw: DataFrame) -> DataFrame:
    """One row per trimmed, upper-cased code; the name kept is the smallest non-NULL one.

    Codes are few, so this is a hash aggregate with a map-side combine.
    """
    return (
        raw.select(text.upper_code(F.col("category_code")).alias("category_code"), "category_name")
        .groupBy("category_code")
        .agg(F.min("category_name").alias("category_name"))
    )


def products(raw: DataFrame) -> DataFrame:
    """Numeric weights and lengths, upper-case codes, spelling repairs, non-negative ratings."""
    return raw.select(
        "product_id",
        "sku",
        text.upper_code(F.col("category_code")).alias("category_code"),
        text.upper_code(F.col("brand_code")).alias("brand_code"),
        "color",
        "size",
        text.replace_whole(F.col("material"), text.MATERIAL_FIXES).alias("material"),
        numbers.strip_unit(F.col("weight_grams"), "g").alias("weight_grams"),
        numbers.decimal_comma(F.col("length_cm")).alias("length_cm"),
        "width_cm",
        "height_cm",
        numbers.abs_or_zero(F.col("rating_count")).alias("rating_count"),
    )


def customers(raw: DataFrame, phone_default: str = "Not Available") -> DataFrame:
    """Drop rows without an id (blank ids stay) and fill missing phones."""
    return (
        raw.select("customer_id", "phone", "country_code", "country", "state")
        .dropna(subset=["customer_id"])
        .fillna({"phone": phone_default})
    )


def calendar(raw: DataFrame) -> DataFrame:
    """Strictly parsed dates, one row per date, tidy day names, quarter and week labels.

    Rows sharing a date (the unparseable ones share NULL) keep the first
    under all raw fields in order, so the survivor is deterministic.
    """
    parsed = raw.withColumn("__date", dates.date_from_text(F.col("date"), dates.CALENDAR_DATE))
    survivors = keep_first(
        parsed, ["__date"], ascending_nulls_last(["date", "year", "day_name", "quarter", "week_of_year"])
    )
    return survivors.select(
        F.col("__date").alias("date"),
        "year",
        text.title_case(F.col("day_name")).alias("day_name"),
        text.quarter_label(F.col("quarter"), F.col("year")).alias("quarter"),
        text.week_label(F.col("week_of_year"), F.col("year")).alias("week"),
    )


def order_item_fields() -> dict[str, Column]:
    """Typed order-line fields from the 13 raw text fields."""
    return {
        "dt": dates.date_from_text(F.col("dt"), dates.ORDER_DATE),
        "order_ts": dates.timestamp_from_text(F.col("order_ts")),
        "customer_id": F.col("customer_id"),
        "order_id": F.col("order_id"),
        "item_seq": numbers.cast_int(F.col("item_seq")),
        "product_id": F.col("product_id"),
        "quantity": numbers.number_words(F.col("quantity")),
        "unit_price_currency": F.col("unit_price_currency"),
        "unit_price": numbers.strip_currency(F.col("unit_price")),
        "discount_pct": numbers.strip_percent(F.col("discount_pct")),
        "tax_amount": numbers.keep_numeric(F.col("tax_amount")),
        "channel": text.replace_whole(F.col("channel"), text.CHANNEL_NAMES),
        "coupon_code": text.normalize_token(F.col("coupon_code"), "lower"),
    }


def latest_order_lines(raw: DataFrame) -> DataFrame:
    """One raw row per (order_id, item_seq) text pair: the latest landed, ties by raw fields."""
    return keep_latest_of_few(raw, ORDER_LINE_KEY, "landed_at", ORDER_ITEM_FIELDS)


def lines_at_month_close(raw: DataFrame) -> DataFrame:
    """The version of each order line that stood when the month of its order date had just closed.

    A version counts in its own month only, so it stood at the close if it
    had landed by then and no later version had.
    """
    closed = F.add_months(F.trunc(dates.date_from_text(F.col("dt"), dates.ORDER_DATE), "month"), 1).cast("timestamp")
    last_wins = [F.col("landed_at").asc(), *[F.col(c).desc_nulls_first() for c in ORDER_ITEM_FIELDS]]
    once, others = split_repeated(raw, ORDER_LINE_KEY)
    versions = others.distinct().withColumn(
        "__next", F.lead("landed_at").over(Window.partitionBy(*ORDER_LINE_KEY).orderBy(*last_wins))
    )
    stood = (F.col("landed_at") < closed) & (F.col("__next").isNull() | (F.col("__next") >= closed))
    return once.where(F.col("landed_at") < closed).unionByName(versions.where(stood).drop("__next"))


def type_order_lines(lines: DataFrame, processed_at) -> DataFrame:
    """Parse the raw text of order lines."""
    cols = [expr.alias(name) for name, expr in order_item_fields().items()]
    cols.append(F.col("landing_file").alias("_source_file"))
    cols.append(F.lit(processed_at).cast("timestamp").alias("processed_time"))
    return lines.select(*cols)


def order_items(raw: DataFrame, processed_at) -> DataFrame:
    """Deduplicate raw order lines, keeping the latest landed version, and type them."""
    return type_order_lines(latest_order_lines(raw), processed_at)
