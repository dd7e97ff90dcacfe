"""Patterns in the sales: products bought in sequence, price response, unusual days."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import money

ANY_LENGTH = 2**31 - 1


def purchase_sequences(fact: DataFrame, percent: int = 5, least: int = 20) -> DataFrame:
    """Sequences of two or more products that many customers bought one after another, on different days.

    A sequence counts if ``percent`` of all buying customers follow it, and at
    least ``least`` of them. Only products that so many customers bought can be
    in one, so all others leave before purchases are gathered per customer.
    """
    bought = fact.where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull() & (F.col("quantity") > 0)
    ).select("customer_id", "product_id", "transaction_date").distinct().checkpoint()
    customers = bought.agg(F.countDistinct("customer_id")).first()[0]
    fewest = max(least, -(-customers * percent // 100))
    if fewest > customers:
        return fact.sparkSession.createDataFrame([], "products array<string>, customers bigint, share double")
    buyers = bought.groupBy("product_id").agg(F.countDistinct("customer_id").alias("buyers")).where(F.col("buyers") >= fewest)
    days = bought.join(buyers.select("product_id"), "product_id").groupBy("customer_id", "transaction_date").agg(
        F.collect_list("product_id").alias("products")
    )
    histories = days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("transaction_date", "products"))).alias("days"))
    sequences = histories.select(F.col("days.products").alias("sequence"))
    # Customers without such a product have no history, so the share refers to those who have.
    followed = sequences.checkpoint()
    miner = PrefixSpan(minSupport=(fewest - 0.5) / max(followed.count(), 1), maxPatternLength=ANY_LENGTH, maxLocalProjDBSize=32_000_000)
    found = miner.findFrequentSequentialPatterns(followed)
    single = (F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1)
    return found.where(single & (F.col("freq") >= fewest)).select(
        F.flatten("sequence").alias("products"), F.col("freq").alias("customers"), (F.col("freq") / F.lit(customers)).alias("share")
    )


def price_response(fact: DataFrame) -> DataFrame:
    """Per product the slope of log quantity on log price paid, with a separate level for each currency.

    Counts and central moments per product and currency are all that the fit
    needs. They merge, so a best seller is summed up on every task before it
    is shuffled.
    """
    paid = F.col("unit_price") * (1 - F.col("discount_percent") / 100)
    lines = fact.where(
        F.col("product_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0) & (F.col("discount_percent") < 100)
        & F.col("unit_price_currency").isNotNull()
    ).select("product_id", money.currency_code(F.col("unit_price_currency")).alias("currency"), F.log(paid).alias("x"), F.log("quantity").alias("y"))
    count = F.count(F.lit(1))
    moments = lines.groupBy("product_id", "currency").agg(
        count.alias("n"), (F.max("x") > F.min("x")).alias("varies"), (F.var_pop("x") * count).alias("xx"),
        (F.covar_pop("x", "y") * count).alias("xy"), (F.var_pop("y") * count).alias("yy"),
    )
    varied = {c: F.sum(F.when(F.col("varies"), F.col(c))).alias(c) for c in ("xx", "xy")}
    fits = moments.groupBy("product_id").agg(
        F.sum("n").cast("bigint").alias("line_count"), (F.sum("n") - count - 1).alias("freedom"), *varied.values(), F.sum("yy").alias("yy")
    )
    rest = F.greatest(F.col("yy") - F.col("xy") * F.col("xy") / F.col("xx"), F.lit(0.0))
    error = F.when(F.col("freedom") >= 1, F.sqrt(rest / F.when(F.col("freedom") >= 1, F.col("freedom")) / F.col("xx")))
    return fits.select("product_id", "line_count", F.round(F.col("xy") / F.col("xx"), 6).alias("elasticity"), F.round(error, 6).alias("standard_error"))


def _median(values: Column) -> Column:
    """The middle of an array, or the mean of the middle two; null if it is empty."""
    ordered, size = F.array_sort(values), F.size(values)
    low, high = (F.get(ordered, F.floor((size - k) / 2).cast("int")) for k in (1, 0))
    return F.when(size > 0, (low + high) / 2)


def unusual_sales_days(daily: DataFrame, weeks: int = 8, limit: float = 4.0) -> DataFrame:
    """Days on which a category sold far more or fewer units than on the same weekday of the weeks around.

    ``daily`` has category_name, transaction_date and units. Days without a
    sale count as 0. The usual spread of a category is 1.4826 times the median
    distance from what was expected, at least 1.
    """
    span = daily.agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("transaction_date"))
    calendar = daily.select("category_name").distinct().crossJoin(F.broadcast(days))  # as many rows as days a category has
    sold = daily.select(F.col("category_name").alias("__name"), F.col("transaction_date").alias("__day"), "units")
    same = F.col("category_name").eqNullSafe(F.col("__name")) & (F.col("transaction_date") == F.col("__day"))
    full = calendar.join(sold, same, "left").select("category_name", "transaction_date", F.coalesce("units", F.lit(0)).alias("units"))
    weekday = Window.partitionBy("category_name", F.dayofweek("transaction_date")).orderBy("transaction_date")
    around = F.concat(
        F.collect_list("units").over(weekday.rowsBetween(-weeks, -1)), F.collect_list("units").over(weekday.rowsBetween(1, weeks))
    )
    expected = full.withColumn("around", around).withColumn("expected_units", _median(F.col("around")).cast("double"))
    away = expected.where(F.col("expected_units").isNotNull()).withColumn("away", F.col("units") - F.col("expected_units"))
    spread = away.groupBy(F.col("category_name").alias("__name")).agg(F.greatest(F.lit(1.0), 1.4826 * F.median(F.abs("away"))).alias("spread"))
    scored = away.join(spread, F.col("category_name").eqNullSafe(F.col("__name"))).withColumn("score", F.col("away") / F.col("spread"))
    return scored.where(F.abs("score") > limit).select(
        "category_name", "transaction_date", F.col("units").cast("bigint").alias("units"), "expected_units", "score"
    )
