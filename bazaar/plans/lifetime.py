"""Expected orders and spend per customer, from order rates and order values that vary among customers.

A customer's orders come at a steady rate, and rates follow a gamma
distribution over all customers. Its two parameters are those under which
the customers' repeat orders are likeliest. A customer with a long history
is judged by it, one with a short history mostly by what others do. Order
values are drawn towards the mean in the same way.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NET = "net_amount_inr"
ROUNDS = 6
REACH = (-2, -1, 0, 1, 2)


def _histories(fact: DataFrame) -> DataFrame:
    """Per customer (unknown ones as one): orders, first and last order date, INR spend, and sums over orders of their value and its square."""
    orders = fact.groupBy("customer_id", "transaction_id").agg(
        F.sum(NET).cast("double").alias("value"), F.min("transaction_date").alias("first"), F.max("transaction_date").alias("latest")
    )
    known = F.when(F.col("transaction_id").isNotNull(), F.coalesce("value", F.lit(0.0)))
    return orders.groupBy("customer_id").agg(
        F.count("transaction_id").alias("orders"), F.min("first").alias("first"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("spend"), F.coalesce(F.sum(known), F.lit(0.0)).alias("values"),
        F.coalesce(F.sum(known * known), F.lit(0.0)).alias("squares"), F.max("latest").alias("latest"),
    )


def fit_rates(histories: DataFrame) -> tuple[float, float]:
    """Shape and scale (in days) of the gamma distribution of order rates, by maximum likelihood.

    Customers with equal histories count as one row. Each round sums the log
    likelihood of a grid of parameters in one pass and closes in on the best.
    """
    repeats = histories.select(F.greatest(F.col("orders") - 1, F.lit(0)).alias("k"), "days").groupBy("k", "days").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total, days = repeats.agg(F.sum(F.col("k") * F.col("n")), F.sum(F.col("days") * F.col("n"))).first()
    if not total or not days:
        return 1.0, 1e9
    shape, rate, step = 0.0, math.log(total / days), 1.0

    def likelihood(shape: float, rate: float):
        a, b = math.exp(shape), math.exp(shape - rate)
        rising = F.when(F.col("k") > 0, F.aggregate(F.sequence(F.lit(0), F.col("k") - 1), F.lit(0.0), lambda s, j: s + F.log(j + a))).otherwise(0.0)
        return F.sum(F.col("n") * (rising + a * math.log(b) - (F.col("k") + a) * F.log(F.col("days") + b)))

    for _ in range(ROUNDS):
        grid = [(shape + i * step, rate + j * step / 4) for i in REACH for j in REACH]
        found = repeats.agg(*[likelihood(*point).alias(f"p{k}") for k, point in enumerate(grid)]).first()
        shape, rate = grid[max(range(len(grid)), key=lambda k: found[k])]
        step /= 2
    return math.exp(shape), math.exp(shape - rate)


def fit_values(histories: DataFrame) -> tuple[float, float]:
    """The mean order value, and how many orders of a customer weigh as much as that mean."""
    own = F.col("values") / F.col("orders")
    buyers = histories.where("orders > 0")
    orders, customers, total, within, squares = buyers.agg(
        F.sum("orders"), F.count(F.lit(1)), F.sum("values"), F.sum(F.col("squares") - F.col("values") * own), F.sum(F.col("orders") * F.col("orders"))
    ).first()
    if not orders:
        return 0.0, 1.0
    mean = total / orders
    between = buyers.agg(F.sum(F.col("orders") * (own - mean) * (own - mean))).first()[0]
    noise = within / max(orders - customers, 1)
    spread = (between - (customers - 1) * noise) / max(orders - squares / orders, 1)
    return mean, noise / spread if spread > 0 and noise > 0 else 1e9


def lifetime_value(fact: DataFrame, horizon: int = 180) -> DataFrame:
    """``customer_id, expected_orders, expected_spend_inr`` for the ``horizon`` days after the fact's last date.

    The fact is read once: its last date is the latest of all histories.
    """
    every = _histories(fact).checkpoint()
    last = every.agg(F.max("latest")).first()[0]
    known = every.where(F.col("customer_id").isNotNull() & F.col("latest").isNotNull())
    histories = known.withColumn("days", F.datediff(F.lit(last or date(1970, 1, 1)), "first"))
    shape, scale = fit_rates(histories)
    mean, weight = fit_values(histories)
    rate = (F.greatest(F.col("orders") - 1, F.lit(0)) + shape) / (F.col("days") + scale)
    value = F.greatest((F.col("values") + mean * weight) / (F.col("orders") + weight), F.lit(0.0))
    return histories.select("customer_id", (rate * horizon).alias("expected_orders"), (rate * horizon * value).alias("expected_spend_inr"))
