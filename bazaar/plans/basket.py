"""Market-basket analysis and customer identity resolution.

Product pairs come from a self-join of the orders' distinct products.
Customers sharing a phone number are grouped with the bipartite components
operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.graph import bipartite_components, with_component_size
from bazaar.session import shared_folder

MISSING_PHONE = "Not Available"


def frequently_bought_together(fact: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs in at least ``min_orders`` orders, with support and confidence.

    Products in fewer orders can't be in such a pair and are dropped before
    lines meet. Pairs are counted where they arise, so the shuffle after the
    join carries one row per pair and task.
    """
    shared_folder(fact.sparkSession)
    lines = fact.where(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull())
    items = lines.select("transaction_id", "product_id").distinct().checkpoint()
    total = items.select(F.countDistinct("transaction_id")).first()[0]
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders).checkpoint()
    often = items.join(counts.select("product_id"), "product_id").select("transaction_id", "product_id")
    a, b = (often.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = (
        a.join(b, "transaction_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") >= min_orders)
    )
    of_a, of_b = (counts.select(F.col("product_id").alias(name), F.col("orders").alias(f"__{name}")) for name in ("product_a", "product_b"))
    return pairs.join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a",
        "product_b",
        "order_count",
        (F.col("order_count") / F.lit(total)).alias("support"),
        (F.col("order_count") / F.col("__product_a")).alias("confidence_a_b"),
        (F.col("order_count") / F.col("__product_b")).alias("confidence_b_a"),
    )


def customer_identity_components(silver_customers: DataFrame) -> DataFrame:
    """Customer ids linked, directly or through others, by sharing a phone number."""
    nodes = silver_customers.select("customer_id").distinct()
    links = silver_customers.where(
        F.col("phone").isNotNull() & (F.col("phone") != F.lit(MISSING_PHONE))
    ).select("customer_id", "phone")
    components = bipartite_components(nodes, links, "customer_id", "phone")
    return with_component_size(components).select("customer_id", "component_id", "component_size")
