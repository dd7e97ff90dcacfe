"""Dated versions of dimension rows, from full exports taken over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.dedupe import ascending_nulls_last, keep_first


def dated_versions(exports: DataFrame, key: str, day: str, attributes: Sequence[str]) -> DataFrame:
    """One row per key and run of exports with the same attributes, with the days it was valid.

    ``valid_from`` is the first export that shows a version, ``valid_to``
    the first that shows the next one, and NULL for the current version. A
    key that is missing from an export keeps its version. Several rows of a
    key in one export resolve to the first in the attributes' order.
    """
    one_each = keep_first(exports.where(F.col(key).isNotNull()), [key, day], ascending_nulls_last(attributes))
    by_day = Window.partitionBy(key).orderBy(day)
    row = F.struct(*attributes)
    changed = F.lag(F.lit(1)).over(by_day).isNull() | ~row.eqNullSafe(F.lag(row).over(by_day))
    starts = one_each.withColumn("__changed", changed).where("__changed")
    return starts.select(
        key, *attributes, F.col(day).alias("valid_from"), F.lead(day).over(by_day).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def fact_customer_as_of_order(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact line with the customer's country, state and region on its transaction date.

    The versions of a customer never overlap, so a line meets one at most.
    """
    versions = history.select(
        F.col("customer_id").alias("__id"), F.col("valid_from").alias("customer_valid_from"), "valid_to", "country", "state", "region"
    )
    valid = (F.col("customer_valid_from") <= F.col("transaction_date")) & (
        F.col("valid_to").isNull() | (F.col("transaction_date") < F.col("valid_to"))
    )
    return fact.join(versions, (F.col("customer_id") == F.col("__id")) & valid, "left").select(
        "transaction_id", "seq_no", "customer_id", "transaction_date", "net_amount_inr",
        "customer_valid_from", "country", "state", "region",
    )
