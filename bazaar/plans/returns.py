"""Returned units matched to the purchases they came from, first in, first out.

Purchased units of a customer and product are numbered in order. The n-th
returned unit that finds a purchase takes the n-th purchased unit, so both
sides lie on one line of unit numbers and only running sums are needed: no
line is compared with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["customer_id", "product_id", "__spread"]


def match_returns(fact: DataFrame) -> DataFrame:
    """Units of each return line per purchase line they came from, or per none.

    A return takes units from the oldest purchases before it that still have
    some. Units that find none stay unmatched for good, as do all of a return
    without a customer, product or time. Lines are summed per combination of
    their keys.
    """
    whole = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("transaction_ts").isNotNull()
    bought = F.col("quantity") > 0
    lines = fact.where((F.col("quantity") < 0) | (bought & whole & F.col("transaction_id").isNotNull())).select(
        "customer_id", "product_id", "transaction_ts", "transaction_id", "seq_no",
        # Returns that can match nothing are spread, or they would meet in one task.
        F.when(~whole, F.xxhash64("transaction_id", "seq_no", "transaction_ts")).otherwise(0).alias("__spread"),
        F.greatest(F.col("quantity").cast("bigint"), F.lit(0)).alias("bought"),
        F.greatest(-F.col("quantity").cast("bigint"), F.lit(0)).alias("returned"),
    )
    in_time = Window.partitionBy(*PAIR).orderBy(
        F.col("transaction_ts").asc_nulls_last(), F.col("returned") > 0, F.col("transaction_id").asc_nulls_last(), F.col("seq_no").asc_nulls_last(),
        "bought", "returned",
    )
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    summed = lines.withColumns({"all_bought": F.sum("bought").over(so_far), "all_returned": F.sum("returned").over(so_far)})
    # Units that found nothing: the most by which returns have ever run ahead of purchases.
    lacking = F.greatest(F.max(F.col("all_returned") - F.col("all_bought")).over(so_far), F.lit(0))
    counted = summed.withColumn("lacking", lacking)
    new_lack = F.col("lacking") - F.lag("lacking", 1, 0).over(in_time)
    matched = F.col("returned") - new_lack
    end = F.when(F.col("bought") > 0, F.col("all_bought")).otherwise(F.col("all_returned") - F.col("lacking"))
    placed = counted.withColumns({"unmatched": new_lack, "matched": matched}).withColumn(
        "start", end - F.when(F.col("bought") > 0, F.col("bought")).otherwise(F.col("matched"))
    )

    # Between two starts on the line of units, one purchase and one return hold.
    on_line = Window.partitionBy(*PAIR).orderBy("start", F.col("returned") > 0)
    held = on_line.rowsBetween(Window.unboundedPreceding, 0)
    own = F.struct("transaction_id", "seq_no", (F.col("start") + F.col("matched")).alias("end"))
    pieces = placed.withColumns({
        "purchase": F.last(F.when(F.col("bought") > 0, own), ignorenulls=True).over(held),
        "return": F.last(F.when(F.col("matched") > 0, own), ignorenulls=True).over(held),
        "next": F.lead("start").over(on_line),
    })
    found = F.struct(
        F.col("return.transaction_id").alias("return_transaction_id"), F.col("return.seq_no").alias("return_seq_no"),
        F.col("purchase.transaction_id").alias("purchase_transaction_id"), F.col("purchase.seq_no").alias("purchase_seq_no"),
        F.when(F.col("return").isNotNull(), F.least("next", "return.end") - F.col("start")).alias("units"),
    )
    nothing = F.struct(
        F.col("transaction_id").alias("return_transaction_id"), F.col("seq_no").alias("return_seq_no"),
        F.lit(None).cast("string").alias("purchase_transaction_id"), F.lit(None).cast("int").alias("purchase_seq_no"),
        F.col("unmatched").alias("units"),
    )
    rows = pieces.select("customer_id", "product_id", F.inline(F.array(found, nothing))).where("units > 0")
    keys = ["return_transaction_id", "return_seq_no", "customer_id", "product_id", "purchase_transaction_id", "purchase_seq_no"]
    return rows.groupBy(*keys).agg(F.sum("units").cast("bigint").alias("units"))
