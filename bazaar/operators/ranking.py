"""Exact global row positions without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a
single partition. ``global_position`` instead range-partitions the rows
by the sort key, numbers them inside each partition, and adds the row
count of all earlier partitions, which is a table with one row per
partition. The numbered rows are checkpointed so both passes see the
same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import shared_folder


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 0-based position under ``order``, which must be a total order."""
    shared_folder(df.sparkSession)
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    )
    within = F.col("__mono") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    return (
        numbered.join(F.broadcast(offsets), "__part")
        .withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + within)
        .drop("__part", "__mono", "__offset")
    )


def ntile_by_position(position: Column, total: Column, buckets: int) -> Column:
    """Group ``floor(buckets * position / total) + 1`` of a 0-based position."""
    return (F.floor(F.lit(buckets) * position / total) + 1).cast("int")
