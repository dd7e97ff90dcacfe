"""A filter of bounded size that finds most rows whose key isn't in a list.

It has one bit for each range of hash values, set where the list has a key.
Rows at an unset bit are surely not listed, so long texts among them need not
be moved to look them up. The filter takes 8 MB at most, whatever the length
of the list. A list of many millions of keys sets most bits: then more rows
are looked up in vain, but none is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 2048
BUCKET_BITS = 32_768  # fixed by Spark's bitmap functions


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS * BUCKET_BITS)) + 1


def with_possible(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """Add ``__possible``, which is false only where no row of ``listed`` has the row's ``key``."""
    own = _place(F.col(key))
    bits = listed.groupBy(F.bitmap_bucket_number(own).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(own)).alias("__bits")
    )
    position = F.bitmap_bit_position(own).cast("int")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = rows.join(F.broadcast(bits), F.bitmap_bucket_number(own) == F.col("__bucket"), "left")
    return held.withColumn("__possible", F.coalesce(F.getbit(byte, position % 8) == 1, F.lit(False))).drop("__bucket", "__bits")
