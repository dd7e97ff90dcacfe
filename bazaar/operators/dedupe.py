"""Deterministic deduplication.

``dropDuplicates`` keeps an arbitrary survivor. These operators keep the
first row of each key under a total order, so results do not depend on
file order or partitioning. The plan is one shuffle on the key; Spark
inserts a partial ``WindowGroupLimit`` before it, so each map task sends
at most one row per key and a hot key (NULL keys group together) costs a
single row per task in the exchange rather than all of its rows.

Where most keys occur once, ``split_repeated`` finds the rows that can have
a repeat from their keys alone, and only those are sorted and shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.key_filter import with_possible


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULL equal to NULL): the first under ``order``."""
    rank = "__keep_rank"
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def keep_latest(
    df: DataFrame, keys: Sequence[str], version: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """The latest ``version`` of each key; ties go to the smallest ``tie_breakers``, NULLs last."""
    order = [F.col(version).desc_nulls_last()] + ascending_nulls_last(tie_breakers)
    return keep_first(df, keys, order)


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose text ``keys`` surely occur once, and all others, which include every repeated key.

    Only hashes of the keys are shuffled to tell them apart. ``df`` is read
    several times, so it should be stored or a scan.
    """
    hashed = df.withColumn("__key", F.xxhash64(*keys))
    repeated = hashed.groupBy("__key").agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1")
    marked = with_possible(hashed, "__key", repeated)
    return marked.where("not __possible").select(*df.columns), marked.where("__possible").select(*df.columns)


def keep_latest_of_few(
    df: DataFrame, keys: Sequence[str], version: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """The rows of ``keep_latest``, for a stored table in which most of the text ``keys`` occur once."""
    once, others = split_repeated(df, keys)
    return once.unionByName(keep_latest(others, keys, version, tie_breakers))
