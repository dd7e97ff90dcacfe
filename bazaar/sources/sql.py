"""SQL over named DataFrames, and tables built from a query.

Views are session-scoped names for plans, so SQL and DataFrame code
produce the same Catalyst plan and mix freely.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from bazaar.sources.storage import Lakehouse


def sql_over_views(spark: SparkSession, frames: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register each frame as a temporary view under its name and run ``query``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def table_from_query(lake: Lakehouse, query: str, layer: str, table: str) -> DataFrame:
    """Replace a stored table with the result of a SELECT (CTEs allowed)."""
    return lake.replace(lake.spark.sql(query), layer, table)
