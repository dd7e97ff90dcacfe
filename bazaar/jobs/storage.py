"""Storage layout jobs over the raw feeds in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.jobs import workspace
from bazaar.jobs.builds import FACT_ROWS_SQL
from bazaar.plans import loads
from bazaar.plans.star import Star


def fact_partitioned_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Store the fact partitioned by transaction month and report each partition."""
    lake = workspace(spark, "fact_by_month")
    stored = loads.write_fact_by_month(lake, Star(spark, base).fact)
    return loads.partition_report(stored)


FACT_PARTITIONED_BY_MONTH_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS row_count,
  CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
FROM fact GROUP BY 1"""
