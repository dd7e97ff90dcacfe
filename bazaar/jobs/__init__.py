"""Runnable jobs: each takes a session and the folder holding the raw feeds.

A job reads the feeds, runs its builds or report as Spark plans and
returns a DataFrame. Builds replace their tables in one lakehouse per feeds
folder, under the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import SparkSession

from bazaar.session import configure, run_folder, shared_folder
from bazaar.sources.storage import Lakehouse


def star_schema(spark: SparkSession, base: str):
    """The star schema over the raw feeds in ``base``, with the session configured for the builds."""
    from bazaar.plans.star import Star

    return Star(configure(spark), base)


def workspace(spark: SparkSession, purpose: str) -> Lakehouse:
    """A new, empty lakehouse for one run of a job."""
    configure(spark)
    tag = uuid.uuid4().hex[:10]
    return Lakehouse(spark, run_folder(spark, purpose), namespace=f"{purpose}_{tag}_")


def lakehouse(spark: SparkSession, base: str) -> Lakehouse:
    """The lakehouse of the feeds in ``base``: the same tables under the same names on every run."""
    configure(spark)
    tag = f"{zlib.crc32(base.rstrip('/').encode()):08x}"
    return Lakehouse(spark, f"{shared_folder(spark)}/bazaar/lakehouse/{tag}", namespace=f"bazaar_{tag}_")
