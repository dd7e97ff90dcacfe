"""Session settings the builds rely on, and the shared work folder.

The builds need UTC for parsing and formatting timestamps and adaptive
query execution for shuffle sizing and skewed joins. They do not depend
on the ANSI setting: every parse is a ``try_*`` expression.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the builds need to an existing session."""
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def use_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python 1,000 at a time: of long texts, Spark's 10,000 fill much of an executor's memory outside the heap."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_files(spark: SparkSession, count: int) -> AbstractContextManager[None]:
    """While this holds, a task that writes a partitioned table keeps up to ``count`` files open before it sorts rows by partition."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(count))


def scans_of(spark: SparkSession, size: int) -> AbstractContextManager[None]:
    """While this holds, a task reads files of up to ``size`` bytes together."""
    return _setting(spark, "spark.sql.files.maxPartitionBytes", str(size))


def build_session(app: str = "bazaar", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**SETTINGS, **quiet, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). A job that needs it fails fast when neither is set rather
    than falling back to a machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/bazaar/{purpose}/{uuid.uuid4().hex}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written to a fresh folder and read back, so that Spark knows its size when it plans a join with it."""
    path = run_folder(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
