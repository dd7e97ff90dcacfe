"""Visits: runs of a user's events without a long break, in batch and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "30 minutes"


def event_sessions(events: DataFrame, longest_break: str = BREAK) -> DataFrame:
    """``user_id, session_start, session_end, event_count, purchases``: one row per visit.

    Each event of a visit follows the one before within ``longest_break``. An
    event that was sent twice counts once. Events without a user or time are
    left out.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    bought = F.when(F.col("event_type") == "purchase", F.col("event_id"))
    visits = known.groupBy(F.session_window("ts", longest_break), "user_id").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.size(F.collect_set("event_id")).cast("bigint").alias("event_count"), F.size(F.collect_set(bought)).cast("bigint").alias("purchases"),
    )
    return visits.drop("session_window")


def event_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Events from the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema("event_id bigint, ts timestamp, user_id bigint, event_type string")
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(folder)


def start_sessions(events: DataFrame, table_path: str, checkpoint: str, lateness: str | None = None, available_now: bool = True):
    """Keep the visits of an event stream in the table at ``table_path``.

    Without ``lateness`` events may come in any order: all visits stay in the
    stream's state, and every micro-batch replaces the table. With it, a visit
    is appended once no event within ``lateness`` can extend it, and leaves the
    state; events that come later than that are lost.
    """
    if lateness:
        closed = event_sessions(events.withWatermark("ts", lateness))
        writer = closed.writeStream.outputMode("append").format("parquet").option("path", table_path)
    else:
        writer = event_sessions(events).writeStream.outputMode("complete").foreachBatch(
            lambda visits, _: visits.write.mode("overwrite").parquet(table_path))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
