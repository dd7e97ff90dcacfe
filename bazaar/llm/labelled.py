"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 40_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id written as text; a null id is in fold 0."""
    return (F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds).cast("int")


def labelled_sample(labels: DataFrame, doc_id: str, label: str, per_label: int) -> DataFrame:
    """``doc_id, label``: about ``per_label`` ids of each non-null label, drawn by a hash of the id.

    An id that is listed with different labels is left out.
    """
    rows = (
        labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(doc_id).alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("__high"))
        .where(F.col("label") == F.col("__high"))
        .drop("__high")
    )
    counts = rows.groupBy("label").count().collect()  # one row per class
    share = F.lit(0.0)
    for value, count in counts:
        share = F.when(F.col("label") == F.lit(value), per_label / count).otherwise(share)
    return rows.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(2.0**53) < share)


def sample_texts(documents: DataFrame, sample: DataFrame, doc_id: str, text: str, longest: int = LONGEST) -> pa.Table:
    """``doc_id, text, label`` of the sampled ids, in id order, on the driver.

    ``sample`` is bounded by its size per label. A longer text is learned from
    by a piece of ``longest`` characters somewhere in it, which bounds the bytes.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.col(text).isNotNull())
    room = F.greatest(F.length("text") - longest, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(F.xxhash64("doc_id"), room) + 1).cast("int"), F.lit(longest))
    found = rows.join(F.broadcast(sample), "doc_id").withColumn("text", piece)
    return found.select("doc_id", "text", "label").toArrow().combine_chunks().sort_by([("doc_id", "ascending"), ("text", "ascending")])
