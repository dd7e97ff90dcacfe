"""Exact duplicates by content-defined chunk recipes.

A text is cut where a rolling hash of its last 16 bytes hits a pattern, so
equal passages are cut alike wherever they stand. Each chunk is known by a
short identifier, and a text by the ordered list of its chunks'
identifiers, its recipe. Only recipes are shuffled and compared; the text
itself is read once and never moved.

Short identifiers are verified over the whole corpus: if two different
chunks (by SHA-256) share one, recipes list the full digests instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.arrays import text_blocks, utf8_bytes
from bazaar.operators.dedupe import keep_first
from bazaar.operators.key_filter import with_possible
from bazaar.session import run_folder, shared_folder

SHORTEST = 256
MEAN_BITS = 11
IDENTIFIER_BYTES = 12


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions after which a chunk may end: about one in ``2 ** MEAN_BITS``, set by the 16 bytes before."""
    rolled = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)[data]
    for width in (1, 2, 4, 8):
        earlier = rolled[:-width] << np.uint32(width)
        rolled[width:] += earlier
    return np.flatnonzero(rolled >> np.uint32(32 - MEAN_BITS) == 0) + 1


def chunk_ends(points: np.ndarray, start: int, end: int) -> list[int]:
    """Ends of the chunks of the text in ``start:end``; each but the last has ``SHORTEST`` bytes or more."""
    ends = []
    at = start
    while True:
        k = np.searchsorted(points, at + SHORTEST)
        if k == len(points) or points[k] >= end:
            return [*ends, end]
        at = int(points[k])
        ends.append(at)


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        data, starts = utf8_bytes(block.column("text"))
        points, view = cut_points(data), memoryview(data)
        whole, chunks = [], []
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            digest, at, own = hashlib.sha256(view[start:end]).digest(), start, []
            whole.append(digest.hex())
            ends = chunk_ends(points, start, end)
            for stop in ends if len(ends) > 1 else ():
                own.append(hashlib.sha256(view[at:stop]).digest())
                at = stop
            chunks.append(own or [digest])
        columns = [block.column("doc_id"), block.column("row"), pa.array(whole, pa.string()), pa.array(chunks, pa.list_(pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "text_sha256", "chunks"])


def chunk_recipes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, row, text_sha256, chunks``: per document a row number and the SHA-256 of its chunks in order."""
    narrow = documents.select(
        F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text")
    )
    schema = T.StructType([
        T.StructField("doc_id", narrow.schema["doc_id"].dataType),
        T.StructField("row", T.LongType()),
        T.StructField("text_sha256", T.StringType()),
        T.StructField("chunks", T.ArrayType(T.BinaryType())),
    ])
    return narrow.mapInArrow(_recipes, schema)


def verified_recipes(recipes: DataFrame, identifier_bytes: int = IDENTIFIER_BYTES) -> DataFrame:
    """Add ``recipe``, the chunks' identifiers: short if no two different chunks of the corpus share one."""
    short = recipes.select(F.explode("chunks").alias("chunk")).groupBy(
        F.substring("chunk", 1, identifier_bytes).alias("identifier")
    )
    shared = short.agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low <> high")
    if shared.isEmpty():
        return recipes.withColumn("recipe", F.transform("chunks", lambda c: F.substring(c, 1, identifier_bytes)))
    return recipes.withColumn("recipe", F.col("chunks"))


def exact_copies(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", identifier_bytes: int = IDENTIFIER_BYTES
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: one row per document.

    Of equal texts the row with the largest ``doc_id`` is kept; of rows that
    repeat an id and its text, exactly one. A null text equals an empty one,
    a null id is smaller than any other. No documents give no rows.
    """
    shared_folder(documents.sparkSession)
    recipes = chunk_recipes(documents, doc_id, text).checkpoint()
    coded = verified_recipes(recipes, identifier_bytes).drop("chunks")
    groups = (
        coded.groupBy("recipe")
        .agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .checkpoint()  # a table of its own, so that a large group can be split among tasks in the join
    )
    joined = coded.join(groups, "recipe", "left")
    single = F.col("copies").isNull()
    return joined.select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("last.row"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row per distinct text, as ``exact_copies`` keeps them; all columns stay.

    Only what goes is looked up. Texts that surely aren't on that list stay
    where they are, however long it is.
    """
    copies = exact_copies(documents, doc_id, text).where("group_size > 1")
    path = run_folder(documents.sparkSession, "exact_copies")
    (
        copies.groupBy(F.col("doc_id").alias("__own"), F.unhex("text_sha256").alias("__text"))
        .agg(F.max("kept").alias("__kept"), F.count(F.lit(1)).alias("__rows"))
        .where("not __kept or __rows > 1")
        .write.parquet(path)
    )
    listed = documents.sparkSession.read.parquet(path)  # a stored table, whose size Spark knows before it plans the join
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
    marked = documents.withColumns({"__id": F.col(doc_id), "__digest": digest}).withColumn("__key", F.xxhash64("__id", "__digest"))
    marked = with_possible(marked, "__key", listed.select(F.xxhash64("__own", "__text").alias("__key")))
    same = F.col("__id").eqNullSafe(F.col("__own")) & (F.col("__digest") == F.col("__text"))
    found = marked.where("__possible").join(listed, same, "left")
    alone = marked.where("not __possible").select(*documents.columns).unionAll(found.where("__kept is null").select(*documents.columns))
    if listed.where("__kept").isEmpty():
        return alone
    # Rows that repeat the id and text of a kept one: one of each stays.
    return alone.unionAll(keep_first(found.where("__kept"), ["__id", "__digest"], [F.lit(0)]).select(*documents.columns))
