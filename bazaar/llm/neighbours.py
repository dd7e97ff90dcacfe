"""Nearest neighbours by inner product with multiprobe p-stable hashing.

A vector's bucket in a table is made of Gaussian projections, cut into cells
of equal width. One more coordinate gives all vectors the same length, so
that the largest inner product is the smallest distance.

A query visits buckets in the order of their estimated success: the
probability that a near vector falls into them, given where the query lies
in its own cells. It stops when they hold a set share of all vectors. What
the tables find is merged, and ranked by inner products of the original
vectors in double precision.

Queries and candidates meet in blocks of bounded size, so a bucket may hold
any part of the vectors.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from math import erf, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.arrays import row_blocks
from bazaar.session import shared_folder

TABLES = 3
PROJECTIONS = 3
CELLS = 3
WIDTH = 1.2
NEARNESS = 0.4
SHARE = 0.5
BLOCK = 4000
ROWS = 256


class Hashing(NamedTuple):
    """Random projections and offsets of each table, and the largest norm of the vectors."""

    directions: np.ndarray
    offsets: np.ndarray
    norm: float


def _matrix(lists: pa.Array) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(lists), -1)


def draw_hashing(dimensions: int, norm: float, seed: int = 0) -> Hashing:
    draws = np.random.default_rng(seed)
    return Hashing(
        draws.normal(size=(TABLES, dimensions + 1, PROJECTIONS)), draws.uniform(0, WIDTH, (TABLES, PROJECTIONS)), norm
    )


def buckets(hashing: Hashing, vectors: np.ndarray) -> np.ndarray:
    """The bucket of each vector in each table; the outer cells have no outer bound."""
    scaled = vectors / hashing.norm
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
    projected = np.concatenate([scaled, rest], axis=1) @ hashing.directions
    cells = np.clip(np.floor((projected + hashing.offsets[:, None]) / WIDTH) + CELLS // 2, 0, CELLS - 1).astype(np.int64)
    return (cells @ (CELLS ** np.arange(PROJECTIONS))).T


def visited(hashing: Hashing, queries: np.ndarray, held: np.ndarray, share: float = SHARE) -> np.ndarray:
    """Per query, table and bucket, whether the query visits it.

    ``held`` has the number of vectors per table and bucket. The projection of
    a near vector is taken as normal around ``NEARNESS`` times the query's.
    """
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    projected = np.concatenate([unit, np.zeros((len(unit), 1))], axis=1) @ hashing.directions
    edges = (np.arange(1, CELLS) - CELLS // 2) * WIDTH - hashing.offsets[..., None]
    distance = (edges[:, None] - NEARNESS * projected[..., None]) / sqrt(1 - NEARNESS**2)
    below = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))))(distance)
    ends = [np.zeros((*below.shape[:3], 1)), np.ones((*below.shape[:3], 1))]
    chance = np.diff(np.concatenate([ends[0], below, ends[1]], axis=3), axis=3)
    cells = np.array([c[::-1] for c in itertools.product(range(CELLS), repeat=PROJECTIONS)])
    success = np.prod([chance[:, :, k][:, :, cells[:, k]] for k in range(PROJECTIONS)], axis=0)
    order = np.argsort(-success, axis=2, kind="stable")
    before = np.cumsum(np.take_along_axis(np.broadcast_to(held[:, None], success.shape), order, axis=2), axis=2)
    before = np.concatenate([np.zeros((*before.shape[:2], 1)), before[..., :-1]], axis=2)
    chosen = np.zeros(success.shape, bool)
    np.put_along_axis(chosen, order, before < share * held.sum(axis=1)[:, None, None], axis=2)
    return chosen.transpose(1, 0, 2)


def _bucket_counts(hashing: Hashing) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(TABLES * CELLS**PROJECTIONS, np.int64)
        for batch in batches:
            if batch.num_rows:
                place = buckets(hashing, _matrix(batch.column("vector"))) + np.arange(TABLES) * CELLS**PROJECTIONS
                held += np.bincount(place.ravel(), minlength=len(held))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["bucket", "vectors"])

    return count


def _dealt(hashing: Hashing, held: np.ndarray, share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row per vector and table for its own bucket, and per query for each bucket that it visits."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                vectors = _matrix(batch.column("vector"))
                place = buckets(hashing, vectors) + np.arange(TABLES) * CELLS**PROJECTIONS
                asks = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False))
                rows, found = np.repeat(np.arange(len(vectors)), TABLES), place.ravel()
                if len(asks):
                    query, bucket = np.nonzero(visited(hashing, vectors[asks], held, share).reshape(len(asks), -1))
                    rows, found = np.concatenate([rows, asks[query]]), np.concatenate([found, bucket])
                taken = batch.select(["id", "vector"]).take(pa.array(rows))
                asking = np.arange(len(rows)) >= len(vectors) * TABLES
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(asking), pa.array(found)], ["id", "vector", "asks", "bucket"])

    return deal


def best_of_block(asks: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Query id, vector id and inner product of the ``count`` best other vectors per query, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    rough = queries @ vectors.T
    first, last = np.searchsorted(ids, asks), np.searchsorted(ids, asks, side="right")
    for step in range(int((last - first).max(initial=0))):
        own = np.flatnonzero(first + step < last)
        rough[own, first[own] + step] = -np.inf
    limit = np.partition(rough, -count, axis=1)[:, -count] if len(ids) > count else np.full(len(asks), -1e300)
    slack = 1e-9 * (1 + np.abs(limit))
    query, found = np.nonzero((rough >= (limit - slack)[:, None]) & (rough > -np.inf))
    exact = (queries[query] * vectors[found]).sum(axis=1)  # the same for equal vectors, wherever they stand
    ranked = np.lexsort((ids[found], -exact, query))
    query, found, exact = query[ranked], found[ranked], exact[ranked]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    kept = rank < count
    return asks[query[kept]], ids[found[kept]], exact[kept]


def _ranked(count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, ("bucket", "row", "column")):
            asking = block["asks"].to_numpy()
            if asking.any() and not asking.all():
                ids, vectors = block["id"].to_numpy(), _matrix(block["vector"].combine_chunks())
                asks, queries = ids[asking], vectors[asking]
                for at in range(0, len(asks), ROWS):
                    found = best_of_block(asks[at : at + ROWS], queries[at : at + ROWS], ids[~asking], vectors[~asking], count)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "id", "score"])

    return rank


def _is_number(component: Column) -> Column:
    return component.isNotNull() & ~F.isnan(component) & (F.abs(component) != float("inf"))


def searchable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``id, vector`` of the rows that can be compared.

    Left out are rows without an id, vectors that are null, zero or hold a
    null or non-finite component, and those not of the most common length.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", _is_number) & F.exists("vector", lambda x: x != 0)
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (lengths["length"] if lengths else 0))


def nearest(
    vectors: DataFrame, asks: Column, count: int = 20, share: float = SHARE, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest other vectors that each query finds.

    ``asks`` marks the queries, as a condition on ``id``. With fewer other
    vectors than ``count`` in the buckets it visits, a query finds fewer;
    a larger ``share`` of all vectors visited per table finds more. Rows that
    repeat an id never find each other.
    """
    spark = vectors.sparkSession
    shared_folder(spark)
    rows = searchable(vectors, vec_id, embedding).withColumn("asks", asks)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    norm, dimensions, total, queries = rows.agg(
        F.max(F.sqrt(square)), F.max(F.size("vector")), F.count(F.lit(1)), F.count_if("asks")
    ).first()
    found_type = f"query_id long, {vec_id} long, score double"
    if not queries:
        return spark.createDataFrame([], found_type).select("query_id", F.lit(1).alias("rank"), vec_id, "score")
    hashing = draw_hashing(dimensions, norm)
    per_bucket = rows.select("vector").mapInArrow(_bucket_counts(hashing), "bucket long, vectors long")
    held = np.zeros(TABLES * CELLS**PROJECTIONS)
    for bucket, many in per_bucket.groupBy("bucket").sum("vectors").collect():  # one row per bucket of the tables
        held[bucket] = many

    share = max(share, min(1.0, 40 * count / total))  # enough to choose from in a small table
    schema = T.StructType([rows.schema["id"], rows.schema["vector"], T.StructField("asks", T.BooleanType()), T.StructField("bucket", T.LongType())])
    dealt = rows.mapInArrow(_dealt(hashing, held.reshape(TABLES, -1), share), schema)
    usual = CELLS**PROJECTIONS * BLOCK
    blocks = {"row": -(-queries * CELLS**PROJECTIONS // (2 * usual)), "column": -(-total // usual)}
    own = {n: F.pmod(F.xxhash64("id"), F.lit(k)).cast("int") for n, k in blocks.items()}
    every = {n: F.sequence(F.lit(0), F.lit(k - 1)) for n, k in blocks.items()}
    placed = (
        dealt.withColumn("row", F.explode(F.when(F.col("asks"), F.array(own["row"])).otherwise(every["row"])))
        .withColumn("column", F.explode(F.when(F.col("asks"), every["column"]).otherwise(F.array(own["column"]))))
        .repartition("bucket", "row", "column").sortWithinPartitions("bucket", "row", "column")
    )
    found = placed.mapInArrow(_ranked(count), "query_id long, id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", F.col("id").alias(vec_id), "score"
    )
