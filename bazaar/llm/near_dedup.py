"""Near-duplicates by min-max hashing, confirmed on full shingle sets.

A document is the set of its runs of five words. Each hash function gives two
values per set, the smallest and the largest, so a signature takes half the
evaluations. Signatures are cut into bands, and documents that agree on a
band are candidates.

Documents with equal sets form one class, which stands for all of them. Then

1. each class is compared with one other of its bands at a time: first with the
   one that leads most of them, then with the most central one of a larger
   group, which joins most groups at one comparison per class;
2. where a band still holds classes of different groups, those outside its
   largest group are compared with all of the others, in blocks.

Every pair of candidates thus ends up in one group or is compared, without
listing the pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.arrays import mix64, row_blocks, split_words, text_blocks, word_hashes
from bazaar.operators.key_filter import with_possible
from bazaar.operators.dedupe import keep_first
from bazaar.operators.graph import connected_components
from bazaar.session import shared_folder, stored

WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 64
BAND_ROWS = 7
BLOCK = 1000
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Per text the sorted 64-bit hashes of its distinct runs of ``WORDS`` words, A-Z in lower case.

    A shorter text has one run, all its words; a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words.vocabulary)[words.ids]
    runs = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(runs)]
    runs = mix64(runs)
    sets = []
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
        if end - start >= WORDS:
            sets.append(np.unique(runs[start : end - WORDS + 1]))
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for k in range(start, end):
                whole = mix64(whole * np.uint64(31) + hashes[k : k + 1])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``BANDS`` keys per set; no set may be empty. Half the bands hold minima, half maxima."""
    draws = np.random.default_rng(11)
    values = np.concatenate(sets)
    values = (values >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((BANDS, len(sets)), np.uint64)
    spread = np.uint64(0x9E3779B97F4A7C15)
    for band in range(BANDS // 2):
        for _ in range(BAND_ROWS):
            factor, shift = draws.integers(0, 2**31, 2, np.uint32)
            hashed = (values ^ shift) * (factor * np.uint32(2) + np.uint32(1))
            keys[band] = mix64(keys[band] * spread + np.minimum.reduceat(hashed, starts))
            keys[BANDS - 1 - band] = mix64(keys[BANDS - 1 - band] * spread + np.maximum.reduceat(hashed, starts))
    return (keys + np.arange(BANDS, dtype=np.uint64)[:, None]).T.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        sets = shingle_sets(block.column("text"))
        filled = [s for s in sets if len(s)]
        keys = iter(band_keys(filled)) if filled else iter(())
        columns = [
            block.column("doc_id"), block.column("key"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n_shingles", "same", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        sets = [s.view(np.int64) for s in shingle_sets(block.column("text"))]
        yield pa.RecordBatch.from_arrays([block.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _document_key(doc_id: str, text: str) -> Column:
    """128 bits that tell rows apart by id and text."""
    name = F.col(doc_id).cast("string")
    return F.unhex(F.md5(F.concat_ws("\n", F.length(name).cast("string"), name, F.col(text)).cast("binary")))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs of nodes ``a, b`` whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= SIMILARITY_PERCENT * union).select("a", "b")


def _nearest(candidates: DataFrame) -> DataFrame:
    """Pairs ``a, b``: of each node's candidates ``first`` the one that it meets in most bands."""
    times = candidates.groupBy("node", "first").agg(F.count(F.lit(1)).alias("times"))
    return times.groupBy(F.col("node").alias("a")).agg(F.max(F.struct("times", "first"))["first"].alias("b"))


def _mixed_bands(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the bands that hold several groups, with their own group and the band's largest."""
    grouped = members.select("band", "node", "n_shingles").join(groups, "node", "left").select(
        "band", "node", "n_shingles", F.coalesce("component_id", "node").alias("component")
    )
    counts = grouped.groupBy("band", "component").agg(F.count(F.lit(1)).alias("times"))
    largest = F.max(F.struct("times", "component"))["component"].alias("main")
    mixed = counts.groupBy("band").agg(largest, F.count(F.lit(1)).alias("many")).where("many > 1").drop("many")
    return grouped.join(mixed, "band").checkpoint()


def _links_within(table: pa.Table) -> set[tuple[int, int]]:
    """Links from the outside rows of one block to the others, one for each of the others' groups."""
    outside = table["outside"].to_numpy()
    nodes, groups = table["node"].to_numpy(), table["component"].to_numpy()
    lists = table["shingles"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    values, sizes = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
    ends = np.cumsum(sizes)
    inside = np.flatnonzero(~outside)
    held = values[np.repeat(~outside, sizes)]
    starts = np.cumsum([0, *sizes[inside][:-1]])
    found = set()
    for k in np.flatnonzero(outside):
        own = np.sort(values[ends[k] - sizes[k] : ends[k]])
        at = np.minimum(np.searchsorted(own, held), len(own) - 1)
        common = np.add.reduceat((own[at] == held).astype(np.int64), starts)
        near = 100 * common >= SIMILARITY_PERCENT * (sizes[k] + sizes[inside] - common)
        near &= groups[inside] != groups[k]
        _, first = np.unique(groups[inside][near], return_index=True)
        found.update((int(nodes[k]), int(n)) for n in nodes[inside][near][first])
    return found


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare within each block of rows that come sorted by block."""
    for block in row_blocks(batches, ("band", "row", "column")):
        outside = block["outside"].to_numpy()
        if outside.any() and not outside.all():
            links = sorted(_links_within(block))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _remaining_links(mixed: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare the members of each mixed band that are outside its largest group with all members of other groups.

    Both sides are dealt into blocks of about ``BLOCK`` rows and at most about
    ``BLOCK_SHINGLES`` shingles, and every block of one meets every block of
    the other. Only links leave a task.
    """
    outside = F.col("component") != F.col("main")

    def blocks(chosen: Column) -> Column:
        rows, shingles = F.count_if(chosen) / BLOCK, F.sum(F.when(chosen, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES
        return F.ceil(F.greatest(rows, shingles)).cast("int")

    sizes = mixed.groupBy("band").agg(blocks(F.lit(True)).alias("columns"), blocks(outside).alias("rows"))
    known = mixed.join(sizes, "band").join(sets, "node")
    own_row, own_column = F.pmod(F.xxhash64("node"), "rows").cast("int"), F.pmod(F.xxhash64("node"), "columns").cast("int")
    every = [F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("rows", "columns")]
    kept = ("band", "node", "component", "shingles")
    sides = known.where(outside).select(*kept, F.lit(True).alias("outside"), own_row.alias("row"), every[1].alias("column")).union(
        known.select(*kept, F.lit(False), every[0], own_column)
    )
    dealt = sides.repartition("band", "row", "column").sortWithinPartitions("band", "row", "column")
    return dealt.mapInArrow(_compare_blocks, "a long, b long").distinct()


def _class_groups(documents: DataFrame, classes: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``node, component_id`` for every class that is linked to another one."""
    held = classes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = held.groupBy("band").agg(F.count(F.lit(1)).alias("many"), F.min("node").alias("first")).where("many > 1")
    members = held.join(shared, "band").checkpoint()

    wanted = stored(classes.join(members.select("node").distinct(), "node", "left_semi").select("key", "node"), "candidate_texts")
    keyed = documents.select(_document_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    keyed = with_possible(keyed, "key", wanted).where("__possible").join(wanted, "key")
    schema = T.StructType([T.StructField("node", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))])
    sets = keep_first(keyed.select("node", "text").mapInArrow(_full_sets, schema), ["node"], [F.lit(0)]).checkpoint()

    links = _similar(_nearest(members.where("node <> first").select("node", "first")), sets).checkpoint()
    central = members.groupBy("node").agg(F.sum("many").alias("weight")).checkpoint()
    mixed = _mixed_bands(members, links.toDF("node", "component_id"))  # a first guess at the groups
    inside = mixed.where("component = main").join(central, "node")
    chosen = inside.groupBy("band").agg(F.max(F.struct("weight", "node"))["node"].alias("first"))
    outside = mixed.where("component <> main").join(chosen, "band").select("node", "first").where("node <> first")
    links = links.union(_similar(_nearest(outside), sets).checkpoint())

    mixed = _mixed_bands(members, connected_components(links, "a", "b"))
    return connected_components(links.union(_remaining_links(mixed, sets)), "a", "b")


def near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, key, first``: one row per document.

    Documents are linked when the intersection of their sets has at least
    75 % of the size of the union. ``component_id`` is the smallest id in the
    group, and that document is kept. A text that is null or has no word is
    linked with nothing. Rows that repeat an id count as one document, and a
    null id never gives its name to a group that has another. ``first`` is the
    ``key`` of one document of the group, also where several share the smallest
    id or none has an id.
    """
    shared_folder(documents.sparkSession)
    rows = documents.select(F.col(doc_id).alias("doc_id"), _document_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([
        T.StructField("doc_id", rows.schema["doc_id"].dataType),
        T.StructField("key", T.BinaryType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("same", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ])
    sketches = rows.mapInArrow(_sketches, schema).checkpoint()
    filled = sketches.where("same is not null")
    classes = keep_first(filled, ["same"], [F.col("key")]).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    groups = _class_groups(documents, classes, doc_id, text)

    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    least = filled.groupBy("same").agg(F.min(place).alias("least"), F.count(F.lit(1)).alias("copies"))
    named = (
        classes.select("same", "node").join(least, "same").join(groups, "node", "left")
        .where("copies > 1 or component_id is not null")
        .select("same", "least", F.coalesce("component_id", "node").alias("component"))
        .checkpoint()
    )
    names = named.groupBy("component").agg(F.min("least").alias("name"))
    of_class = named.join(names, "component").select(
        "same", F.col("name.doc_id").alias("name"), F.col("name.key").alias("first"), F.lit(True).alias("grouped")
    ).checkpoint()
    component = F.when(F.col("grouped"), F.col("name")).otherwise(F.col("doc_id"))
    return sketches.drop("bands").join(of_class, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "key",
        F.coalesce("first", "key").alias("first"),
    )


def drop_near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one document of each group, the ``first`` of ``near_copies``; all columns stay."""
    dropped = stored(near_copies(documents, doc_id, text).where("key <> first").select(F.col("key").alias("__key")).distinct(), "near_copies")
    keyed = with_possible(documents.withColumn("__key", _document_key(doc_id, text)), "__key", dropped)
    doubtful = keyed.where("__possible").join(dropped, "__key", "left_anti")
    return keyed.where("not __possible").select(*documents.columns).unionAll(doubtful.select(*documents.columns))
