"""Phrases whose words occur together more often than apart, by SON partitioning.

The rows are dealt to a few large shards. Each shard is mined completely at
its share of the required count: a phrase that occurs ``least`` times in all
must reach that share in at least one shard. The phrases frequent in any
shard are then counted in all texts, exactly.

A shard is a group of Spark tasks, not one task, so few shards suffice at
any size, and few shards prune best. Between the two passes the frequent
phrases travel as a bitmap of fixed size. It may let a rare phrase through,
which the exact count then drops, but never loses a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.arrays import mix64, text_blocks, utf8_bytes, word_hashes
from bazaar.session import shared_folder

SHARDS = 3
SHARD_BITS = 8
FILTER_BITS = 27
BLOCK_BYTES = 2 << 20
SLICE_BYTES = 1 << 20
NO_LANGUAGE = "und"

WORD, SPACE, STOP = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = SPACE
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = STOP
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Phrases(NamedTuple):
    """Distinct phrases of one length: the words of each as columns of indices, and how often it occurs."""

    words: list[np.ndarray]
    counts: np.ndarray


def _slices(data: np.ndarray) -> Iterator[np.ndarray]:
    """The bytes in runs of about ``SLICE_BYTES``, cut only where a piece ends."""
    start = 0
    while start < len(data):
        end = start + SLICE_BYTES
        while end < len(data):
            stops = np.flatnonzero(KINDS[data[end : end + SLICE_BYTES]] == STOP)
            end += int(stops[0]) + 1 if len(stops) else SLICE_BYTES
            if len(stops):
                break
        yield data[start:end]
        start = end


def count_phrases(data: np.ndarray, longest: int) -> tuple[pa.Array, list[Phrases]]:
    """The distinct words in ``data``, lower-cased, and its phrases of 1 to ``longest`` words."""
    kinds, data = KINDS[data], LOWER[data]
    inside = np.concatenate([[False], kinds == WORD, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = data[kinds == WORD]
    spelled = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    coded = spelled.dictionary_encode()
    ids, size = coded.indices.to_numpy(zero_copy_only=False).astype(np.uint64), len(coded.dictionary)
    piece = np.cumsum(kinds == STOP, dtype=np.int64)[starts]

    found = [Phrases([np.arange(size)], np.bincount(ids.astype(np.int64), minlength=size))]
    heads, columns = ids, found[0].words
    for length in range(2, longest + 1):
        whole = piece[length - 1 :] == piece[: max(len(piece) - length + 1, 0)]
        # a phrase is a known shorter phrase and one more word; both indices fit 32 bits
        pairs = heads[: len(whole)] << np.uint64(32) | ids[length - 1 :]
        distinct, inverse, counts = np.unique(pairs[whole], return_inverse=True, return_counts=True)
        head, last = (distinct >> np.uint64(32)).astype(np.int64), (distinct & np.uint64(0xFFFFFFFF)).astype(np.int64)
        columns = [*(c[head] for c in columns), last]
        heads = np.zeros(len(whole), np.uint64)
        heads[whole] = inverse
        found.append(Phrases(columns, counts))
    return coded.dictionary, found


def _phrase_hashes(phrases: Phrases, hashes: np.ndarray, seed: int) -> np.ndarray:
    """One 64-bit hash a phrase, from those of its words in order."""
    out = np.full(len(phrases.counts), seed, np.uint64)
    for column in phrases.words:
        out = mix64(out + hashes[column])
    return out


def _language_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, np.ndarray]]:
    """Language, its hash and bytes of its texts, each text ended by a line break."""
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        languages = block.column("lang").dictionary_encode()
        for code, name in enumerate(languages.dictionary.to_pylist()):
            texts = block.column("text").filter(pc.equal(languages.indices, code))
            data, _ = utf8_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n"))
            seed = int(word_hashes(pa.array([name]))[0])
            for part in _slices(data):
                yield name, seed, part


def _mining(longest: int, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts per phrase and shard, under a key whose last bits are the shard and whose others are the phrase's hash."""

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = np.uint64(TaskContext.get().partitionId() % shards)
        for _, seed, data in _language_slices(batches):
            words, found = count_phrases(data, longest)
            hashes = word_hashes(words)
            for phrases in found:
                keys = _phrase_hashes(phrases, hashes, seed) >> np.uint64(SHARD_BITS) << np.uint64(SHARD_BITS) | shard
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(phrases.counts, pa.int64())], ["key", "times"])

    return mine


def _counting(longest: int, wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, seed, data in _language_slices(batches):
            words, found = count_phrases(data, longest)
            hashes = word_hashes(words)
            total = int(found[0].counts.sum())
            yield pa.RecordBatch.from_pydict({"lang": [name], "phrase": pa.array([None], pa.string()), "size": pa.array([0], pa.int32()), "times": [total]})
            for size, phrases in enumerate(found, 1):
                place = _phrase_hashes(phrases, hashes, seed) >> np.uint64(64 - FILTER_BITS)
                kept = np.flatnonzero(wanted[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                spelled = pc.binary_join_element_wise(*(words.take(pa.array(c[kept])) for c in phrases.words), pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(kept), pa.string()), spelled.cast(pa.string()), pa.array(np.full(len(kept), size, np.int32)), pa.array(phrases.counts[kept], pa.int64())],
                    ["lang", "phrase", "size", "times"],
                )

    return count


def _as_bitmap(keys: DataFrame) -> np.ndarray:
    """``2 ** FILTER_BITS`` bits on the driver, with that of each key's leading bits set."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    parts = keys.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(32767)).alias("bits"))
    out = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for part, bits in parts.toLocalIterator():
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def frequent_phrases(
    documents: DataFrame, longest: int = 3, least: int = 10, shards: int = SHARDS, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """``lang, phrase, size, times``: all phrases of 1 to ``longest`` words that occur ``least`` times in a language.

    A row with null ``phrase`` and size 0 holds the number of all words.
    """
    rows = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    if not 0 < shards <= 1 << SHARD_BITS:
        raise ValueError(f"shards must be from 1 to {1 << SHARD_BITS}")
    share = -(-least // shards)
    mined = rows.mapInArrow(_mining(longest, shards), "key long, times long").groupBy("key").agg(F.sum("times").alias("times")).where(F.col("times") >= share)
    counted = rows.mapInArrow(_counting(longest, _as_bitmap(mined)), "lang string, phrase string, size int, times long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times")).where((F.col("times") >= least) | (F.col("size") == 0))


def _words(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def _weakest_cut(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, size, a, l, r, score`` of phrases of two words or more, each cut where it scores lowest."""
    cuts = phrases.where("size > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _words(1, F.col("k")), "right": _words(F.col("k") + 1, F.col("size"))})
    for side, name in (("left", "l"), ("right", "r")):
        part = phrases.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("times").alias(name))
        cuts = cuts.join(part, ["lang", side])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("times", "l", "r")}
    top = (wide["times"] * wide["times"] * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)")
    scored = cuts.withColumns({"__top": top, "__bottom": (wide["l"] * wide["r"]).cast("decimal(38,0)")})
    lowest = F.min(F.struct(F.expr("__top div __bottom").alias("score"), "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "size", F.col("times").alias("a")).agg(lowest).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def _in_longer(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: how often the most frequent longer phrase around each phrase occurs."""
    sizes = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part")
    placed = phrases.where("size > 2").select("*", sizes).select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("first"))
    return placed.groupBy("lang", _words(F.col("first"), F.col("part")).alias("phrase")).agg(F.max("times").alias("longer"))


def collocations(
    documents: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50, shards: int = SHARDS,
    lang: str = "lang", text: str = "text",
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``a`` is how often a phrase occurs, ``l`` and ``r`` how often the two
    parts of its weakest cut do, ``n`` the words of the language, and
    ``score`` is a million times a * a / (l * r), rounded down. A phrase that
    makes up no more than ``100 / covered`` times the count of a longer one
    around it is left out.

    A to Z count as lower case. Null languages form the language "und"; null
    and empty texts have no words; repeated rows count each time. Languages
    without a frequent phrase, and empty tables, give no rows.
    """
    shared_folder(documents.sparkSession)
    phrases = frequent_phrases(documents, longest, least, shards, lang, text).checkpoint()
    words = phrases.where("size = 0").select("lang", F.col("times").alias("n"))
    around = _weakest_cut(phrases).join(_in_longer(phrases), ["lang", "phrase"], "left")
    alone = around.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
