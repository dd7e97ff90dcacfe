"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Both tokenizers cut a text into runs of bytes. Where a token of each ends at
the same byte, the two are linked. How often a pair of tokens is linked in
the whole corpus tells which tokens correspond.

The pairs are counted as in an external sort. Each block of documents leaves
its distinct pairs as sorted zstd runs, dealt by the bits of the second
side's token. Each part of the tokens is a k-way heap merge of its runs, which
arrive one by one; a full set of runs is merged into one, so that memory
follows the distinct pairs and not the corpus. Pairs come out by the second
side's token, so its highest count is known when its last pair has passed.
The counts then go back to the blocks in the order of their runs.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.arrays import text_blocks
from bazaar.session import run_folder

PARTS = 256
OPEN_RUNS = 64
BLOCK_BYTES = 4 << 20
# How byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizers(NamedTuple):
    """A byte-level vocabulary (bytes to id) and a SentencePiece model, as they travel to the tasks."""

    ranks: dict[bytes, int]
    model: bytes


def load_tokenizers(byte_level: str | None = None, pieces: str | None = None) -> Tokenizers:
    """Read both files; by default those in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        stored = json.load(file)
    vocabulary, special = stored["model"]["vocab"], {t["content"] for t in stored["added_tokens"]}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in stored["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids are not in the order of its merges")
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return Tokenizers({bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in special}, model)


class Sides:
    """Both tokenizers with the bytes that each of their tokens stands for."""

    def __init__(self, files: Tokenizers) -> None:
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=files.ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=files.model)
        self.first_bytes = [b""] * (max(files.ranks.values()) + 1)
        for spelled, i in files.ranks.items():
            self.first_bytes[i] = spelled
        pieces = [(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        sides = (self.first_bytes, self.second_bytes)
        self.lengths = [np.fromiter(map(len, s), np.int64, len(s)) for s in sides]
        # Each id in decimal with what may follow it: more of its side, or the end of its side of a group.
        self.written = [f"{i}{end}" for s, last in zip(sides, "|;", strict=True) for end in ("," + last) for i in range(len(s))]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Token ids of a space and the text by each tokenizer; none if either loses bytes."""
        if not text:
            return [], []
        first, second = self.first.encode_ordinary(" " + text), self.second.encode(text)
        whole = b" " + text.encode()
        same = all(b"".join(map(s.__getitem__, ids)) == whole for s, ids in ((self.first_bytes, first), (self.second_bytes, second)))
        return (first, second) if same else ([], [])


class Aligned(NamedTuple):
    """Per text of a block: tokens of each side, groups and their spelling; and all links with n + 1 offsets."""

    n_first: np.ndarray
    n_second: np.ndarray
    spelled: list[str]
    links: np.ndarray
    starts: np.ndarray


def align(sides: Sides, texts: list[str | None]) -> Aligned:
    """Cut the tokens of each text into the shortest groups that end at the same byte on both sides."""
    encoded = [sides.encode(t or "") for t in texts]
    sizes = [np.array([len(e[s]) for e in encoded], np.int64) for s in (0, 1)]
    one, two = (np.fromiter(itertools.chain.from_iterable(e[s] for e in encoded), np.int64, int(sizes[s].sum())) for s in (0, 1))
    ends_one, ends_two = np.cumsum(sides.lengths[0][one]), np.cumsum(sides.lengths[1][two])
    place = np.searchsorted(ends_two, ends_one)
    last_one = np.flatnonzero(ends_two[place] == ends_one) if len(two) else place
    last_two = place[last_one]
    links = two[last_two] << 32 | one[last_one]

    # Written group by group, first side before second.
    group_one, group_two = np.searchsorted(last_one, np.arange(len(one))), np.searchsorted(last_two, np.arange(len(two)))
    order = np.empty(len(one) + len(two), np.int64)
    closes_one, closes_two = np.zeros(len(one), np.int64), np.zeros(len(two), np.int64)
    closes_one[last_one], closes_two[last_two] = 1, 1
    width = [len(x) for x in sides.lengths]
    order[np.arange(len(one)) + np.concatenate([[0], last_two + 1])[group_one]] = one + closes_one * width[0]
    order[np.arange(len(two)) + (last_one + 1)[group_two]] = two + closes_two * width[1] + 2 * width[0]
    written = list(map(sides.written.__getitem__, order.tolist()))
    bounds = np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])]).tolist()
    spelled = ["".join(written[a:b])[:-1] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    starts = np.searchsorted(last_one, np.concatenate([[0], np.cumsum(sizes[0])]))
    return Aligned(*sizes, spelled, links, starts)


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(c, np.int64).tobytes() for c in columns), 1)


def _unpacked(run: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(run), np.int64).reshape(columns, -1)


DOC_FIELDS = ["n_a", "n_b", "n_groups", "n_links"]


def _encoding(files: Tokenizers) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = Sides(files)
        for number, block in enumerate(text_blocks(batches, "text", BLOCK_BYTES)):
            name = TaskContext.get().partitionId() << 32 | number
            found = align(sides, block.column("text").to_pylist())
            pairs, index, times = np.unique(found.links, return_inverse=True, return_counts=True)
            part = (pairs >> 32) % PARTS
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(PARTS + 1))
            runs = [(p, order[a:b]) for p, (a, b) in enumerate(itertools.pairwise(cuts)) if b > a]
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(runs), name), "part": pa.array([p for p, _ in runs], pa.int32()),
                "data": pa.array([_packed(pairs[own], times[own]) for _, own in runs], pa.binary()),
                **{c: pa.nulls(len(runs), pa.int64()) for c in DOC_FIELDS},
                "groups_sha256": pa.nulls(len(runs), pa.string()), "doc_id": pa.nulls(len(runs), block.schema.field("doc_id").type),
            })
            place = np.argsort(order)[index]
            n_links = np.diff(found.starts)
            yield pa.RecordBatch.from_pydict({
                "block": np.full(block.num_rows, name), "part": pa.array(np.full(block.num_rows, PARTS), pa.int32()),
                "data": pa.array([_packed(place[a:b]) for a, b in itertools.pairwise(found.starts)], pa.binary()),
                "n_a": found.n_first, "n_b": found.n_second, "n_groups": n_links, "n_links": n_links,
                "groups_sha256": [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in found.spelled], "doc_id": block.column("doc_id"),
            })

    return encode


def merge_runs(runs: list[bytes]) -> bytes:
    """One sorted run of all pairs in ``runs``, with their counts added up."""
    if len(runs) == 1:
        return runs[0]
    pairs, times = [], []
    for pair, count in heapq.merge(*(zip(*_unpacked(r, 2).tolist(), strict=True) for r in runs)):
        if pairs and pairs[-1] == pair:
            times[-1] += count
        else:
            pairs.append(pair)
            times.append(count)
    return _packed(np.array(pairs), np.array(times))


class Merger:
    """Merges any number of runs while holding fewer than ``OPEN_RUNS`` of each generation."""

    def __init__(self) -> None:
        self.generations: list[list[bytes]] = []

    def add(self, run: bytes, generation: int = 0) -> None:
        if generation == len(self.generations):
            self.generations.append([])
        held = self.generations[generation]
        held.append(run)
        if len(held) == OPEN_RUNS:
            self.generations[generation] = []
            self.add(merge_runs(held), generation + 1)

    def total(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs, their counts, and whether no pair of the same second token has more."""
        pairs, times = _unpacked(merge_runs([r for g in self.generations for r in g]), 2)
        token = pairs >> 32
        first = np.flatnonzero(np.diff(token, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(times, first), np.diff(np.append(first, len(token))))
        return pairs, times, (times == highest).astype(np.int64)


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each part, which come sorted by part."""
    rows = (row for b in batches for row in zip(b.column("part").to_pylist(), b.column("data").to_pylist(), strict=True))
    for part, runs in itertools.groupby(rows, key=lambda row: row[0]):
        merger = Merger()
        for _, run in runs:
            merger.add(run)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "data": [_packed(*merger.total())]})


def _answer_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every run its pairs' counts over the corpus; the totals of a part come before its runs."""
    totals = None
    for batch in batches:
        blocks, parts, answers = [], [], []
        for block, part, data in zip(*(batch.column(c).to_pylist() for c in ("block", "part", "data")), strict=True):
            if block is None:
                totals = _unpacked(data, 3)
                continue
            at = np.searchsorted(totals[0], _unpacked(data, 2)[0])
            blocks.append(block)
            parts.append(part)
            answers.append(_packed(totals[1][at], totals[2][at]))
        yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.int64()), "part": pa.array(parts, pa.int32()), "data": pa.array(answers, pa.binary())})


def _contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each document's links; the answers to a block's runs come before its documents."""
    last, answers, counts = None, [], np.zeros((2, 0), np.int64)
    for batch in batches:
        best, total, kept = [], [], []
        for row, (block, part, data) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("block", "part", "data")), strict=True)):
            if block != last:
                last, answers, counts = block, [], np.zeros((2, 0), np.int64)
            if part < PARTS:
                answers.append(_unpacked(data, 2))
                continue
            if answers:
                counts, answers = np.concatenate(answers, axis=1), []
            sums = counts[:, _unpacked(data, 1)[0]].sum(axis=1)
            kept.append(row)
            total.append(int(sums[0]))
            best.append(int(sums[1]))
        docs = batch.take(pa.array(kept, pa.int64()))
        columns = [docs.column(c) for c in ("doc_id", *DOC_FIELDS)]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(best, pa.int64()), pa.array(total, pa.int64()), docs.column("groups_sha256")],
            ["doc_id", *DOC_FIELDS, "n_best", "count_sum", "groups_sha256"],
        )


def align_documents(documents: DataFrame, tokenizers: Tokenizers, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: one row per document.

    ``n_a`` and ``n_b`` are the tokens of a space and the text by each tokenizer. ``n_best`` of the links have a
    pair that no other pair of the same second token outnumbers in the corpus; ``count_sum`` adds up the links'
    corpus-wide counts. The digest is that of all groups' token ids.

    Texts that are null, empty, or not spelled byte for byte by both tokenizers have no tokens. Repeated rows count
    each time. No documents give no rows.
    """
    spark = documents.sparkSession
    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = narrow.schema["doc_id"].dataType
    fields = [T.StructField(c, T.LongType()) for c in DOC_FIELDS]
    block = [T.StructField("block", T.LongType()), T.StructField("part", T.IntegerType()), T.StructField("data", T.BinaryType())]
    own = [T.StructField("groups_sha256", T.StringType()), T.StructField("doc_id", kind)]
    path = run_folder(spark, "alignment")
    narrow.mapInArrow(_encoding(tokenizers), T.StructType([*block, *fields, *own])).write.parquet(path)

    stored = spark.read.parquet(path)
    runs = stored.where(F.col("part") < PARTS).select("block", "part", "data")
    totals = runs.select("part", "data").repartition("part").sortWithinPartitions("part").mapInArrow(_count_parts, T.StructType(block[1:]))
    asked = totals.select(F.lit(None).cast("long").alias("block"), "part", "data").unionByName(runs)
    answers = asked.repartition("part").sortWithinPartitions("part", F.col("block").asc_nulls_first()).mapInArrow(_answer_runs, T.StructType(block))
    rows = stored.where(F.col("part") == PARTS).unionByName(answers, allowMissingColumns=True)
    sums = [T.StructField(c, T.LongType()) for c in ("n_best", "count_sum")]
    return rows.repartition("block").sortWithinPartitions("block", "part").mapInArrow(
        _contribute, T.StructType([own[1], *fields, *sums, own[0]])
    )
