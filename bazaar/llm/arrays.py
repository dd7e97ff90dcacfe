"""Text columns as numpy arrays, for operators that run on Arrow batches.

A batch is cut into blocks of bounded text size, so that memory in a task
follows the longest text and not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``limit`` bytes of ``column`` each; one longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (null: none) and the n + 1 offsets of the texts in them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    held = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of a block: an index into ``vocabulary`` per word, and n + 1 offsets of the texts."""

    ids: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Maximal runs of characters other than space and the controls 9 to 13; null has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    ids, vocabulary = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    empty = pc.index(vocabulary, "").as_py() if len(vocabulary) else -1
    if empty >= 0:  # splitting leaves an empty piece before leading and after trailing white space
        real = ids != empty
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        ids = ids[real]
    return Words(ids, starts, vocabulary)


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``starts`` along the first axis; an empty segment gives 0."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    filled = starts[1:] > starts[:-1]
    if filled.any():
        out[filled] = np.add.reduceat(values, starts[:-1][filled], axis=0)
    return out


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: xor-shifts and odd multipliers, each step reversible."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(vocabulary: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task."""
    data, starts = utf8_bytes(vocabulary)
    draws = np.random.default_rng(seed)
    table = draws.integers(0, 2**64, 256, np.uint64)
    longest = int(np.diff(starts).max(initial=0))
    factors = np.cumprod(np.full(longest + 1, draws.integers(0, 2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)))
    place = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
    return mix64(segment_sums(table[data] * factors[place], starts) + np.diff(starts).astype(np.uint64))


def row_blocks(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """One table per run of rows with equal integer ``keys``, for rows that come sorted by them."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = np.stack([batch.column(k).to_numpy() for k in keys])
        starts = [0, *(np.flatnonzero((held[:, 1:] != held[:, :-1]).any(axis=0)) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            block = tuple(held[:, start])
            if rest and block != last:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, end - start))
            last = block
    if rest:
        yield pa.Table.from_batches(rest)
