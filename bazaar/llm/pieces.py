"""SentencePiece encoding and decoding by a shared-prefix forward pass.

Texts are cut into marked words, a run of spaces and what follows it. The
distinct words of a block are sorted, which lays them out as a trie in
depth-first order: a word keeps the forward states of the prefix it shares
with the one before, and only the rest is worked out.

What a forward state holds depends on the vocabulary. For one of unigram
scores it is the best total score of the prefix and its last piece (Viterbi).
For one of merges, whose scores are ranks, it is the last piece that merging
gives the prefix. There is just one such piece: the one that merging leaves
apart from the piece before it. Both ways the pieces are read off backwards.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.arrays import text_blocks

SPACE = "▁"
UNKNOWN = -1
CACHED_WORDS = 200_000
BLOCK_BYTES = 2 << 20


class Vocabulary(NamedTuple):
    """Pieces and their scores by id, and the ids of the 256 single bytes."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    merges: bool


def load_vocabulary(model_file: str | None = None, merges: bool = True) -> Vocabulary:
    """Read a SentencePiece model; by default the merge model in the folder that TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    bytes_first = [i for i in ids if model.is_byte(i)]
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)} | set(bytes_first)
    pieces = ["" if i in special else model.id_to_piece(i) for i in ids]
    return Vocabulary(pieces, [model.get_score(i) for i in ids], bytes_first, merges)


class Encoder:
    """Encodes marked words; remembers the latest ones, and which pieces merging leaves apart."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.ids = {p: i for i, p in enumerate(vocabulary.pieces) if p}
        self.longest = max(map(len, self.ids))
        self.known: dict[str, bytes] = {}
        self.apart: dict[int, bool] = {}
        self.joins: dict[str, tuple[float, str, str]] = {}

    def _merged(self, text: str, parts_left: int = 1) -> list[str]:
        """The characters of ``text`` merged, best score first, until nothing joins or so few parts are left."""
        parts = list(text)
        while len(parts) > parts_left:
            ranks = [self.vocabulary.scores[k] if (k := self.ids.get(a + b)) is not None else None for a, b in zip(parts, parts[1:], strict=False)]
            best = max((r for r in ranks if r is not None), default=None)
            if best is None:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _last_merge(self, piece: str) -> tuple[float, str, str]:
        """The rank of a piece's last merge, and the two parts it joined.

        A character has rank -1. A piece that merging doesn't give, or whose
        parts don't have lower ranks than itself, has no rank (NaN).
        """
        found = self.joins.get(piece)
        if found is None:
            found = (-1.0, piece, piece)
            if len(piece) > 1:
                parts, rank = self._merged(piece, 2), -self.vocabulary.scores[self.ids[piece]]
                whole = len(parts) == 2 and all(len(p) == 1 or self._last_merge(p)[0] < rank for p in parts)
                found = (rank, parts[0], parts[1]) if whole else (math.nan, piece, piece)
            self.joins[piece] = found
        return found

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces gives these two pieces again.

        Merges are undone from the last one back. The pieces stay apart unless
        the two parts at the seam could have joined before the merge undone last.
        Of equal merges the one further left comes first.
        """
        one, two = self.vocabulary.pieces[left], self.vocabulary.pieces[right]
        (rank_one, _, inner_one), (rank_two, inner_two, _) = self._last_merge(one), self._last_merge(two)
        if math.isnan(rank_one + rank_two):
            return self._merged(one + two) == [one, two]
        until, also_then = math.inf, False
        while True:
            across = self.ids.get(one + two)
            if across is not None and ((rank := -self.vocabulary.scores[across]) < until or (also_then and rank == until)):
                return False
            if rank_one < 0 and rank_two < 0:
                return True
            if rank_one > rank_two:
                until, also_then, one = rank_one, False, inner_one
                rank_one, _, inner_one = self._last_merge(one)
            else:
                until, also_then, two = rank_two, True, inner_two
                rank_two, inner_two, _ = self._last_merge(two)

    def _merge_from(self, word: str, start: int, last: list[int], sizes: list[int]) -> None:
        """Set the last piece of each prefix of ``word`` longer than ``start``, as merging gives it."""
        ids, apart, longest = self.ids, self.apart, self.longest
        for end in range(start + 1, len(word) + 1):
            last[end], sizes[end] = UNKNOWN, 1
            for at in range(end - 1, max(end - longest, 0) - 1, -1):
                piece = ids.get(word[at:end])
                if piece is None:
                    continue
                before = last[at]
                if before >= 0:
                    pair = before << 32 | piece
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._stays_apart(before, piece)
                    if not fits:
                        continue
                last[end], sizes[end] = piece, end - at
                break

    def _likeliest(self, word: str, end: int, last: list[int], sizes: list[int], totals: list[float]) -> None:
        """Set the last piece of the best segmentation of ``word[:end]``; ties go to the longer piece."""
        last[end], sizes[end], totals[end] = UNKNOWN, 1, totals[end - 1] + min(self.vocabulary.scores) - 10
        for size in range(min(end, self.longest), 0, -1):
            piece = self.ids.get(word[end - size : end])
            if piece is not None and (total := totals[end - size] + self.vocabulary.scores[piece]) > totals[end]:
                last[end], sizes[end], totals[end] = piece, size, total

    def _learn(self, words: list[str]) -> None:
        """Encode sorted words, each from where it leaves the one before."""
        last, sizes, totals, previous = [-2], [0], [0.0], ""
        merges, byte_ids = self.vocabulary.merges, self.vocabulary.byte_ids
        for word in words:
            shared = next((k for k, (a, b) in enumerate(zip(previous, word, strict=False)) if a != b), min(len(previous), len(word)))
            room = len(word) + 1 - len(last)
            if room > 0:
                last += [0] * room
                sizes += [0] * room
                totals += [0.0] * room
            if merges:
                self._merge_from(word, shared, last, sizes)
            else:
                for end in range(shared + 1, len(word) + 1):
                    self._likeliest(word, end, last, sizes, totals)
            found, end = [], len(word)
            while end:
                if last[end] == UNKNOWN:
                    found += [byte_ids[b] for b in reversed(word[end - 1].encode())]
                else:
                    found.append(last[end])
                end -= sizes[end]
            self.known[word] = np.array(found[::-1], np.int32).tobytes()
            previous = word

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words' pieces in a row, and how many each word has."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
            self.apart.clear()
        self._learn(sorted(w for w in words if w not in self.known))
        found = [self.known[w] for w in words]
        return np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4


def marked_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Index of each marked word, n + 1 offsets of the texts, and the distinct words.

    A mark stands before every text and in place of each space. A run of
    marks and the characters up to the next one form a word.
    """
    runs = pc.or_(pc.match_substring(texts, "  "), pc.starts_with(texts, " "))
    if pc.any(runs).as_py():
        lists = pa.array(
            [[w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + t.replace(" ", SPACE))] if t else [] for t in texts.to_pylist()],
            pa.list_(pa.string()),
        )
    else:
        lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    starts = lists.offsets.to_numpy().astype(np.int64)
    return coded.indices.to_numpy(zero_copy_only=False), starts - starts[0], [SPACE + w.replace(" ", SPACE) for w in coded.dictionary.to_pylist()]


def _spread(values: np.ndarray, counts: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` (of ``counts`` each) in the order of ``picks``, and n + 1 offsets of the picks."""
    taken = counts[picks]
    offsets = np.concatenate([[0], np.cumsum(taken)])
    first = np.concatenate([[0], np.cumsum(counts)])[picks]
    return values[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], taken)], offsets


def encode_texts(encoder: Encoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and n + 1 offsets of the texts; an empty text has none."""
    words, starts, distinct = marked_words(texts)
    pieces, offsets = _spread(*encoder.encode_words(distinct), words)
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    if empty.any():  # splitting gives an empty text one word
        bounds = offsets[starts]
        real = np.repeat(~empty, np.diff(bounds))
        return pieces[real], np.concatenate([[0], np.cumsum(np.where(empty, 0, np.diff(bounds)))])
    return pieces, offsets[starts]


def decode_texts(vocabulary: Vocabulary, pieces: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The bytes of each text, without the mark before it."""
    spelled = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
    for value, piece in enumerate(vocabulary.byte_ids):
        spelled[piece] = bytes([value])
    counts = np.fromiter(map(len, spelled), np.int64, len(spelled))
    data, ends = _spread(np.frombuffer(b"".join(spelled), np.uint8), counts, pieces)
    whole, bounds = data.tobytes(), ends[offsets].tolist()
    return [whole[a + (whole[a : a + 1] == b" ") : b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _encoding(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            texts = pc.fill_null(block.column("text"), "")
            pieces, offsets = encode_texts(encoder, texts)
            again = decode_texts(vocabulary, pieces, offsets)
            same = pc.equal(pa.array(again, pa.binary()), texts.cast(pa.binary()))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pieces))
            columns = [block.column("doc_id"), lists, pa.array(np.diff(offsets)), same]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "pieces", "n_pieces", "restored"])

    return encode


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, pieces, n_pieces, restored``: the ids of each text's pieces, and whether they decode to the text.

    Null counts as empty and has no pieces. Characters without a piece are
    written as bytes, so every text is restored, except that the mark's own
    character comes back as a space.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([
        T.StructField("doc_id", rows.schema["doc_id"].dataType),
        T.StructField("pieces", T.ArrayType(T.IntegerType())),
        T.StructField("n_pieces", T.LongType()),
        T.StructField("restored", T.BooleanType()),
    ])
    return rows.mapInArrow(_encoding(vocabulary), schema)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``encoded`` with the text that its pieces spell; null pieces give null, bytes that form no character are replaced."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("__pieces")
            ids, starts = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
            texts = [t.decode(errors="replace") for t in decode_texts(vocabulary, ids, starts)]
            spelled = pc.if_else(pc.is_valid(lists), pa.array(texts, pa.string()), None)
            kept = batch.drop_columns(["__pieces"])
            yield pa.RecordBatch.from_arrays([*kept.columns, spelled], [*kept.schema.names, "__text"])

    schema = T.StructType([*encoded.schema.fields, T.StructField("__text", T.StringType())])
    spelled = encoded.withColumn("__pieces", F.col(pieces)).mapInArrow(decode, schema)
    return spelled.withColumn(text, F.col("__text")).drop("__text")
