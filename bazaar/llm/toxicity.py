"""Toxic spans and document scores from a linear-chain conditional random field.

Each word of a text is in one of two states, clean or toxic. The field
weighs a word by its hashed spelling and its first letters, and each pair of
neighbouring states by a transition. Forward-backward sums over all state
sequences give every word's marginal probability of being toxic. The sum of
a document's marginals, its expected number of toxic words, sets its score,
and runs of likely toxic words are its offending spans.

Labels mark documents, not words. Words of the sampled toxic documents are
labelled toxic when they occur so much more often there than in clean ones
that chance over the whole vocabulary can't explain it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.arrays import Words, mix64, segment_sums, split_words, text_blocks, utf8_bytes, word_hashes
from bazaar.llm.labelled import labelled_sample, sample_texts

BUCKET_BITS = 18
LETTERS = 4
PER_LABEL = 1000
EPOCHS = 20
LIKELY = 0.5
ROW = 512
FAINT = 0.1


class Model(NamedTuple):
    """Bucket weights, log-odds of the first word, log transitions (from, to) and the document curve."""

    weights: np.ndarray
    first: float
    moves: np.ndarray
    slope: float
    bias: float


def folded_words(texts: pa.Array) -> Words:
    """Words of the texts in lower case, without punctuation around them."""
    words = split_words(texts)
    bare = pc.utf8_lower(pc.utf8_trim(words.vocabulary, characters=".,;:!?\"'()[]{}*#%&$|-_"))
    coded = bare.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False)[words.ids], words.starts, coded.dictionary)


def word_buckets(vocabulary: pa.Array) -> np.ndarray:
    """Two feature buckets per word: its spelling, and its first letters."""
    beginnings = pc.utf8_slice_codeunits(vocabulary, 0, LETTERS)
    pair = [word_hashes(vocabulary), mix64(word_hashes(beginnings) + np.uint64(1))]
    return np.stack([(h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) for h in pair], axis=1)


def _steps(odds: np.ndarray, opens: np.ndarray, first: float, moves: np.ndarray) -> np.ndarray:
    """Per word the matrix of factors from the state before to its own; a text's first word forgets the state before."""
    step = np.empty((2, 2, len(odds)))
    for before in (0, 1):
        for own in (0, 1):
            step[before, own] = np.where(opens, np.exp(first * own), np.exp(moves[before, own]))
    factor = np.exp(np.clip(odds, -30, 30))
    step[:, 1] *= factor
    return step / (1 + factor)


def forward_backward(odds: np.ndarray, starts: np.ndarray, first: float, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of being toxic per word, and of each pair of states (2, 2, words; 0 at a text's first word).

    The words of all texts form one chain that restarts at each text. It is
    cut into rows of ``ROW`` words that are worked on side by side: first the
    product of each row's steps, then the sums that enter each row, then the
    sums at each word.
    """
    n = len(odds)
    if not n:
        return np.zeros(0), np.zeros((2, 2, 0))
    opens = np.zeros(n, bool)
    opens[starts[:-1][starts[:-1] < starts[1:]]] = True
    rows = -(-n // ROW)
    step = np.zeros((2, 2, rows * ROW))
    step[0, 0] = step[1, 1] = 1
    step[:, :, :n] = _steps(odds, opens, first, moves)
    step = np.ascontiguousarray(step.reshape(2, 2, rows, ROW).transpose(3, 0, 1, 2))

    product = np.zeros((2, 2, rows))
    product[0, 0] = product[1, 1] = 1
    for s in step:
        product = product[:, :1] * s[0] + product[:, 1:] * s[1]
        product /= product.sum(axis=(0, 1))
    enter, leave = np.empty((rows, 2)), np.empty((rows, 2))
    ahead, behind = np.array([1.0, 1.0]), np.array([1.0, 1.0])
    for r in range(rows):
        enter[r] = ahead
        ahead = ahead @ product[:, :, r]
        ahead /= ahead.sum()
        leave[rows - 1 - r] = behind
        behind = product[:, :, rows - 1 - r] @ behind
        behind /= behind.sum()

    alpha, beta = np.empty((ROW + 1, 2, rows)), np.empty((ROW + 1, 2, rows))
    alpha[0], beta[ROW] = enter.T, leave.T
    for t in range(ROW):
        alpha[t + 1] = alpha[t, 0] * step[t, 0] + alpha[t, 1] * step[t, 1]
        alpha[t + 1] /= alpha[t + 1].sum(axis=0)
        u = ROW - 1 - t
        beta[u] = step[u, :, 0] * beta[u + 1, 0] + step[u, :, 1] * beta[u + 1, 1]
        beta[u] /= beta[u].sum(axis=0)
    pairs = alpha[:-1, :, None] * step * beta[1:, None]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    pairs = pairs.transpose(1, 2, 3, 0).reshape(2, 2, -1)[:, :, :n]
    toxic = pairs[0, 1] + pairs[1, 1]
    return toxic, np.where(opens, 0, pairs)


def _bound_to_toxic(ids: np.ndarray, size: int, before: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Per value of ``ids``, whether chance can't explain how often it occurs in toxic texts.

    What counts is in how many contexts a value occurs, a context being the
    word before it, so copies of one document add nothing.
    """
    contexts = before * size + ids
    inside, outside = (np.bincount(np.unique(contexts[side]) % size, minlength=size) for side in (toxic, ~toxic))
    share = inside.sum() / max(1, inside.sum() + outside.sum())
    rate = inside / np.maximum(inside + outside, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = np.nan_to_num(inside * np.log(rate / share)) + np.nan_to_num(outside * np.log((1 - rate) / (1 - share)))
    return (rate > 0.9) & (evidence > np.log(size) + 2)


def word_labels(words: Words, toxic: np.ndarray) -> np.ndarray:
    """True per vocabulary word that is bound to toxic texts, by its whole spelling or by its first letters."""
    before = np.roll(words.ids, 1).astype(np.int64)
    before[words.starts[:-1][words.starts[:-1] < words.starts[1:]]] = len(words.vocabulary)
    inside = np.repeat(toxic.astype(bool), np.diff(words.starts))
    coded = pc.utf8_slice_codeunits(words.vocabulary, 0, LETTERS).dictionary_encode()
    beginning = coded.indices.to_numpy(zero_copy_only=False)
    spelled = _bound_to_toxic(words.ids, len(words.vocabulary), before, inside)
    return spelled | _bound_to_toxic(beginning[words.ids], len(coded.dictionary), before, inside)[beginning]


def fit(texts: pa.Array, toxic: np.ndarray, prior: float) -> Model:
    """Fit the field to words labelled by ``word_labels``, and the document curve to ``toxic``.

    ``prior`` is the share of toxic documents where the model will be used,
    which the sample may not have.
    """
    words = folded_words(texts)
    truth = word_labels(words, toxic)[words.ids]
    buckets = word_buckets(words.vocabulary)
    used, place = np.unique(buckets, return_inverse=True)
    place = place.reshape(buckets.shape)
    opens = words.starts[:-1][words.starts[:-1] < words.starts[1:]]
    states = truth.astype(int)
    linked = np.ones(len(states), bool)
    linked[opens] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (np.roll(states, 1)[linked], states[linked]), 1)

    moves = np.log((seen + 0.5) / (seen[:, :1] + 0.5))
    weights, first = np.zeros(len(used)), float(moves[0, 1])
    speed, push = np.full(len(used), 1e-3), np.full((2, 2), 1e-3)
    for _ in range(EPOCHS):  # ascent on the log-likelihood, each weight at its own pace
        marginal, pairs = forward_backward(weights[place].sum(axis=1)[words.ids], words.starts, first, moves)
        per_word = np.bincount(words.ids, truth - marginal, len(words.vocabulary))
        slope = np.bincount(place.ravel(), np.repeat(per_word, place.shape[1]), len(used)) - 0.01 * weights
        speed += slope**2
        weights += 2 * slope / np.sqrt(speed)
        pull = seen - pairs.sum(axis=2)
        push += pull**2
        moves = moves + 0.3 * pull / np.sqrt(push)
    table = np.zeros(1 << BUCKET_BITS)
    table[used] = weights
    field = Model(table, first, moves, 1.0, 0.0)
    slope, bias = _curve(expected_words(field, words)[0], toxic)
    return field._replace(slope=slope, bias=bias + _odds(prior) - _odds(toxic.mean()))


def _odds(share: float) -> float:
    return float(np.log(share / (1 - share)))


def _curve(expected: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """A logistic curve from the logarithm of the expected toxic words to the label, by Newton's method."""
    x = np.stack([np.log(expected + FAINT), np.ones(len(expected))])
    curve = np.zeros(2)
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(curve @ x, -30, 30)))
        bend = (x * guess * (1 - guess)) @ x.T + 0.01 * np.eye(2)
        curve += np.linalg.solve(bend, x @ (toxic - guess) - 0.01 * curve)
    return float(curve[0]), float(curve[1])


def expected_words(model: Model, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The expected number of toxic words per text, and the marginal of each word.

    Words that are rather clean don't count, so that many small doubts don't
    add up in a long text.
    """
    odds = model.weights[word_buckets(words.vocabulary)].sum(axis=1)[words.ids]
    marginal, _ = forward_backward(odds, words.starts, model.first, model.moves)
    return segment_sums(np.where(marginal >= LIKELY, marginal, 0), words.starts), marginal


def word_positions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end byte of every word in the joined texts, and the n + 1 offsets of the texts."""
    data, starts = utf8_bytes(texts)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    inner = starts[(starts > 0) & (starts < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1, starts


def toxic_spans(texts: pa.Array, words: Words, marginal: np.ndarray) -> list[list[tuple[int, int]]]:
    """Per text, start and end (in characters) of each run of words that are likely toxic."""
    begins, ends, offsets = word_positions(texts)
    data = utf8_bytes(texts)[0]
    hits = np.flatnonzero(marginal >= LIKELY)
    owner = np.searchsorted(words.starts, hits, side="right") - 1
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    last = -2
    for hit, k in zip(hits.tolist(), owner.tolist(), strict=True):
        # characters are bytes that don't continue one
        done, at = (spans[k][-1][1], int(last_end)) if spans[k] else (0, int(offsets[k]))
        start = done + int(np.count_nonzero(data[at : begins[hit]] & 0xC0 != 0x80))
        end = start + int(np.count_nonzero(data[begins[hit] : ends[hit]] & 0xC0 != 0x80))
        if spans[k] and last == hit - 1:
            spans[k][-1] = (spans[k][-1][0], end)
        else:
            spans[k].append((start, end))
        last, last_end = hit, ends[hit]
    return spans


def _tagger(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts = pc.fill_null(block.column("text"), "")
            words = folded_words(texts)
            expected, marginal = expected_words(model, words)
            odds = np.clip(model.slope * np.log(expected + FAINT) + model.bias, -50, 50)
            spans = [[{"start": a, "end": b} for a, b in own] for own in toxic_spans(texts, words, marginal)]
            columns = [block.column("doc_id"), pa.array(1 / (1 + np.exp(-odds))), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "spans"])

    return tag


def train_toxicity(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = PER_LABEL,
    doc_id: str = "doc_id", text: str = "text",
) -> Model:
    """Fit on about ``per_label`` documents of each label, 0 (clean) and 1 (toxic).

    Without labelled texts of both kinds, every score is one half and no span is marked.
    """
    sample = sample_texts(documents, labelled_sample(labels, doc_id, label, per_label), doc_id, text)
    toxic = sample["label"].to_numpy()
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(1 << BUCKET_BITS), -10.0, np.array([[0.0, -10.0], [0.0, -10.0]]), 0.0, 0.0)
    prior = labels.where(F.col(label).isNotNull()).agg(F.avg(label)).first()[0]
    return fit(sample["text"].combine_chunks(), toxic, prior)


def toxicity(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score, spans``: probability of the toxic label, and the offending spans in characters.

    Null counts as empty; a text without words has the lowest score and no spans.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([
        T.StructField("doc_id", rows.schema["doc_id"].dataType),
        T.StructField("score", T.DoubleType()),
        T.StructField("spans", T.ArrayType(span)),
    ])
    return rows.mapInArrow(_tagger(model), schema)
