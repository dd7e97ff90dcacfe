"""Quality scores from supervised subword embeddings.

A document is the average of learned vectors: one per word, per character
3- to 5-gram of a word, and per pair of neighbouring words, all hashed into
a table of buckets. A softmax layer over the average tells good from poor
text. Vectors and layer are fitted together by stochastic gradient descent.

In a pair, a word that repeats the one before is written as a reference
back, so that all stuttering texts share a feature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.arrays import Words, mix64, segment_sums, split_words, text_blocks, utf8_bytes, word_hashes
from bazaar.llm.labelled import labelled_sample, sample_texts

BUCKET_BITS = 16
DIMENSIONS = 16
GRAMS = (3, 4, 5)
PER_LABEL = 1500
STEPS = 12_000
RATE = 0.5


class Model(NamedTuple):
    """What a feature bucket adds to the log-odds of good text, averaged over a document's features."""

    weights: np.ndarray
    bias: float


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word, of its character n-grams with the word's start marked, and n + 1 offsets."""
    data, starts = utf8_bytes(vocabulary)
    lengths = np.diff(starts)
    marked = np.insert(data, starts[:-1], ord("<"))
    begins = starts[:-1] + np.arange(len(lengths))
    ends = np.append(begins[1:], len(marked))
    owners, buckets = [np.arange(len(lengths))], [_bucket(word_hashes(vocabulary))]
    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    left = ends[owner] - np.arange(len(marked))
    code = np.zeros(len(marked), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        code = code[: len(marked) - n + 1] * np.uint64(257) + marked[n - 1 :].astype(np.uint64) + np.uint64(1)
        if n in GRAMS:
            inside = np.flatnonzero(left[: len(code)] >= n)
            owners.append(owner[inside])
            buckets.append(_bucket(mix64(code[inside])))
    owner, bucket = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owner, kind="stable")
    return bucket[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(lengths)))])


def pair_buckets(words: Words) -> np.ndarray:
    """The bucket of each word with the one before in its text; 0 for a text's first word."""
    hashes = word_hashes(words.vocabulary, seed=1)[words.ids]
    before = np.roll(hashes, 1)
    again = hashes == before
    buckets = _bucket(mix64(before * np.uint64(3) + hashes))
    buckets[again] = 1
    first = words.starts[:-1][words.starts[:-1] < words.starts[1:]]
    buckets[first] = 0
    return buckets


def fit(texts: pa.Array, good: np.ndarray, seed: int = 0) -> Model:
    """Fit vectors and softmax layer to texts and their labels (1: good), visiting good and poor ones in turn."""
    words = split_words(texts)
    features, offsets = word_features(words.vocabulary)
    pairs = pair_buckets(words)
    documents = []
    for start, end in zip(words.starts[:-1], words.starts[1:], strict=True):
        own, times = np.unique(words.ids[start:end], return_counts=True)
        spans = [features[offsets[w] : offsets[w + 1]] for w in own]
        weights = np.repeat(times, [len(s) for s in spans]) if spans else times
        counts = np.bincount(np.concatenate([*spans, pairs[start:end]]).astype(np.int64), np.concatenate([weights, np.ones(end - start)]))
        present = np.flatnonzero(counts)
        documents.append((present, (counts[present] / max(1.0, counts.sum())).astype(np.float32)))

    draws = np.random.default_rng(seed)
    vectors = draws.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    classes = np.eye(2, dtype=np.float32)[good.astype(int)]
    of_class = [np.flatnonzero(good == 0), np.flatnonzero(good == 1)]
    for step in range(STEPS):
        k = draws.choice(of_class[step % 2])
        present, share = documents[k]
        rate = RATE * (1 - step / STEPS)
        mean = share @ vectors[present]
        odds = np.exp((z := layer @ mean + bias) - z.max())
        error = odds / odds.sum() - classes[k]
        back = error @ layer
        layer -= rate * np.outer(error, mean)
        bias -= rate * 0.1 * error
        vectors[present] -= (rate * 20 * share)[:, None] * back
    return Model((vectors @ (layer[1] - layer[0])).astype(np.float64), float(bias[1] - bias[0]))


def scores(model: Model, texts: pa.Array) -> np.ndarray:
    """The probability that each text is good; a text without words gets that of the bias alone."""
    words = split_words(texts)
    features, offsets = word_features(words.vocabulary)
    of_word = segment_sums(model.weights[features], offsets)
    total = segment_sums(of_word[words.ids] + model.weights[pair_buckets(words)], words.starts)
    count = segment_sums(np.diff(offsets)[words.ids] + 1, words.starts)
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -50, 50)))


def _scorer(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores(model, block.column("text")))], ["doc_id", "score"])

    return score


def train_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = PER_LABEL,
    doc_id: str = "doc_id", text: str = "text",
) -> Model:
    """Fit on about ``per_label`` documents of each label, 0 (poor) and 1 (good).

    Without labelled texts of both kinds, every score is one half.
    """
    sample = sample_texts(documents, labelled_sample(labels, doc_id, label, per_label), doc_id, text)
    good = sample["label"].to_numpy()
    if len(set(good.tolist())) < 2:
        return Model(np.zeros(1 << BUCKET_BITS), 0.0)
    return fit(sample["text"].combine_chunks(), good)


def quality_scores(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score``: the probability that each document is good text; null counts as empty."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_scorer(model), schema)
