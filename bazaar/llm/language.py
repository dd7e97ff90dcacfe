"""Language identification with string kernels.

Two texts are as similar as the number of character n-grams, of one to four
bytes, that occur in both, scaled by how many each has. A sample of texts per
language serves as landmarks. A text's kernels with the landmarks, whitened
after Nyström, are features in which one ridge regression per language
separates it from the rest.

Kernels and regression are linear in the n-grams that are present, so they
fold into one matrix. Texts are scored by products with it, in batches.

A long text has nearly every n-gram somewhere, in any language. So texts are
cut into pieces of a few KB, and a text's values are the mean of its pieces'.

Whether a text is in any of the languages is asked of each language alone: how
common the text's n-grams are there, against other texts of that language and
of the same length. So the answer doesn't depend on how many languages there are.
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

from bazaar.llm.arrays import mix64, text_blocks, utf8_bytes
from bazaar.llm.labelled import labelled_sample, sample_texts

GRAM_BITS = 14
LONGEST_GRAM = 4
PER_LANGUAGE = 400
LANDMARKS = 100
RIDGE = 1e-2
SNIPPET = 60
ROWS = 256
PIECE = 4096
#: Lengths in bytes for which a language has a limit; shorter texts tell too little to be called foreign.
LENGTHS = 2 ** np.arange(5, 13)
SAMPLES = 100
FEWEST = 5
DEVIATIONS = 6
#: Where a limit lies between unrelated n-grams (0) and the language's own texts (1). Texts in between are in doubt.
DOUBT = 1 / 3
NO_LIMIT = -1e9
UNKNOWN = "und"


class Model(NamedTuple):
    """Per n-gram bucket what it adds to each language's value, and the values' offsets.

    ``common`` is the logarithm of how often a piece of each language has the
    n-gram, and ``limits`` the least mean of it at each of ``LENGTHS``.
    """

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray
    common: np.ndarray
    limits: np.ndarray


def gram_presence(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts in equal pieces of up to ``PIECE`` bytes, some at a time: each one's text, and a row of n-grams.

    A row has 1 in the bucket of every n-gram that starts in the piece; bucket 0 is unused.
    """
    data, starts = utf8_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    sizes = np.diff(starts)
    many = np.maximum(1, -(-sizes // PIECE))
    owner = np.repeat(np.arange(len(sizes)), many)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    cuts = np.append(starts[owner] + sizes[owner] * place // many[owner], starts[-1])
    for at in range(0, len(owner), ROWS):
        own = owner[at : at + ROWS]
        yield own, _presence(data, cuts[at : at + len(own) + 1], starts[own + 1])


def _presence(data: np.ndarray, cuts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row for each piece between ``cuts``; its n-grams may reach into the next piece, up to the text's end."""
    present = np.zeros((len(ends), 1 << GRAM_BITS), np.float32)
    sizes = np.diff(cuts)
    row = np.repeat(np.arange(len(ends), dtype=np.int64) << GRAM_BITS, sizes)
    left = np.repeat(ends, sizes) - np.arange(cuts[0], cuts[-1])
    held = data[cuts[0] : cuts[-1] + LONGEST_GRAM - 1]
    code = np.zeros(len(held), np.uint64)
    for n in range(1, LONGEST_GRAM + 1):
        if len(held) < n:
            break
        code = code[: len(held) - n + 1] * np.uint64(257) + held[n - 1 :] + np.uint64(1)
        bucket = (mix64(code[: len(row)]) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)
        bucket[left[: len(bucket)] < n] = 0
        present.reshape(-1)[row[: len(bucket)] + bucket] = 1
    present[:, 0] = 0
    return present


def _scaled(present: np.ndarray) -> np.ndarray:
    present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
    return present


def _means(texts: pa.Array, width: int, of_pieces: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Per text the mean of the ``width`` values that ``of_pieces`` gives for its pieces' scaled rows."""
    total, many = np.zeros((len(texts), width), np.float32), np.zeros((len(texts), 1), np.float32)
    for own, present in gram_presence(texts):
        first = np.flatnonzero(np.diff(own, prepend=-1))
        total[own[first]] += np.add.reduceat(of_pieces(_scaled(present)), first, axis=0)
        many[own[first], 0] += np.diff(first, append=len(own))
    return total / many


def _snippets(texts: pa.Array, draws: np.random.Generator) -> pa.Array:
    """A short piece of each text, so that short texts are learned too."""
    cut = []
    for text in texts.to_pylist():
        at = int(draws.integers(0, max(1, len(text) - SNIPPET)))
        cut.append(text[at : at + SNIPPET])
    return pa.array(cut, pa.string())


def _commonness(rows: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The mean of ``common`` over the n-grams of each scaled row."""
    return rows @ common / np.maximum(rows.sum(axis=1, keepdims=True), 1)


def _common_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``common`` and ``limits`` of one language: n-grams from half of its texts, limits from the other half.

    Clean texts of mostly numbers or names are far from the usual ones too, so
    limits lie nearer to unrelated n-grams. A length with few pieces has none.
    """
    count, pieces = np.zeros(1 << GRAM_BITS), 0
    for own, present in gram_presence(texts.take(pa.array(np.arange(0, len(texts), 2)))):
        count += present.sum(axis=0)
        pieces += len(own)
    common = np.log((count + 0.5) / (pieces + 1)).astype(np.float32)
    rest = "\n".join(texts.take(pa.array(np.arange(1, len(texts), 2))).to_pylist()).encode()
    limits = np.full(len(LENGTHS), NO_LIMIT)
    for k, length in enumerate(LENGTHS.tolist()):
        many = min(SAMPLES, len(rest) // length)
        if many >= FEWEST:
            starts = [at * (len(rest) - length) // (many - 1) for at in range(many)]
            cut = pa.array([rest[at : at + length].decode(errors="ignore") for at in starts])
            found = _means(cut, 1, lambda rows: _commonness(rows, common[:, None]))
            least = min(found.min(), found.mean() - DEVIATIONS * found.std())
            limits[k] = DOUBT * least + (1 - DOUBT) * common.mean()
    return common, np.minimum.accumulate(limits)


def fit(texts: pa.Array, languages: list[str], seed: int = 0) -> Model:
    """Fit the regressions to texts and their languages; landmarks are drawn from the same texts."""
    draws = np.random.default_rng(seed)
    names = sorted(set(languages))
    own = np.array([names.index(x) for x in languages] * 2)
    every = pa.concat_arrays([texts.cast(pa.string()), _snippets(texts, draws)])
    chosen = np.concatenate([draws.permutation(np.flatnonzero(own == k))[:LANDMARKS] for k in range(len(names))])
    landmarks = _means(every.take(pa.array(chosen)), 1 << GRAM_BITS, lambda rows: rows)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    large = values > values.max() * 1e-6
    whiten = vectors[:, large] / np.sqrt(values[large])
    features = _means(every, len(landmarks), lambda rows: rows @ landmarks.T) @ whiten
    middle, target = features.mean(axis=0), np.eye(len(names))[own]
    centred = features - middle
    slopes = np.linalg.solve(
        centred.T @ centred + RIDGE * len(every) * np.eye(features.shape[1]), centred.T @ (target - target.mean(axis=0))
    )
    weights, offsets = (landmarks.T @ (whiten @ slopes)).astype(np.float32), target.mean(axis=0) - middle @ slopes
    own = own[: len(texts)]
    common, limits = zip(*(_common_grams(every.take(pa.array(np.flatnonzero(own == k)))) for k in range(len(names))), strict=True)
    return Model(names, weights, offsets, np.stack(common, axis=1), np.stack(limits, axis=1))


def identify(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The likeliest language of each text, its share among all, and whether the text may be in any of them.

    Without a letter: unknown, 0 and false.
    """
    many = len(model.languages)
    found = _means(texts, 2 * many, lambda rows: np.hstack([rows @ model.weights, _commonness(rows, model.common)]))
    values = found[:, :many] + model.offsets
    shares = 1 / np.exp(10 * (values - values.max(axis=1, keepdims=True))).sum(axis=1)
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    names = np.array(model.languages, object)[values.argmax(axis=1)]
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    sizes = np.log2(np.maximum(1, sizes / np.maximum(1, -(-sizes // PIECE))))
    limits = [np.interp(sizes, np.log2(LENGTHS), own, left=NO_LIMIT) for own in model.limits.T]
    known = (found[:, many:] >= np.stack(limits, axis=1)).any(axis=1)
    return np.where(lettered, names, UNKNOWN).tolist(), np.where(lettered, shares, 0.0), lettered & known


def _identifier(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "__text"):
            names, shares, known = identify(model, block.column("__text"))
            kept = block.drop_columns(["__text"])
            columns = [*kept.columns, pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(known, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "__lang", "__share", "__known"])

    return run


def train_languages(
    documents: DataFrame, lang: str = "lang", per_language: int = PER_LANGUAGE,
    doc_id: str = "doc_id", text: str = "text",
) -> Model:
    """Fit on about ``per_language`` documents of each non-null language; without any, all texts are unknown."""
    known = documents.where(F.col(text).rlike(r"\p{L}"))
    sample = sample_texts(known, labelled_sample(known, doc_id, lang, per_language), doc_id, text)
    if not sample.num_rows:
        nothing = np.zeros((1 << GRAM_BITS, 1), np.float32)
        return Model([UNKNOWN], nothing, np.zeros(1), nothing, np.full((len(LENGTHS), 1), NO_LIMIT))
    return fit(sample["text"].combine_chunks(), sample["label"].to_pylist())


def identify_languages(
    documents: DataFrame, model: Model, text: str = "text", lang: str = "lang_pred", score: str = "score",
    known: str | None = None,
) -> DataFrame:
    """``documents`` with the predicted language and its score from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0. ``known``
    names a further column: false where the text is clearly in none of the
    model's languages. The new columns replace existing ones of the same name.
    """
    rows = documents.withColumn("__text", F.col(text))
    added = [T.StructField("__lang", T.StringType()), T.StructField("__share", T.DoubleType()), T.StructField("__known", T.BooleanType())]
    found = rows.mapInArrow(_identifier(model), T.StructType([*documents.schema.fields, *added]))
    columns = {lang: F.col("__lang"), score: F.col("__share")} | ({known: F.col("__known")} if known else {})
    return found.withColumns(columns).drop("__lang", "__share", "__known")
