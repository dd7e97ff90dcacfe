"""Language, quality and toxicity: accuracy on held-out documents, spans, and odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bazaar.llm import jobs, language, quality, toxicity
from bazaar.llm.labelled import fold

ODD = [(1, None), (2, ""), (3, " \n"), (4, "123 !!"), (4, "123 !!"), (None, "word"), (5, "a b " * 50_000)]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def held_out(spark, folder, scored, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col(label).isNotNull())
    return scored.where("held_out").join(labels, "doc_id").select("score", "predicted", label).collect()


def test_languages_of_held_out_documents(spark, folder):
    out = jobs.languages(spark, folder)
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right, total = out.where("held_out").join(known, "doc_id").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert out.count() == known.count() and right >= 0.98 * total > 200


def test_languages_of_book_length_texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()
    model = language.fit(pa.array([r.text for r in rows[::3]]), [r.lang for r in rows[::3]])
    books = {lang: "\n".join(r.text for r in rows if r.lang == lang) for lang in model.languages}
    found, shares, _ = language.identify(model, pa.array(books.values()))
    assert found == list(books) and min(map(len, books.values())) > 100_000
    assert min(shares) > 0.95


def test_only_clearly_foreign_texts_are_in_no_known_language(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()
    foreign = "Это предложение написано на русском языке и не похоже на другие."
    for languages in (["en"], ["de", "en", "es", "fr"]):
        own = [r for r in rows if r.lang in languages]
        model = language.fit(pa.array([r.text for r in own[::2]]), [r.lang for r in own[::2]])
        clean = ["ok", "\n".join(r.text for r in own if r.lang == "en"), *(r.text for r in own)]
        assert language.identify(model, pa.array(clean))[2].all()
        assert not language.identify(model, pa.array([foreign, foreign * 200]))[2].any()


def test_quality_of_held_out_documents(spark, folder):
    rows = held_out(spark, folder, jobs.quality_scores(spark, folder), "quality")
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95


def test_toxicity_of_held_out_documents(spark, folder):
    rows = held_out(spark, folder, jobs.toxicity_scores(spark, folder), "toxic")
    assert np.mean([r.predicted == r.toxic for r in rows]) >= 0.93
    assert not [r for r in rows if r.predicted and not r.toxic]


def marginals_by_enumeration(odds, first, moves):
    """Sum over all state sequences of one text."""
    n = len(odds)
    total, toxic = 0.0, np.zeros(n)
    for code in range(2**n):
        states = [code >> k & 1 for k in range(n)]
        score = first * states[0] + sum(o for o, s in zip(odds, states, strict=True) if s)
        score += sum(moves[a, b] for a, b in zip(states, states[1:], strict=False))
        total += np.exp(score)
        toxic += np.exp(score) * np.array(states)
    return toxic / total


def test_forward_backward_sums_over_all_sequences(monkeypatch):
    monkeypatch.setattr(toxicity, "ROW", 4)
    draws = np.random.default_rng(0)
    sizes, moves = [3, 0, 7, 1, 9], np.array([[0.2, -1.0], [0.5, 0.3]])
    starts, odds = np.cumsum([0, *sizes]), draws.normal(size=sum(sizes))
    found, _ = toxicity.forward_backward(odds, starts, -0.7, moves)
    want = [marginals_by_enumeration(odds[a:b], -0.7, moves) for a, b in zip(starts, starts[1:], strict=False) if b > a]
    assert found == pytest.approx(np.concatenate(want))


def test_spans_are_given_in_characters():
    texts = pa.array(["é rude words, fine", "", "ok", "ünd so rude"])
    words = toxicity.folded_words(texts)
    rude = np.isin(words.vocabulary.to_pylist(), ["rude", "words"])[words.ids].astype(float)
    spans = toxicity.toxic_spans(texts, words, rude)
    assert [[t[a:b] for a, b in own] for t, own in zip(texts.to_pylist(), spans, strict=True)] == [["rude words,"], [], [], ["rude"]]


def test_odd_texts_get_defined_scores(spark):
    texts = ["the cat sat on the mat", "le chat est sur la table", "das ist ein schönes Haus"] * 10
    table = spark.createDataFrame(ODD, "doc_id long, text string").withColumns({"score": F.lit("s"), "label": F.lit(3)})
    model = language.fit(pa.array(texts), ["en", "fr", "de"] * 10)
    found = [(r.doc_id, r.lang_pred, r.score) for r in language.identify_languages(table, model).collect()]
    assert len(found) == len(ODD)
    assert all((lang, score) == ("und", 0.0) for i, lang, score in found if i in (1, 2, 3, 4))
    good = quality.fit(pa.array(texts), np.arange(30) % 2)
    rude = toxicity.fit(pa.array(texts), np.arange(30) % 2, 0.1)
    for out in (quality.quality_scores(table, good), toxicity.toxicity(table, rude)):
        assert len(rows := out.collect()) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
        assert out.limit(0).count() == 0


def test_without_labels_nothing_is_learned(spark):
    table = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(5, 1, None, None)], "doc_id long, quality int, toxic int, lang string")
    assert {r.score for r in quality.quality_scores(table, quality.train_quality(table, labels)).collect()} == {0.5}
    assert {r.score for r in toxicity.toxicity(table, toxicity.train_toxicity(table, labels)).collect()} == {0.5}
    model = language.train_languages(table.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify_languages(table, model).collect()} == {"und"}


def test_folds_follow_the_checksum_of_the_id(spark):
    import zlib

    ids = spark.range(50).select("id", fold(F.col("id"), 4).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 4 for r in ids)
