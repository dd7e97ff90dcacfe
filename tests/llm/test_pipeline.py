"""The corpus pipeline over the test documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_hands_on_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.collect()}
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, folder).checkpoint()
        assert kept.columns == documents.columns
        assert all(texts[r.doc_id] == r.text for r in kept.collect())
    last = corpus_pipeline.run(spark, folder)
    assert last.count() == kept.count() > 0
    assert {r.restored for r in last.collect()} == {True}


def _kept(spark, documents):
    return {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, documents, "").collect()}


def test_unlabelled_and_book_length_documents_stay(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    clean = _kept(spark, documents)
    assert _kept(spark, documents.withColumn("lang", F.lit(None).cast("string"))) >= clean
    books = documents.withColumn("text", F.concat_ws("\n", F.array_repeat("text", F.ceil(F.lit(41_000) / F.greatest(F.length("text"), F.lit(1))).cast("int"))))
    assert books.where(F.length("text") <= 40_000).where(F.length("text") > 0).count() == 0
    assert _kept(spark, books) >= clean


def test_stages_take_empty_tables_and_nulls(spark):
    # These rows are made up to hold what documents lack.
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "one two three four five six", None, None, None), (2, "12 34", "en", "a", 5)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for documents, count in ((odd, 1), (odd.limit(0), 0)):
        kept = documents
        for _, stage in corpus_pipeline.STAGES[:3]:
            kept = stage(spark, kept, "").checkpoint()
        assert kept.count() == count
        assert corpus_pipeline.mix_sources(spark, kept, "").columns == documents.columns


def test_stages_hand_texts_to_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    documents = spark.createDataFrame([(1, "one two", "en", "a", 7)], "doc_id long, text string, lang string, source string, n_chars long")
    before = spark.conf.get(name)
    spark.conf.set(name, "10000")
    assert corpus_pipeline.encode_pieces(spark, documents, "").count() == 1
    assert spark.conf.get(name) == "1000"
    spark.conf.set(name, before)
