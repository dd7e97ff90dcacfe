"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (
    alignment,
    collocations,
    exact_dedup,
    fingerprints,
    language,
    main_text,
    mixing,
    near_dedup,
    neighbours,
    pieces,
    quality,
    toxicity,
    warc,
)
from bazaar.llm.labelled import fold
from bazaar.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes of each document, repeats counted."""
    mixed = mixing.mix_report(_table(spark, folder, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which row of each group stays."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents"))


def _with_verdict(scored: DataFrame, threshold: float) -> DataFrame:
    held_out, predicted = fold(F.col("doc_id"), 4) == 2, (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), *scored.columns[2:])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending spans of each document; a quarter of the labels is held out from learning."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train_toxicity(documents, labels.where(fold(F.col("doc_id"), 4) != 2))
    return _with_verdict(toxicity.toxicity(documents, model), 0.3)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a quarter of the labels is held out from learning."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train_quality(documents, labels.where(fold(F.col("doc_id"), 4) != 2))
    return _with_verdict(quality.quality_scores(documents, model), 0.7)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a third of the known languages is held out from learning."""
    documents = _table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.train_languages(documents.where(~held_out))
    found = language.identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles, and which one stays."""
    return near_dedup.near_copies(_table(spark, folder, "documents")).drop("key", "first")


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text."""
    return pieces.encode_documents(_table(spark, folder, "documents"), pieces.load_vocabulary())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: payload digests, and which pages revisit another."""
    archives = run_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    page = [F.col(c).cast("long").alias(c) for c in ("page_id", "refers_to")]
    return warc.capture_history(spark, archives).select(
        page[0], "payload_bytes", "payload_digest", "record_type", page[1], "url_key", "captured_at"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page, without menus, notices, adverts and other surroundings."""
    return main_text.with_length(main_text.extract_main_text(_table(spark, folder, "pages")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every twentieth embedding."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in each document."""
    return alignment.align_documents(_table(spark, folder, "documents"), alignment.load_tokenizers())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document before and after its end is replaced, and how alike they are."""
    return fingerprints.edit_report(_table(spark, folder, "documents"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))
