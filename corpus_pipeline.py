"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes (spark, docs, folder) and returns a DataFrame. It is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.llm import exact_dedup, language, mixing, near_dedup, pieces
from bazaar.session import run_folder, use_small_batches


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a letter, or clearly in no language of the corpus, go; those in doubt stay.

    Where no document has a language, only those without a letter go.
    """
    use_small_batches(spark)
    model = language.train_languages(docs)
    found = language.identify_languages(docs, model, lang="__lang_pred", score="__score", known="__known")
    return found.where("__known").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    use_small_batches(spark)
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 75 % of its five-word shingles stays."""
    use_small_batches(spark)
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are repeated or left out so that sources come near their target shares."""
    return mixing.mix_sources(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as the ids of its SentencePiece pieces."""
    use_small_batches(spark)
    return pieces.encode_documents(docs, pieces.load_vocabulary())


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; what each returns is written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
