"""Mix sources to target weights by repeating documents.

Every source gets a target share of the corpus. The ratio of target to
size is its documents' repetition rate: a document is emitted ``floor``
times, plus one copy drawn with the fraction as probability. The draw is a
hash of the document and a seed, so reruns agree. Of several seeds each
source takes the one whose draws come nearest its target.

Only a narrow row per document and one row per source are aggregated. The
documents themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.ranking import global_position
from bazaar.session import shared_folder, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
CAP = 3
SEEDS = 32


def measured(documents: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Add ``__source``, ``__size`` (words; null text: 0) and ``__key``, the hash that draws are made from."""
    return documents.withColumns({
        "__source": F.col(source),
        "__size": F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"),
        "__key": F.xxhash64(F.col(doc_id), F.col(text)),
    })


def with_targets(totals: DataFrame, cap: int = CAP) -> DataFrame:
    """Add ``target`` to ``source_size, weight``: all words shared by weight, none above ``cap`` times its size.

    Words above a source's cap are shared again among the others, until no
    target is above. Each pass returns three sums to the driver.
    """
    most = F.col("source_size") * cap
    level = 0.0
    while True:
        full = most < F.col("weight") * level
        words, held, weight = totals.agg(
            F.sum("source_size"), F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        raised = (words - held) / weight if weight else level
        if raised <= level:
            return totals.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(level)))
        level = raised


def _drawn(seed: Column | int) -> Column:
    """A number from 0 to below 1, set by the document and the seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64("__key", seed), 11) / F.lit(float(2**53))


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Look up each row's source in a stored table; where that is too large to broadcast, adaptive execution splits hot sources."""
    right = sources.withColumnRenamed("source", "__name")
    return rows.join(right, F.col("__source").eqNullSafe(F.col("__name"))).drop("__name")


def source_rates(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, cap: int = CAP, seeds: int = SEEDS) -> DataFrame:
    """``source, source_size, target, rate, seed`` from measured rows.

    Sources in code point order, null last, take the weights in turn.
    """
    totals = sizes.groupBy(F.col("__source").alias("source")).agg(F.sum("__size").alias("source_size"))
    placed = global_position(totals, [F.col("source").asc_nulls_last()])
    turn = (F.col("position") % len(weights) + 1).cast("int")
    weighed = placed.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(cap)))).otherwise(0.0)
    targets = stored(with_targets(weighed.checkpoint(), cap).withColumn("rate", rate), "source_targets")

    fraction = F.col("rate") - F.floor("rate")
    sums = _join_sources(sizes, targets).groupBy("__source").agg(
        *[F.sum(F.when(_drawn(s) < fraction, F.col("__size")).otherwise(0)).alias(f"__sum{s}") for s in range(seeds)]
    )
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"__sum{s}") - missing), F.lit(s).alias("seed")) for s in range(seeds)]))
    chosen = targets.join(sums, F.col("source").eqNullSafe(F.col("__source")))
    return stored(chosen.select("source", "source_size", "target", "rate", nearest["seed"].alias("seed")), "source_rates")


def with_copies(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the times each measured row is taken."""
    clash = [c for c in ("source_size", "target", "rate", "seed", "copies") if c in rows.columns]
    joined = _join_sources(rows.drop(*clash), rates)
    extra = F.when(_drawn(F.col("seed")) < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    return joined.withColumn("copies", (F.floor("rate") + extra).cast("int")).drop("rate", "seed")


def mix_report(
    documents: DataFrame, weights: Sequence[int] = WEIGHTS, cap: int = CAP,
    doc_id: str = "doc_id", source: str = "source", text: str = "text",
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: what the mix takes of each document.

    Null sources form one source. Texts that are null, empty or blank have
    size 0. Rows that repeat an id and its text share one draw. No documents
    give no rows.
    """
    shared_folder(documents.sparkSession)
    sizes = measured(documents, doc_id, source, text).select(F.col(doc_id).alias("doc_id"), "__source", "__size", "__key").checkpoint()
    taken = with_copies(sizes, source_rates(sizes, weights, cap))
    return taken.select(
        "doc_id", F.col("__source").alias("source"), F.col("__size").alias("size"), "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame, weights: Sequence[int] = WEIGHTS, cap: int = CAP,
    doc_id: str = "doc_id", source: str = "source", text: str = "text",
) -> DataFrame:
    """The mixed corpus: the rows of ``documents``, each as often as the mix takes it, with their columns."""
    shared_folder(documents.sparkSession)
    rows = measured(documents, doc_id, source, text)
    rates = source_rates(rows.select("__source", "__size", "__key").checkpoint(), weights, cap)
    own = F.struct(*[F.col(c) for c in documents.columns]).alias("__own")
    taken = with_copies(rows.select(own, "__source", "__key"), rates)
    return taken.select("__own", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("__own.*")
